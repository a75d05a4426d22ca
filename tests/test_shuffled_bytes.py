"""Jobs over all payloads shuffle them as few times as the job needs, since they are most of a catalog."""

from __future__ import annotations

import random
import uuid

import pytest

from tessera.plans import chunk_store, tables

from builders import payloads

BLOBS = [(f"{i:05d}", random.Random(i).randbytes(2000)) for i in range(2000)]
WHOLE = sum(len(payload) for _, payload in BLOBS)


@pytest.fixture
def shuffled(spark):
    """A function that runs a job and returns the bytes that its tasks shuffled."""
    def run(job):
        group, context = uuid.uuid4().hex, spark.sparkContext._jsc.sc()
        spark.sparkContext.setJobGroup(group, "shuffled bytes")
        try:
            job()
        finally:
            spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
            spark.sparkContext.setLocalProperty("spark.job.description", None)
        context.listenerBus().waitUntilEmpty()
        done = {s for job in context.statusTracker().getJobIdsForGroup(group) for s in context.statusTracker().getJobInfo(job).get().stageIds()}
        # In a long session Spark forgets skipped stages, which have shuffled nothing.
        known = [s for s in done if context.statusTracker().getStageInfo(s).isDefined()]
        return sum(context.statusStore().lastStageAttempt(s).shuffleWriteBytes() for s in known)
    return run


def test_ingestion_shuffles_payloads_once(spark, tmp_path, shuffled):
    store = str(tmp_path / "raw")
    payloads(spark, BLOBS).write.parquet(store)
    ingest = lambda: tables.ingest_tile_payloads(spark, spark.read.parquet(store), str(tmp_path / "table"), str(tmp_path / "held"))
    assert WHOLE <= shuffled(ingest) < 1.5 * WHOLE
    assert {r.data_handle: bytes(r.payload) for r in ingest().collect()} == dict(BLOBS)


def test_chunk_store_shuffles_chunks_to_store_and_to_check_them(spark, tmp_path, shuffled):
    store = str(tmp_path / "raw")
    payloads(spark, BLOBS).write.parquet(store)
    refs = spark.createDataFrame([("roads", 1, handle) for handle, _ in BLOBS], "layer string, version long, data_handle string")
    assert WHOLE <= shuffled(lambda: chunk_store.write_chunk_store(refs, spark.read.parquet(store), str(tmp_path / "chunks"))) < 4 * WHOLE
