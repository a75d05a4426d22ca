"""Spark session settings and the shared work folder."""

from __future__ import annotations

import hashlib
import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Settings every job of this library relies on: UTC timestamps, adaptive
# execution (partition coalescing and skew-join splitting at runtime), Arrow
# transfer to Python workers and no web UI.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "tessera",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the library's settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


@contextmanager
def arrow_rows(spark: SparkSession, most: int) -> Iterator[None]:
    """Jobs run inside send at most ``most`` rows at once to Python, which bounds memory where rows are long."""
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(key)
    spark.conf.set(key, min(most, int(before)) if int(before) > 0 else most)
    try:
        yield
    finally:
        spark.conf.set(key, before)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and work tables.

    Jobs that keep durable state (progress, quarantines, stream checkpoints)
    put it below this folder so that it survives the loss of any executor.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master or ""
        if not master.startswith("local"):
            raise RuntimeError(
                "no checkpoint folder: set spark.checkpoint.dir (or call "
                "SparkContext.setCheckpointDir) to a folder shared by the cluster")
        # A local-mode session runs every task on this machine, so a folder
        # of its own is shared by all of them.
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tessera-"))
        root = spark.sparkContext.getCheckpointDir()
    # Spark adds a random folder for each context; the folder above it stays the
    # same, so that a program started anew finds what it stored.
    return re.sub(r"/[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}$", "", root.rstrip("/"))


def work_path(spark: SparkSession, *parts: str, unique: bool = False) -> str:
    """A path below the checkpoint root; ``unique`` adds a fresh random leaf."""
    segments = [checkpoint_root(spark), "tessera", *parts]
    if unique:
        segments.append(uuid.uuid4().hex)
    return "/".join(segments)



def stored_path(spark: SparkSession, name: str, *inputs: object) -> str:
    """The folder below the checkpoint root where job ``name`` keeps its state for these inputs.

    The same inputs lead to the same folder in every session.
    """
    return work_path(spark, name, hashlib.sha1(repr(inputs).encode()).hexdigest()[:20])


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath, hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, on whatever file system the cluster uses."""
    hpath, fs = _hadoop_path(spark, path)
    return bool(fs.exists(hpath))


def write_marker(spark: SparkSession, path: str) -> None:
    """Create an empty marker file, overwriting any earlier one."""
    hpath, fs = _hadoop_path(spark, path)
    fs.create(hpath, True).close()


def stored_files(spark: SparkSession, path: str) -> list[tuple[str, int, int]]:
    """(path, bytes, time of last change) of each data file in ``path``, in order of path."""
    hpath, fs = _hadoop_path(spark, path)
    found, files = [], fs.listFiles(hpath, True)
    while files.hasNext():
        status = files.next()
        if not status.getPath().getName().startswith(("_", ".")):
            found.append((status.getPath().toString(), status.getLen(), status.getModificationTime()))
    return sorted(found)


def bytes_read(spark: SparkSession, group: str) -> int:
    """Bytes that the tasks of a finished job group read from storage, as Spark counted them."""
    context = spark.sparkContext._jsc.sc()
    context.listenerBus().waitUntilEmpty()
    jobs = [context.statusTracker().getJobInfo(job).get() for job in context.statusTracker().getJobIdsForGroup(group)]
    stages = {stage for job in jobs for stage in job.stageIds()}
    return sum(context.statusStore().lastStageAttempt(stage).inputBytes() for stage in stages)


def unit_size(files: int, units: int = 16) -> int:
    """How many of ``files`` a resumable job handles at once: at least eight, and all of them in ``units`` steps, each for the whole cluster."""
    return max(8, -(-files // units))
