"""Ready-to-run jobs over a catalog folder.

Each function takes a session and the folder holding ``tile_listing``,
``tile_payloads``, ``map_layers`` and ``catalog_versions`` (one Parquet file or
folder each), plus the job's parameters with their usual defaults, and
returns a lazy DataFrame. Estimates look the drawn tiles' blobs up in the ingested
blob table, which is brought up to date first. Jobs that write (publishing, ingestion, durable
progress) place their output below the session's checkpoint folder unless a
location is given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions import formatting
from tessera.operators import estimation as E
from tessera.operators import quality as Q
from tessera.operators import segments as G
from tessera.operators import snapshot as S
from tessera.operators import totals as TT
from tessera.plans import blob_table
from tessera.sources.catalog import Catalog

ROAD_LAYER = "road-topology"
GENERALIZED_LAYER = "road-topology-generalized"
VERSION = 4
FRACTION = 0.001
SEED = 42


def layer_snapshot(spark: SparkSession, root: str, layer: str = ROAD_LAYER,
                   version: int = VERSION) -> DataFrame:
    """Live tiles of a layer as of a catalog version, with their payload handles."""
    return S.layer_snapshot(Catalog(spark, root).listing(), layer, version)


def snapshot_as_of_time(spark: SparkSession, root: str, layer: str = ROAD_LAYER,
                        at: str = "2026-05-01 00:00:00") -> DataFrame:
    """Live tiles of a layer as of a wall-clock time (the latest version committed by then)."""
    c = Catalog(spark, root)
    return S.snapshot_as_of_time(c.listing(), c.versions(), layer, at)


def sample_tiles_with_replacement(spark: SparkSession, root: str, layer: str = ROAD_LAYER,
                                  version: int = VERSION, fraction: float = 0.05,
                                  seed: int | None = SEED) -> DataFrame:
    """Live tiles drawn a Poisson number of times each, before any payload is read."""
    return E.sample_layer(Catalog(spark, root).listing(), layer, version, fraction, seed)


def fetch_tile_payloads(spark: SparkSession, root: str, layer: str = ROAD_LAYER,
                        version: int = VERSION) -> DataFrame:
    """Stored payload bytes of every live tile; a live tile without a blob fails the job."""
    from tessera.operators import payloads as P

    c = Catalog(spark, root)
    snap = S.layer_snapshot(c.listing(), layer, version).select("tile_id", "data_handle")
    return P.fetch_payloads(snap, c.payloads(), fail=True)


def decode_road_tiles(spark: SparkSession, root: str, layer: str = ROAD_LAYER,
                      version: int = VERSION) -> DataFrame:
    """Live road tiles decoded into nested segment rows, in payload order."""
    from tessera.operators import payloads as P

    c = Catalog(spark, root)
    snap = S.layer_snapshot(c.listing(), layer, version).select("tile_id", "data_handle")
    return P.decode_tiles(snap, c.payloads(), fail=True).select("tile_id", "segments")


def tile_length_totals(spark: SparkSession, root: str, layer: str = ROAD_LAYER,
                       version: int = VERSION) -> DataFrame:
    """Segment count and total length of every live tile."""
    c = Catalog(spark, root)
    return TT.tile_length_totals(c.listing(), c.payloads(), layer, version).select(
        "tile_id", "n_segments", "tile_total")


def exact_layer_total(spark: SparkSession, root: str, layer: str = ROAD_LAYER,
                      version: int = VERSION) -> DataFrame:
    """Exact total segment length of a layer version, decoding every live tile."""
    c = Catalog(spark, root)
    return TT.exact_layer_total(c.listing(), c.payloads(), layer, version)


def format_length_summary(spark: SparkSession, root: str, layer: str = ROAD_LAYER,
                          version: int = VERSION, unit: str = "m") -> DataFrame:
    """The exact layer total as one line of text in whole meters or kilometers."""
    total = exact_layer_total(spark, root, layer, version)
    return total.select(formatting.length_text(F.col("total"), unit).alias("value"))


def estimate_layer_total(spark: SparkSession, root: str, layer: str = ROAD_LAYER,
                         version: int = VERSION, fraction: float = FRACTION,
                         seed: int | None = SEED) -> DataFrame:
    """Sampled estimate of a layer total, reading only the drawn tiles' payloads."""
    c = Catalog(spark, root)
    return E.estimate_layer_total(c.listing(), blob_table.current_blob_table(spark, root), layer, version, fraction, seed)


def estimate_with_standard_error(spark: SparkSession, root: str, layer: str = ROAD_LAYER,
                                 version: int = VERSION, fraction: float = FRACTION,
                                 seed: int | None = SEED) -> DataFrame:
    """Sampled estimate with its standard error and a 95% interval."""
    c = Catalog(spark, root)
    return E.estimate_with_standard_error(c.listing(), blob_table.current_blob_table(spark, root), layer, version, fraction, seed)


def estimate_by_road_class(spark: SparkSession, root: str, layer: str = ROAD_LAYER,
                           version: int = VERSION, fraction: float = FRACTION,
                           seed: int | None = SEED) -> DataFrame:
    """Sampled estimate of road length per road class from one shared sample."""
    c = Catalog(spark, root)
    return E.estimate_by_road_class(c.listing(), blob_table.current_blob_table(spark, root), layer, version, fraction, seed)


def repeated_estimate_study(spark: SparkSession, root: str, layer: str = ROAD_LAYER,
                            version: int = VERSION, fraction: float = FRACTION,
                            runs: int = 200) -> DataFrame:
    """Spread of the sampled estimator over many seeds against the exact total."""
    c = Catalog(spark, root)
    totals = TT.tile_length_totals(c.listing(), c.payloads(), layer, version)
    return E.repeated_estimate_study(totals, fraction, runs)


def adaptive_fraction_estimate(spark: SparkSession, root: str, layer: str = ROAD_LAYER,
                               version: int = VERSION, initial_fraction: float = FRACTION,
                               target: float = 0.02, seed: int | None = SEED) -> DataFrame:
    """Estimate with a fraction doubled round by round until the relative error meets a target."""
    c = Catalog(spark, root)
    return E.adaptive_fraction_estimate(c.listing(), blob_table.current_blob_table(spark, root), layer, version,
                                        initial_fraction, target, seed)


def model_assisted_estimate(spark: SparkSession, root: str, layer: str = ROAD_LAYER,
                            version: int = VERSION, fraction: float = FRACTION,
                            seed: int | None = SEED) -> DataFrame:
    """Regression estimate of a layer total from a sample plus payload sizes of all tiles."""
    c = Catalog(spark, root)
    return E.model_assisted_estimate(c.listing(), blob_table.current_blob_table(spark, root), layer, version, fraction, seed)


def length_by_road_class(spark: SparkSession, root: str, layer: str = ROAD_LAYER,
                         version: int = VERSION) -> DataFrame:
    """Exact road length per road class."""
    c = Catalog(spark, root)
    return TT.length_by_road_class(c.listing(), c.payloads(), layer, version)


def parent_tile_rollup(spark: SparkSession, root: str, layer: str = ROAD_LAYER,
                       version: int = VERSION, parent_level: int = 10) -> DataFrame:
    """Tile totals rolled up to ancestor tiles of a coarser level."""
    c = Catalog(spark, root)
    return TT.parent_tile_rollup(c.listing(), c.payloads(), c.layers(), layer, version, parent_level)


def road_class_mix_by_parent_tile(spark: SparkSession, root: str, layer: str = ROAD_LAYER,
                                  version: int = VERSION, parent_level: int = 10) -> DataFrame:
    """Road length per ancestor tile and road class, with each class's share."""
    c = Catalog(spark, root)
    return TT.road_class_mix_by_parent_tile(c.listing(), c.payloads(), c.layers(), layer, version,
                                            parent_level)


def top_tiles_by_length(spark: SparkSession, root: str, layer: str = ROAD_LAYER,
                        version: int = VERSION, k: int = 100) -> DataFrame:
    """The k live tiles with the most road length."""
    c = Catalog(spark, root)
    return TT.top_tiles_by_length(c.listing(), c.payloads(), layer, version, k)


def tile_length_histogram(spark: SparkSession, root: str, layer: str = ROAD_LAYER,
                          version: int = VERSION) -> DataFrame:
    """Live tiles and road length per decade of tile total."""
    c = Catalog(spark, root)
    return TT.tile_length_histogram(c.listing(), c.payloads(), layer, version)


def empty_live_tiles(spark: SparkSession, root: str, layer: str = ROAD_LAYER,
                     version: int = VERSION) -> DataFrame:
    """Live tiles whose payload holds no segment."""
    c = Catalog(spark, root)
    return TT.empty_live_tiles(c.listing(), c.payloads(), layer, version)


def generalized_vs_detailed_totals(spark: SparkSession, root: str, version: int = VERSION,
                                   ratio: float = 0.5) -> DataFrame:
    """Detailed against generalized road length per level-11 area, flagging disagreement."""
    c = Catalog(spark, root)
    return TT.generalized_vs_detailed_totals(c.listing(), c.payloads(), version, ratio,
                                             ROAD_LAYER, GENERALIZED_LAYER)


def layer_totals_by_version(spark: SparkSession, root: str, layer: str = ROAD_LAYER) -> DataFrame:
    """Exact totals of a layer at every catalog version, flagging unreadable tiles."""
    c = Catalog(spark, root)
    return TT.layer_totals_by_version(c.listing(), c.payloads(), c.versions(), layer)


def duplicate_segments_within_tile(spark: SparkSession, root: str, layer: str = ROAD_LAYER,
                                   version: int = VERSION) -> DataFrame:
    """Segments stored more than once in the same tile."""
    c = Catalog(spark, root)
    return G.duplicate_segments_within_tile(c.listing(), c.payloads(), layer, version)


def segments_in_several_tiles(spark: SparkSession, root: str, layer: str = ROAD_LAYER,
                              version: int = VERSION) -> DataFrame:
    """Segment ids that occur in more than one live tile."""
    c = Catalog(spark, root)
    return G.segments_in_several_tiles(c.listing(), c.payloads(), layer, version)


def segment_length_anomalies(spark: SparkSession, root: str, layer: str = ROAD_LAYER,
                             version: int = VERSION, max_length: float = G.MAX_LENGTH) -> DataFrame:
    """Segment entries with missing, non-positive, non-finite or implausible lengths."""
    c = Catalog(spark, root)
    return G.segment_length_anomalies(c.listing(), c.payloads(), layer, version, max_length)


def distinct_segment_count(spark: SparkSession, root: str, layer: str = ROAD_LAYER,
                           version: int = VERSION) -> DataFrame:
    """Segment entries, distinct segment ids and repeated ids."""
    c = Catalog(spark, root)
    return G.distinct_segment_count(c.listing(), c.payloads(), layer, version)


def approx_distinct_segments(spark: SparkSession, root: str, layer: str = ROAD_LAYER,
                             version: int = VERSION) -> DataFrame:
    """Approximate distinct segment ids in one pass."""
    c = Catalog(spark, root)
    return G.approx_distinct_segments(c.listing(), c.payloads(), layer, version)


def approx_tile_length_quantiles(spark: SparkSession, root: str, layer: str = ROAD_LAYER,
                                 version: int = VERSION) -> DataFrame:
    """Approximate quantiles of tile totals."""
    c = Catalog(spark, root)
    return G.approx_tile_length_quantiles(TT.tile_length_totals(c.listing(), c.payloads(), layer, version))


def segment_version_diff(spark: SparkSession, root: str, layer: str = ROAD_LAYER,
                         version_a: int = 3, version_b: int = VERSION) -> DataFrame:
    """Segments added, removed or changed in length between two versions."""
    c = Catalog(spark, root)
    return G.segment_version_diff(c.listing(), c.payloads(), layer, version_a, version_b)


def tile_version_diff(spark: SparkSession, root: str, layer: str = ROAD_LAYER,
                      version_a: int = 3, version_b: int = VERSION) -> DataFrame:
    """Tiles added, removed or rewritten between two versions."""
    return S.tile_version_diff(Catalog(spark, root).listing(), layer, version_a, version_b)


def tile_length_delta(spark: SparkSession, root: str, layer: str = ROAD_LAYER,
                      version_a: int = 3, version_b: int = VERSION) -> DataFrame:
    """Total length before and after, for tiles changed between two versions."""
    c = Catalog(spark, root)
    return TT.tile_length_delta(c.listing(), c.payloads(), layer, version_a, version_b)


def tile_change_history(spark: SparkSession, root: str, layer: str = ROAD_LAYER) -> DataFrame:
    """Every tile's ordered change history."""
    return S.tile_change_history(Catalog(spark, root).listing(), layer)


def version_change_summary(spark: SparkSession, root: str) -> DataFrame:
    """Tiles added, rewritten, deleted and added back per layer and version."""
    return S.version_change_summary(Catalog(spark, root).listing())


def live_tile_counts_by_layer(spark: SparkSession, root: str) -> DataFrame:
    """Live and removed tiles of every layer at every catalog version."""
    c = Catalog(spark, root)
    return S.live_tile_counts(c.listing(), c.layers(), c.versions())


def tile_content_age(spark: SparkSession, root: str, layer: str = ROAD_LAYER,
                     version: int = VERSION) -> DataFrame:
    """How long ago each live tile's content last changed."""
    c = Catalog(spark, root)
    return S.tile_content_age(c.listing(), c.versions(), layer, version)


def commit_timeline(spark: SparkSession, root: str) -> DataFrame:
    """Commit times of catalog versions with on-time and late change counts."""
    c = Catalog(spark, root)
    return Q.commit_timeline(c.listing(), c.versions())


def late_listing_rows(spark: SparkSession, root: str) -> DataFrame:
    """Changes that arrived after the next catalog version was committed."""
    c = Catalog(spark, root)
    return Q.late_listing_rows(c.listing(), c.versions())


def listing_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Data quality of the raw listing per layer."""
    c = Catalog(spark, root)
    return Q.listing_quality_report(c.listing(), c.versions())


def orphan_payloads(spark: SparkSession, root: str) -> DataFrame:
    """Stored blobs that no listing row references."""
    c = Catalog(spark, root)
    return Q.orphan_payloads(c.listing(), c.payloads())


def blob_retention_candidates(spark: SparkSession, root: str, keep_from: int = VERSION) -> DataFrame:
    """Blobs no longer needed when only versions from ``keep_from`` on are kept."""
    c = Catalog(spark, root)
    return Q.blob_retention_candidates(c.listing(), c.payloads(), keep_from)


def storage_bytes_by_version(spark: SparkSession, root: str) -> DataFrame:
    """Road payload bytes written per version and live per snapshot."""
    c = Catalog(spark, root)
    return Q.storage_bytes_by_version(c.listing(), c.payloads(), c.layers())


def validate_tile_payloads(spark: SparkSession, root: str, quarantine_path: str | None = None) -> DataFrame:
    """Write road blobs that are missing, undecodable or fail their checksum to a quarantine table, and return it."""
    from tessera import session

    c = Catalog(spark, root)
    path = quarantine_path or session.stored_path(spark, "faulty_payloads", root)
    faults = Q.validate_tile_payloads(c.listing(), c.payloads(), c.layers())
    faults.write.mode("overwrite").parquet(path)
    return spark.read.schema(faults.schema).parquet(path)


def decode_payloads_by_descriptor(spark: SparkSession, root: str, layer: str = ROAD_LAYER,
                                  version: int = VERSION, descriptor_set: bytes | None = None,
                                  message: str | None = None,
                                  fields: tuple[str, ...] | None = ("segment",)) -> DataFrame:
    """Live tiles' payloads decoded by a protobuf descriptor (the road tile schema by default)."""
    from tessera.functions import tile_codec
    from tessera.operators import payloads as P

    c = Catalog(spark, root)
    snap = S.layer_snapshot(c.listing(), layer, version).select("tile_id", "data_handle")
    fetched = P.fetch_payloads(snap, c.payloads(), fail=True).drop("payload_bytes")
    return P.decode_by_descriptor(fetched, descriptor_set or tile_codec.road_tile_descriptor_set(),
                                  message or tile_codec.ROAD_TILE_MESSAGE, fields)


def estimate_from_file_store(spark: SparkSession, root: str, layer: str = ROAD_LAYER,
                             version: int = VERSION, fraction: float = FRACTION,
                             seed: int | None = SEED, folder: str | None = None) -> DataFrame:
    """Sampled estimate reading payloads from one file per blob, opening only drawn files.

    Without ``folder``, the blob store is first written as files to a fresh
    folder below the checkpoint root.
    """
    from tessera import session
    from tessera.sources import file_store

    c = Catalog(spark, root)
    if folder is None:
        folder = session.work_path(spark, "blob_files", unique=True)
        file_store.count_files(file_store.write_blob_files(c.payloads(), folder)).collect()
    drawn = E.sample_layer(c.listing(), layer, version, fraction, seed)
    totals = file_store.read_tile_summaries(drawn, folder, fail=True)
    return E.horvitz_thompson(totals, fraction).select("n_tiles", "n_draws", "estimate")


def publish_total_summary(spark: SparkSession, root: str, layer: str = ROAD_LAYER,
                          version: int = VERSION, output: str | None = None) -> DataFrame:
    """Publish the exact total in kilometers as one text line in a single-partition location."""
    from tessera.plans import durable

    return durable.publish_total_summary(spark, root, layer, version, output)


def resumable_exact_total(spark: SparkSession, root: str, layer: str = ROAD_LAYER,
                          version: int = VERSION, state_root: str | None = None) -> DataFrame:
    """Exact total with durable progress; a restart resumes without double counting."""
    from tessera.plans import durable

    return durable.resumable_exact_total(spark, root, layer, version, state_root)


def incremental_layer_total(spark: SparkSession, root: str, layer: str = ROAD_LAYER,
                            version: int = VERSION, state_root: str | None = None) -> DataFrame:
    """Exact total at a version from stored per-tile totals of the previous version."""
    from tessera import session
    from tessera.plans import durable

    state_root = state_root or session.stored_path(spark, "incremental", root)
    return durable.incremental_layer_total(spark, root, layer, version, state_root)


def ingest_tile_listing(spark: SparkSession, root: str, table_root: str | None = None) -> DataFrame:
    """Validate and load the raw listing into a table partitioned by layer, quarantining bad rows."""
    from tessera import session
    from tessera.plans import tables

    base = table_root or session.stored_path(spark, "ingest_listing", root)
    c = Catalog(spark, root)
    return tables.ingest_tile_listing(spark, c.path("tile_listing"), c.layers(), c.versions(),
                                      f"{base}/table", f"{base}/quarantine")


def ingest_tile_payloads(spark: SparkSession, root: str, table_root: str | None = None) -> DataFrame:
    """Load the blob store into a table keyed by handle, quarantining conflicting handles."""
    from tessera import session
    from tessera.plans import tables

    base = table_root or session.stored_path(spark, "ingest_payloads", root)
    return tables.ingest_tile_payloads(spark, Catalog(spark, root).payloads(), f"{base}/table",
                                       f"{base}/quarantine")


def decode_segments_table(spark: SparkSession, root: str, table_root: str | None = None) -> DataFrame:
    """Decode every referenced road blob once into a flat segment table, resumably."""
    from tessera import session
    from tessera.plans import tables

    c = Catalog(spark, root)
    base = table_root or session.stored_path(spark, "segments_table", sorted(c.payloads().inputFiles()))
    return tables.decode_segments_table(spark, c.listing(), c.payloads(), c.layers(), f"{base}/table",
                                        f"{base}/quarantine", f"{base}/decoded")


def snapshot_table_upsert(spark: SparkSession, root: str, layer: str = ROAD_LAYER,
                          version: int = VERSION, table_path: str | None = None) -> DataFrame:
    """Merge a layer's changes version by version into a stored snapshot table."""
    from tessera import session
    from tessera.plans import tables

    path = table_path or session.stored_path(spark, "snapshot_table", root, layer)
    return tables.snapshot_table_upsert(spark, Catalog(spark, root).listing(), layer, version, path)


def snapshot_segments_export(spark: SparkSession, root: str, layer: str = ROAD_LAYER,
                             version: int = VERSION, parent_level: int = 8,
                             export_root: str | None = None) -> DataFrame:
    """Write live segments as a table partitioned by ancestor tile and read it back."""
    from tessera import session
    from tessera.plans import tables

    out = export_root or session.stored_path(spark, "segments_export", root)
    c = Catalog(spark, root)
    return tables.snapshot_segments_export(spark, c.listing(), c.payloads(), c.layers(), layer, version,
                                           parent_level, out)


def exact_layer_total_job(spark: SparkSession, root: str, layer: str = ROAD_LAYER,
                          version: int = VERSION) -> DataFrame:
    """The configured exact-total job: resolve catalog, version and layer, compute, log."""
    from tessera.plans.config import JobConfig
    from tessera.plans.jobs import exact_job

    config = JobConfig.from_dict({"input_catalogs": {"map": {"path": root, "version": version}},
                                  "alias": "map", "layer": layer})
    return exact_job(spark, config)


def estimate_layer_total_job(spark: SparkSession, root: str, layer: str = ROAD_LAYER,
                             version: int = VERSION, fraction: float = FRACTION,
                             seed: int | None = SEED) -> DataFrame:
    """The configured estimate job: resolve catalog, version and layer, estimate, log."""
    from tessera.plans.config import JobConfig
    from tessera.plans.jobs import estimate_job

    config = JobConfig.from_dict({"input_catalogs": {"map": {"path": root, "version": version}},
                                  "alias": "map", "layer": layer, "fraction": fraction, "seed": seed})
    return estimate_job(spark, config)


def unchanged_tile_rewrites(spark: SparkSession, root: str) -> DataFrame:
    """Road tile rewrites that changed no segment: publishers can avoid them, consumers skip them."""
    c = Catalog(spark, root)
    return Q.unchanged_tile_rewrites(c.listing(), c.payloads(), c.layers())


def layer_coverage_gaps(spark: SparkSession, root: str, version: int = VERSION, area_level: int = 8) -> DataFrame:
    """Areas that have roads but lack tiles of other map layers."""
    c = Catalog(spark, root)
    return Q.layer_coverage_gaps(c.listing(), c.layers(), ROAD_LAYER, version, area_level)


def configured_length_job(spark: SparkSession, root: str, layer: str = ROAD_LAYER, version: int = VERSION,
                          mode: str = "exact") -> DataFrame:
    """Write a job configuration for the catalog and run it as the submitted program does."""
    import json

    from tessera import session
    from tessera.plans import submit

    folder = session.work_path(spark, "configured", unique=True)
    document = {"input_catalogs": {"map": {"path": root, "version": version}}, "output_catalog": {"path": f"{folder}/published"},
                "alias": "map", "layer": layer, "mode": mode}
    spark.createDataFrame([(json.dumps(document),)], "value string").coalesce(1).write.text(f"{folder}/config")
    return submit.run(spark, f"{folder}/config")


def payload_field_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Encoded fields of road payloads per version, to notice fields that readers of an older schema miss."""
    c = Catalog(spark, root)
    return Q.payload_field_inventory(c.listing(), c.payloads(), c.layers())


def compact_catalog_history(spark: SparkSession, root: str, oldest: int = VERSION, out: str | None = None) -> DataFrame:
    """Write the catalog anew with its history from version ``oldest`` on and the blobs still needed."""
    from tessera import session
    from tessera.plans import tables

    c = Catalog(spark, root)
    return tables.compact_catalog_history(spark, c.listing(), c.payloads(), oldest,
                                          out or session.work_path(spark, "compacted", unique=True))


def reproducible_layer_total(spark: SparkSession, root: str, layer: str = ROAD_LAYER, version: int = VERSION) -> DataFrame:
    """Exact total of a layer version that is the same to the last bit in every run."""
    from tessera.operators import exact_sums

    c = Catalog(spark, root)
    return exact_sums.reproducible_layer_total(c.listing(), c.payloads(), layer, version)
