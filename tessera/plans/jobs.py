"""The configured batch jobs: estimate or compute a layer's total road length.

Both resolve the catalog, version and layer from a :class:`JobConfig`, run
one Spark job, and log the result in whole meters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.operators import estimation as E
from tessera.operators import totals as TT
from tessera.plans.blob_table import current_blob_table
from tessera.plans.config import JobConfig
from tessera.plans.durable import log_total
from tessera.sources.catalog import Catalog


def estimate_job(spark: SparkSession, config: JobConfig) -> DataFrame:
    """Sampled estimate (n_tiles, n_draws, estimate) of the configured layer version."""
    c = Catalog(spark, config.catalog)
    result = E.estimate_layer_total(c.listing(), current_blob_table(spark, config.catalog), config.layer, config.version,
                                    config.fraction, config.seed)
    return log_total(result, "estimate", config.layer, config.version)


def exact_job(spark: SparkSession, config: JobConfig) -> DataFrame:
    """Exact total (n_tiles, n_segments, total) of the configured layer version."""
    c = Catalog(spark, config.catalog)
    result = TT.exact_layer_total(c.listing(), c.payloads(), config.layer, config.version)
    return log_total(result, "total", config.layer, config.version)
