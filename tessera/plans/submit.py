"""Run a configured length job from the command line, also with spark-submit.

    spark-submit --py-files tessera.zip tessera/plans/submit.py job.json

computes the exact or estimated total length of the configured layer, logs it,
and publishes it in kilometers as one line of text at the configured output. An
existing output is an error and stays as it is.
"""

from __future__ import annotations

import argparse
import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions import formatting
from tessera.plans.config import JobConfig
from tessera.plans.jobs import estimate_job, exact_job
from tessera.session import build_session, path_exists


def run(spark: SparkSession, path: str) -> DataFrame:
    """Run the job that the JSON file at ``path`` configures.

    Returns one row: layer, version, mode, total in meters, and value, the
    published line read back. The configuration is checked before any payload is read.
    """
    text = "\n".join(r.value for r in spark.read.text(path, wholetext=True).collect())
    config = JobConfig.from_dict(json.loads(text))
    if not config.output:
        raise ValueError("configuration names no output")
    if path_exists(spark, config.output):
        raise ValueError(f"output {config.output} exists")
    exact = config.mode == "exact"
    result = (exact_job if exact else estimate_job)(spark, config)
    total = result.first()["total" if exact else "estimate"]
    line = spark.range(1).select(formatting.length_text(F.lit(total), "km").alias("value"))
    line.coalesce(1).write.mode("errorifexists").text(config.output)
    return spark.read.text(config.output).select(
        F.lit(config.layer).alias("layer"), F.lit(config.version).cast("long").alias("version"), F.lit(config.mode).alias("mode"),
        F.lit(total).cast("double").alias("total"), "value")


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__, formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("config", help="the job's JSON configuration")
    run(build_session(), parser.parse_args().config).show(truncate=False)


if __name__ == "__main__":
    main()
