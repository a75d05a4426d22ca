"""Rendering totals as text."""

import pytest
from pyspark.sql import functions as F

from tessera.functions.formatting import length_text


@pytest.mark.parametrize("value,unit,text", [
    (2.5, "m", "3m"), (-2.5, "m", "-3m"), (289236283.47, "m", "289236283m"),
    (58123456.0, "km", "58123km"), (0.4, "m", "0m"), (-0.4, "m", "0m"), (1499.5, "km", "1km"),
])
def test_length_text(spark, value, unit, text):
    row = spark.range(1).select(length_text(F.lit(value), unit).alias("v")).first()
    assert row.v == text


def test_null_total_gives_null(spark):
    assert spark.range(1).select(length_text(F.lit(None).cast("double")).alias("v")).first().v is None
