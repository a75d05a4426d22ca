"""Text rendering of totals."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

UNITS = {"m": 1.0, "km": 1000.0}


def length_text(total: Column, unit: str = "m") -> Column:
    """A length in meters as whole ``unit`` text, e.g. ``289236283m`` or ``58123km``.

    Rounds half away from zero, prints plain digits with a leading '-' when
    negative and no separators; a null or non-finite total gives null.
    """
    if unit not in UNITS:
        raise ValueError(f"unit must be one of {sorted(UNITS)}, got {unit!r}")
    scaled = total / F.lit(UNITS[unit])
    whole = F.round(scaled, 0).try_cast("decimal(38,0)")
    return F.when(whole.isNotNull(), F.concat(whole.cast("string"), F.lit(unit)))
