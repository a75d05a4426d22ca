"""Reproducible Poisson draws computed from a hash of the tile id.

Each tile gets a uniform 52-bit number ``h`` from the MD5 of ``'<seed>:' ||
tile_id``; the number of draws is the Poisson quantile of ``h``: the count of
thresholds ``T_k = floor(P(K <= k) * 2^52)`` that are <= ``h``. Draws are
independent across tiles, need no shuffle, do not change when the data is
repartitioned, and can be replayed by any SQL engine that has MD5.
"""

from __future__ import annotations

import math
import random

from pyspark.sql import Column
from pyspark.sql import functions as F

SCALE = 2 ** 52
TAIL = 1e-12


def check_fraction(fraction: float) -> float:
    """A sampling fraction must be finite and > 0; values above 1 are allowed."""
    try:
        value = float(fraction)
    except (TypeError, ValueError):
        raise ValueError(f"sampling fraction must be a number, got {fraction!r}") from None
    if not math.isfinite(value) or value <= 0:
        raise ValueError(f"sampling fraction must be finite and > 0, got {fraction!r}")
    return value


def poisson_thresholds(fraction: float) -> list[int]:
    """``floor(CDF(k) * 2^52)`` for k = 0, 1, ... while the upper tail is >= 1e-12."""
    fraction = check_fraction(fraction)
    thresholds = []
    pmf = math.exp(-fraction)
    cdf = pmf
    k = 0
    while 1.0 - cdf >= TAIL and (k <= fraction or pmf > TAIL / SCALE):
        thresholds.append(math.floor(cdf * SCALE))
        k += 1
        # A running product would stay 0 where exp(-fraction) is too small for a float.
        pmf = pmf * fraction / k if fraction < 500 else math.exp(k * math.log(fraction) - fraction - math.lgamma(k + 1))
        cdf += pmf
    return thresholds or [math.floor(cdf * SCALE)]


def resolve_seed(seed: int | None) -> int:
    """An explicit seed, or a fresh random one when none is given."""
    return int(seed) if seed is not None else random.SystemRandom().randrange(2 ** 31)


def uniform_hash(key: Column, seed: int) -> Column:
    """A 52-bit integer, uniform over [0, 2^52), from ``md5('<seed>:' || key)``."""
    digest = F.md5(F.concat(F.lit(f"{seed}:"), key))
    return F.conv(F.substring(digest, 1, 13), 16, 10).cast("long")


def draws_column(key: Column, fraction: float, seed: int) -> Column:
    """Number of Poisson(``fraction``) draws of the row identified by ``key``."""
    h = uniform_hash(key, seed)
    return F.size(F.filter(F.array(*map(F.lit, poisson_thresholds(fraction))), lambda t: h >= t))


def sampled_predicate(key: Column, fraction: float, seed: int) -> Column:
    """True for rows drawn at least once; cheap enough to push below a shuffle."""
    return uniform_hash(key, seed) >= F.lit(poisson_thresholds(fraction)[0])
