"""Deterministic pseudorandom values derived by hashing a seed (``key``) with column values.

Unlike ``rand``, the results do not depend on row order, partitioning or task retries.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

_DOUBLE_BITS = 53


def random_long(key: Column, salt: str, *id_cols: Column | str) -> Column:
    """Return a pseudorandom bigint per ``id_cols`` value. Different salts give independent values for one key."""
    return F.xxhash64(key.cast("long"), F.lit(salt), *id_cols)


def uniform(key: Column, salt: str, *id_cols: Column | str) -> Column:
    """Return a pseudorandom double in [0, 1) per ``id_cols`` value."""
    return F.shiftrightunsigned(
        random_long(key, salt, *id_cols), 64 - _DOUBLE_BITS
    ) / float(2**_DOUBLE_BITS)


def required_sample_size(error: float, risk: float = 1e-6) -> int:
    """Return the sample size needed to estimate a proportion or CDF within ``error`` at confidence ``1 - risk``.

    Uses Hoeffding's bound, which the Dvoretzky-Kiefer-Wolfowitz inequality extends to all quantiles simultaneously.
    """
    if not (0 < error < 1 and 0 < risk < 1):
        raise ValueError(
            f"error and risk must lie between 0 and 1, not {error} and {risk}"
        )
    return math.ceil(math.log(2 / risk) / (2 * error**2))
