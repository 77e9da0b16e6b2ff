"""Numeric and hashing expressions used by splits, metrics and export."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Open bounds of the doubles whose truncation fits in an int.
_BELOW_INT = -(2.0**31) - 1.0
_ABOVE_INT = 2.0**31


def truncate_to_int(col: Column | str) -> Column:
    """Truncate toward zero to int; NaN, infinities and out-of-range values give null.

    Negative values stay negative: -2.9 becomes -2.  Spark orders NaN above every
    number, so the upper bound test also turns NaN into null.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.when((c > F.lit(_BELOW_INT)) & (c < F.lit(_ABOVE_INT)), c.cast("int"))


def relative_error(prediction: Column | str, label: Column | str) -> Column:
    """|prediction - label| / label; null where label is zero."""
    p = F.col(prediction) if isinstance(prediction, str) else prediction
    y = F.col(label) if isinstance(label, str) else label
    return F.try_divide(F.abs(p - y), y)


def hash_bucket(key: Column | str, seed: int, buckets: int = 100) -> Column:
    """Stable bucket of a key: the first 8 hex digits of md5('<seed>:' || key) mod ``buckets``.

    The bucket depends only on the key text and the seed, never on partitioning,
    so a split built on it is the same on any cluster and in SQL engines that
    have md5.
    """
    k = F.col(key) if isinstance(key, str) else key
    digest = F.md5(F.concat(F.lit(f"{seed}:"), k))
    return (F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") % F.lit(buckets)).cast("int")
