"""Deterministic keys derived from column values, stable across runs."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def _null_to_empty(column: str) -> Column:
    return F.coalesce(F.col(column), F.lit(""))


def surrogate_key(*columns: str) -> Column:
    """Return the MD5 hex digest of the underscore-joined columns, with nulls as empty strings."""
    return F.md5(F.concat_ws("_", *map(_null_to_empty, columns)))


def hash_bucket(column: str, num_buckets: int) -> Column:
    """Hash a string to a bucket in ``[0, num_buckets)`` using MD5, reproducible outside Spark."""
    hash_prefix = F.substring(F.md5(_null_to_empty(column)), 1, 8)
    return (F.conv(hash_prefix, 16, 10).cast("long") % num_buckets).cast("int")


def normalize_name(column: str) -> Column:
    """Normalize a person's name to sorted uppercase tokens; return null if there are none."""
    tokens = F.array_remove(F.split(F.upper(column), r"[ \t\r\n,]"), "")
    return F.nullif(F.array_join(F.sort_array(tokens), " "), F.lit(""))
