"""Generic data quality checks. Each returns its violations, so an empty result means it passed."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.joins import lookup_join


class DataQualityError(RuntimeError):
    """Raised when data violates a blocking data quality rule."""


def _value_counts(df: DataFrame, column: str) -> DataFrame:
    values_df = df.select(F.col(column).alias("value")).dropna()
    return values_df.groupBy("value").agg(F.count("*").alias("n_records"))


def check_unique(df: DataFrame, column: str) -> DataFrame:
    """Return each duplicated ``value`` with its ``n_records``. Nulls are ignored."""
    return _value_counts(df, column).filter(F.col("n_records") > 1)


def check_not_null(df: DataFrame, *columns: str) -> DataFrame:
    """Return each row once per null in ``columns``, naming the null column in ``column_name``."""
    null_conditions = {column: F.col(column).isNull() for column in columns}
    null_columns = F.array_compact(
        F.array(*(F.when(is_null, name) for name, is_null in null_conditions.items()))
    )
    violations_df = df.filter(reduce(or_, null_conditions.values()))
    return violations_df.select(F.explode(null_columns).alias("column_name"), "*")


def check_accepted_values(
    df: DataFrame, column: str, allowed_values: Sequence[object] | DataFrame
) -> DataFrame:
    """Return each ``value`` not in ``allowed_values`` with its ``n_records``. Nulls are ignored.

    ``allowed_values`` is a sequence or a single-column DataFrame.
    """
    if isinstance(allowed_values, DataFrame):
        return _value_counts(df, column).join(
            allowed_values.toDF("value"), "value", "anti"
        )
    return _value_counts(df.filter(~F.col(column).isin(*allowed_values)), column)


def check_relationships(
    child_df: DataFrame, foreign_key: str, parent_df: DataFrame, parent_key: str
) -> DataFrame:
    """Return the child rows whose foreign key has no match in the parent. Null keys are ignored."""
    parent_keys_df = parent_df.select(F.col(parent_key).alias(foreign_key)).distinct()
    orphans_df = lookup_join(
        child_df.filter(F.col(foreign_key).isNotNull()),
        parent_keys_df,
        [foreign_key],
        "anti",
    )
    return orphans_df.select(*child_df.columns)


def check_positive(df: DataFrame, column: str) -> DataFrame:
    """Return the rows where ``column`` is zero or negative. Nulls are ignored."""
    return df.filter(F.col(column) <= 0)
