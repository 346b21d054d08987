"""Array helpers for feature vectors held as ``array<double>``.

Spark evaluates higher-order functions (``transform``, ``aggregate``) row by
row without code generation, so any per-row value a lambda needs (a norm, a
lookup map) is computed once in its own column first and the lambda only
references it.  Each such column is used twice (guard and lambda), which
keeps the optimizer from folding it back into the lambda.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def l2_norm(values: Column) -> Column:
    """Euclidean norm of a numeric array."""
    return F.sqrt(F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x * x))


def array_sum(values: Column) -> Column:
    """Sum of a numeric array."""
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)


def with_unit_norm(df: DataFrame, input_col: str, output_col: str) -> DataFrame:
    """Adds ``output_col``: ``input_col`` scaled to unit Euclidean norm; zeros stay zeros."""
    norm = F.col("_norm")
    scaled = F.when(norm > 0, F.transform(F.col(input_col), lambda x: x / norm)).otherwise(F.col(input_col))
    return df.withColumn("_norm", l2_norm(F.col(input_col))).withColumn(output_col, scaled).drop("_norm")


def with_dense(df: DataFrame, indices_col: str, values_col: str, width: Column, output_col: str) -> DataFrame:
    """Adds a dense ``array<double>`` of ``width`` from 0-based sparse indices and values.

    The indices must be distinct; callers check that before densifying.
    """
    lookup = F.col("_lookup")
    slots = F.sequence(F.lit(0), width - 1)
    dense = F.when(width <= 0, F.array().cast("array<double>")).when(
        F.size(lookup) == 0, F.array_repeat(F.lit(0.0), width)).otherwise(
        F.transform(slots, lambda i: F.coalesce(F.element_at(lookup, i), F.lit(0.0))))
    return (df.withColumn("_lookup", F.map_from_arrays(F.col(indices_col), F.col(values_col)))
            .withColumn(output_col, dense).drop("_lookup"))


def strictly_increasing(values: Column) -> Column:
    """True when an array is sorted ascending without repeats or nulls."""
    return (
        (F.array_sort(values) == values)
        & (F.size(F.array_distinct(values)) == F.size(values))
        & ~F.exists(values, lambda x: x.isNull())
    )
