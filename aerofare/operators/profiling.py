"""Whole-table profiling: previews, column profiles, value counts, nulls, repeats and skew.

Each profile is a single aggregate pass over the table (partial aggregation on every task, one
small final merge) whose one-row result is reshaped with ``unpivot``; no profile collects rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerofare.operators.ordering import number_rows


def preview(df: DataFrame, n: int = 30, order_col: str = "row_id") -> DataFrame:
    """The first ``n`` rows in file order (a top-k, planned as TakeOrderedAndProject)."""
    return df.orderBy(F.col(order_col).asc()).limit(n)


def table_profile(df: DataFrame) -> DataFrame:
    """Name, 1-based position, Spark SQL type and non-null count of every column.

    Includes the table's row and column counts on every row.
    """
    fields = df.schema.fields
    counts = df.agg(F.count(F.lit(1)).alias("_rows"),
                    *[F.count(F.col(f"`{f.name}`")).alias(f"_c{i}") for i, f in enumerate(fields)])
    entries = [
        F.struct(
            F.lit(f.name).alias("column_name"),
            F.lit(i + 1).alias("position"),
            F.lit(f.dataType.simpleString()).alias("data_type"),
            F.col(f"_c{i}").alias("non_null"),
        )
        for i, f in enumerate(fields)
    ]
    return counts.select(F.inline(F.array(*entries)), F.col("_rows").alias("row_count")).withColumn(
        "column_count", F.lit(len(fields)))


def null_counts(df: DataFrame) -> DataFrame:
    """Number of NULLs per column (empty strings are values, not NULLs)."""
    cols = df.columns
    row = df.agg(*[F.count_if(F.col(f"`{c}`").isNull()).alias(c) for c in cols])
    return row.unpivot([], cols, "column_name", "nulls")


def value_counts(df: DataFrame, col: str) -> DataFrame:
    """Rows per distinct non-null value and its share of all non-null values."""
    present = df.filter(F.col(col).isNotNull())
    total = present.agg(F.count(F.lit(1))).scalar()
    return (
        present.groupBy(col)
        .agg(F.count(F.lit(1)).alias("rows"))
        .withColumn("share", F.col("rows") / total)
    )


def repeat_count(df: DataFrame, cols: Sequence[str]) -> Column:
    """Scalar subquery: rows that repeat an earlier row over ``cols`` (rows minus distinct rows)."""
    groups = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
    return groups.agg(F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).cast("bigint")).scalar()


def sample_skewness(x: Column) -> Column:
    """Bias-corrected sample skewness G1 = g1 * sqrt(n(n-1)) / (n-2) as an aggregate expression.

    Spark's ``skewness`` is the population g1 (from numerically stable central moments); the
    correction makes it agree with the usual sample estimator. NULL for fewer than three values
    and 0 when all values are equal.
    """
    n = F.count(x)
    g1 = F.skewness(x)
    corrected = g1 * F.sqrt(n * (n - 1)) / (n - 2)
    return F.when(n < 3, F.lit(None).cast("double")).when(F.var_pop(x) == 0, F.lit(0.0)).otherwise(
        corrected)


def missingness_map(df: DataFrame, block: int = 1000, order_col: str = "row_id") -> DataFrame:
    """NULL rate per column in consecutive blocks of ``block`` rows in ``order_col`` order."""
    cols = df.columns
    flags = df.select(F.col(order_col).alias("_order"),
                      *[F.col(f"`{c}`").isNull().cast("int").alias(c) for c in cols])
    numbered = number_rows(flags, "_order", "_n").withColumn(
        "block", F.floor(F.col("_n") / block).cast("bigint"))
    per_block = numbered.groupBy("block").agg(
        F.count(F.lit(1)).alias("rows"), *[F.sum(c).alias(c) for c in cols])
    long = per_block.unpivot(["block", "rows"], cols, "column_name", "_nulls")
    return long.select("block", "column_name", "rows",
                       (F.col("_nulls") / F.col("rows")).alias("null_rate"))
