"""Data-quality checks and profiles.

Each check returns a small DataFrame of results, so a caller can store, compare or
print it; raising is a separate policy applied after every check has been evaluated.
Profiles compute all columns in one aggregate pass and unpivot the single result row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

CHECK_SCHEMA = "check string, expected bigint, actual bigint, passed boolean"


class QualityCheckError(RuntimeError):
    """Raised after a report when some checks failed."""


def check_expectations(spark: SparkSession, checks: Sequence[tuple[str, DataFrame, int]]) -> DataFrame:
    """``(name, one-value DataFrame, expected)`` triples to one report row each."""
    rows = [df.select(F.lit(name).alias("check"), F.lit(expected).cast("long").alias("expected"),
                      F.col(df.columns[0]).cast("long").alias("actual"))
            for name, df, expected in checks]
    report = rows[0]
    for r in rows[1:]:
        report = report.unionByName(r)
    return report.withColumn("passed", F.coalesce(F.col("actual") == F.col("expected"), F.lit(False)))


def raise_on_failure(report: DataFrame, label: str = "quality checks") -> DataFrame:
    """Raise :class:`QualityCheckError` listing every failed row of a check report."""
    failed = report.where(~F.col("passed")).collect()  # a report holds one row per check
    if failed:
        detail = ", ".join(f"{r['check']}: expected {r['expected']}, got {r['actual']}" for r in failed)
        raise QualityCheckError(f"{label} failed: {detail}")
    return report


def count_nulls(df: DataFrame, column: str) -> DataFrame:
    """One-cell DataFrame: rows whose ``column`` is null."""
    return df.agg(F.count_if(F.col(column).isNull()).alias("n"))


def key_checks(df: DataFrame, table: str, key: Sequence[str]) -> DataFrame:
    """Null-key, unique-key and non-empty checks for one table, from a single aggregate.

    ``null_key``: rows with a null key part (passes at 0). ``unique_key``: rows minus
    distinct non-null keys minus null-key rows (passes at 0). ``not_empty``: rows
    (passes above 0).
    """
    any_null = F.lit(False)
    for c in key:
        any_null = any_null | F.col(c).isNull()
    whole = F.struct(*[F.col(c) for c in key])
    stats = df.agg(F.count(F.lit(1)).alias("rows"), F.count_if(any_null).alias("null_keys"),
                   F.count_distinct(F.when(~any_null, whole)).alias("distinct_keys"))
    duplicates = F.col("rows") - F.col("distinct_keys") - F.col("null_keys")
    checks = F.array(
        F.struct(F.lit("null_key").alias("check"), F.col("null_keys").alias("value"),
                 (F.col("null_keys") == 0).alias("passed")),
        F.struct(F.lit("unique_key").alias("check"), duplicates.alias("value"), (duplicates == 0).alias("passed")),
        F.struct(F.lit("not_empty").alias("check"), F.col("rows").alias("value"), (F.col("rows") > 0).alias("passed")),
    )
    return stats.select(F.lit(table).alias("table_name"), F.explode(checks).alias("c")) \
        .select("table_name", "c.check", F.col("c.value").cast("long").alias("value"), "c.passed")


def raise_on_failed_checks(report: DataFrame, label: str = "key checks") -> DataFrame:
    """Raise :class:`QualityCheckError` listing every failed key check of a report."""
    failed = report.where(~F.col("passed")).collect()  # a report holds a few rows per table
    if failed:
        detail = ", ".join(f"{r['table_name']}.{r['check']} = {r['value']}" for r in failed)
        raise QualityCheckError(f"{label} failed: {detail}")
    return report


def _unpivot_one_row(stats: DataFrame, names: Sequence[str], value: str, extra: Sequence[str] = ()) -> DataFrame:
    return stats.unpivot(list(extra), list(names), "column_name", value)


def profile_nulls(df: DataFrame) -> DataFrame:
    """Nulls per column (NaN is not null) and the total row count, one row per column."""
    aggs = [F.count_if(F.col(c).isNull()).alias(c) for c in df.columns]
    stats = df.agg(F.count(F.lit(1)).alias("__rows"), *aggs)
    out = _unpivot_one_row(stats, df.columns, "nulls", ["__rows"])
    return out.select("column_name", "nulls", F.col("__rows").alias("rows"))


def profile_nans(df: DataFrame) -> DataFrame:
    """NaN values per floating-point column; other columns are not listed."""
    floats = [f.name for f in df.schema.fields if isinstance(f.dataType, (DoubleType, FloatType))]
    stats = df.agg(*[F.count_if(F.isnan(F.col(c))).alias(c) for c in floats])
    return _unpivot_one_row(stats, floats, "nans")


def find_key_conflicts(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keys that still have several distinct rows: ``(keys..., rows)``."""
    return df.distinct().groupBy(*keys).agg(F.count(F.lit(1)).alias("rows")).where(F.col("rows") > 1)


def value_range(df: DataFrame, column: str, over: Column) -> DataFrame:
    """Smallest and largest value, rows matching ``over`` and the row count, in one pass."""
    return df.agg(F.min(column).alias("min_value"), F.max(column).alias("max_value"),
                  F.count_if(over).alias("over"), F.count(F.lit(1)).alias("rows"))


def constant_column(df: DataFrame, column: str, value) -> DataFrame:
    """Whether ``column`` equals ``value`` in every row (null and NaN never equal)."""
    stats = df.agg(F.count(F.lit(1)).alias("rows"),
                   F.count_if(F.coalesce(F.col(column) == F.lit(value), F.lit(False))).alias("equal"))
    return stats.withColumn("constant", F.col("equal") == F.col("rows"))


def not_null(column: str) -> tuple[str, Column]:
    """Constraint: ``column`` has a value (reason ``null_<column>``)."""
    return f"null_{column}", F.col(column).isNull()


def max_length(column: str, length: int) -> tuple[str, Column]:
    """Constraint: text of ``column`` is at most ``length`` characters (reason ``long_<column>``)."""
    return f"long_{column}", F.length(column) > length


def castable(column: str, type_name: str) -> tuple[str, Column]:
    """Constraint: a present value of ``column`` converts to ``type_name`` (reason ``bad_<column>``)."""
    return f"bad_{column}", F.col(column).isNotNull() & F.col(column).try_cast(type_name).isNull()


def split_by_constraints(df: DataFrame, constraints: Sequence[tuple[str, Column]],
                         reasons: str = "reasons") -> tuple[DataFrame, DataFrame]:
    """Rows meeting every constraint, and the others with every broken one listed in order.

    Each constraint is ``(reason, broken)``, ``broken`` being true for a row that breaks
    it. Both sides come from one pass over ``df`` when written together.
    """
    marked = df.withColumn(reasons, F.concat_ws(",", *[F.when(F.coalesce(b, F.lit(False)), F.lit(n))
                                                      for n, b in constraints]))
    return (marked.where(F.col(reasons) == "").drop(reasons), marked.where(F.col(reasons) != ""))
