"""Column profiles: null counts, summary statistics, value frequencies, top values and
approximate distinct counts.

Each profile reads its input once: all columns are aggregated in a single pass (one partial
aggregate per input partition) and the one-row result is turned into one row per column.
Frequencies unpivot the columns and aggregate (column, value) pairs, so no column is scanned
on its own.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kpiflow.functions.numbers import parse_decimal


def _stack(one_row: DataFrame, columns: Sequence[str], fields: dict[str, str]) -> DataFrame:
    """Turn ``<field>__<column>`` columns of a one-row frame into one row per column."""
    structs = [
        F.struct(F.lit(c).alias("column_name"), *[F.col(f"{f}__{i}").alias(f) for f in fields])
        for i, c in enumerate(columns)
    ]
    out = one_row.select(F.explode(F.array(*structs)).alias("p")).select("p.*")
    return out.select("column_name", *[F.col(f).cast(t).alias(f) for f, t in fields.items()])


def null_counts(df: DataFrame) -> DataFrame:
    """One row per column: column_name, null_count, rows."""
    cols = df.columns
    aggs = [F.count_if(F.col(c).isNull()).alias(f"null_count__{i}") for i, c in enumerate(cols)]
    aggs += [F.count("*").alias(f"rows__{i}") for i, _ in enumerate(cols[:1])]
    one = df.agg(*aggs)
    one = one.select("*", *[F.col("rows__0").alias(f"rows__{i}") for i in range(1, len(cols))])
    return _stack(one, cols, {"null_count": "bigint", "rows": "bigint"})


def _unpivot(df: DataFrame, columns: Sequence[str], value: str = "value", cast: str | None = None) -> DataFrame:
    """(column_name, value) pairs, one per input row and column."""
    def v(c: str) -> Column:
        return F.col(c).cast(cast) if cast else F.col(c)

    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), v(c).alias(value)) for c in columns])
    return df.select(F.explode(pairs).alias("p")).select("p.*")


def _summary(pairs: DataFrame, numeric: Column, text: Column, accuracy: int) -> DataFrame:
    q = F.percentile_approx(numeric, [0.25, 0.5, 0.75], accuracy)
    return pairs.groupBy("column_name").agg(
        F.count(text).alias("count"),
        F.avg(numeric).alias("mean"),
        F.stddev_samp(numeric).alias("stddev"),
        F.min(text).alias("min"),
        F.max(text).alias("max"),
        q.alias("_q"),
    ).select(
        "column_name", "count", "mean", "stddev", "min", "max",
        F.col("_q")[0].alias("p25"), F.col("_q")[1].alias("p50"), F.col("_q")[2].alias("p75"),
    )


def numeric_summary(df: DataFrame, columns: Sequence[str], accuracy: int = 10_000) -> DataFrame:
    """Per numeric column (NULLs skipped): count, mean, sample stddev, min, max and approximate
    quartiles (``percentile_approx``, rank error 1/accuracy).

    The columns are unpivoted and aggregated per column name, so each column's statistics are
    combined from partial aggregates like any grouped aggregate.
    """
    pairs = _unpivot(df, columns, cast="double")
    return _summary(pairs, F.col("value"), F.col("value"), accuracy)


def text_summary(df: DataFrame, columns: Sequence[str], accuracy: int = 10_000) -> DataFrame:
    """Per text column: count of non-NULL values; mean, sample stddev and approximate quartiles
    of the values that read as decimal numbers; min and max of the text by code point."""
    pairs = _unpivot(df, columns, cast="string")
    return _summary(pairs, parse_decimal("value"), F.col("value"), accuracy)


def value_frequencies(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One row per column and distinct value (NULL a value of its own): column_name, value,
    count. The columns are unpivoted into (column_name, value) pairs and aggregated once."""
    return _unpivot(df, columns, cast="string").groupBy("column_name", "value").agg(F.count("*").alias("count"))


def top_values(frequencies: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` most frequent values per column; ties by value ascending, NULL first.

    Spark applies the rank limit per partition before the shuffle, so a column with very many
    distinct values sends at most ``k`` of them per partition.
    """
    w = Window.partitionBy("column_name").orderBy(F.col("count").desc(), F.col("value").asc_nulls_first())
    return (
        frequencies.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("column_name", F.col("rank").cast("int"), "value", "count")
    )


def sketch_key(name: str, data_type: T.DataType) -> Column:
    """The column in a form the HLL sketch accepts, one-to-one with its values: timestamps as
    microseconds, dates as day numbers, other non-integer types as their text."""
    c = F.col(name)
    if isinstance(data_type, (T.TimestampType, T.TimestampNTZType)):
        return F.unix_micros(c)
    if isinstance(data_type, T.DateType):
        return F.unix_date(c)
    if isinstance(data_type, (T.IntegerType, T.LongType, T.BinaryType)):
        return c
    # the sketch skips empty text, which is a value too
    return F.concat(F.lit("="), c.cast("string"))


def approx_distinct_counts(df: DataFrame, lg_config_k: int = 16) -> DataFrame:
    """One row per column: HyperLogLog estimate of its distinct non-NULL values.

    Uses mergeable HLL sketches (``hll_sketch_agg``, 2^lg_config_k buckets; relative standard
    error about 1.04 / sqrt(2^k), 0.4% at k=16). Each partition builds one sketch per column
    and the sketches are unioned, so the cost is one scan whatever the cardinality.
    """
    cols = df.columns
    one = df.agg(
        *[
            F.hll_sketch_estimate(F.hll_sketch_agg(sketch_key(f.name, f.dataType), lg_config_k)).alias(f"approx_distinct__{i}")
            for i, f in enumerate(df.schema.fields)
        ]
    )
    return _stack(one, cols, {"approx_distinct": "bigint"})


def distinct_counts_exact(df: DataFrame) -> DataFrame:
    """Exact distinct non-NULL counts per column, for checking the estimates."""
    cols = df.columns
    one = df.agg(*[F.count_distinct(F.col(c)).alias(f"approx_distinct__{i}") for i, c in enumerate(cols)])
    return _stack(one, cols, {"approx_distinct": "bigint"})


def preview(df: DataFrame, n: int = 10) -> DataFrame:
    """A handful of rows, unordered; Spark stops reading once it has ``n`` rows."""
    return df.limit(n)

