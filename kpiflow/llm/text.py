"""Reading documents as Arrow batches of whole texts; words are runs without ASCII whitespace."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

WORD = r"[^\x20\x09-\x0D]+"


def documents(spark, root: str) -> DataFrame:
    """The documents table under `root`."""
    return spark.read.parquet(f"{root}/documents.parquet")


def utf8(column: str = "text") -> Column:
    """The text as UTF-8 bytes; NULL counts as empty."""
    return F.coalesce(F.col(column).cast("binary"), F.lit(b""))


def plain(column: str = "text") -> Column:
    """The text; NULL counts as empty."""
    return F.coalesce(F.col(column), F.lit(""))


def without(documents: DataFrame, ids: DataFrame) -> DataFrame:
    """The documents whose doc_id is not among those of `ids`, with all columns as they are."""
    return documents.alias("row").join(ids.select("doc_id").alias("gone"), F.col("row.doc_id") == F.col("gone.doc_id"), "left_anti")


def map_rows(rows: DataFrame, one: Callable[..., Iterable[tuple]], schema: str) -> DataFrame:
    """Rows that `one` yields for each input row, given its columns in order."""
    return map_parts(rows, lambda part: (made for row in part for made in one(*row)), schema)


def map_parts(rows: DataFrame, many: Callable[[list[tuple]], Iterable[tuple]], schema: str, part_rows: int = 500) -> DataFrame:
    """Rows that `many` yields for every few hundred input rows.

    Output is cut into batches of 10,000 rows, so an input row may yield any number of them.
    """
    arrow = arrow_schema(schema)

    def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            for start in range(0, batch.num_rows, part_rows):
                yield from many(list(zip(*(column.to_pylist() for column in batch.slice(start, part_rows).columns))))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        made = parts(batches)
        while ready := list(islice(made, 10_000)):
            yield to_batch(ready, arrow)

    return rows.mapInArrow(run, schema)


def arrow_schema(schema: str) -> pa.Schema:
    """The Arrow schema of a DDL string."""
    return to_arrow_schema(StructType.fromDDL(schema))


def to_batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    """Tuples as one Arrow batch."""
    return pa.RecordBatch.from_arrays([pa.array(values, field.type) for values, field in zip(zip(*rows), schema)], schema=schema)
