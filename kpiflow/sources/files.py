"""File sinks and read-back.

Writes run in parallel (no ``coalesce(1)``): each task writes its own part files. Partitioned
overwrites replace only the partitions present in the written data (dynamic partition
overwrite), so a rerun for the same input replaces its partitions instead of appending.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


# How text files are written and read, so that every value survives: quotes are doubled, line breaks
# stay inside quotes, spaces are data, timestamps keep microseconds.
_TEXT_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "multiLine": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}
# NULL is written as nothing at all and empty text as two quotes. When read, nothing becomes the null value
# before values are compared with it, so it has to be one that no text holds: U+FFFF is no character.
TEXT_WRITE_OPTIONS = _TEXT_OPTIONS | {"nullValue": "", "emptyValue": '""'}
TEXT_READ_OPTIONS = _TEXT_OPTIONS | {"nullValue": "\uffff"}
# A text file with line breaks in quotes is read whole by one task, so large parts are cut into files of this many rows.
TEXT_FILE_ROWS = 200_000


def write_parquet(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    mode: str = "overwrite",
    dynamic: bool = True,
    sort_by: Sequence[str] = (),
    tasks: int | None = None,
    codec: str = "snappy",
) -> None:
    """Write Parquet. With ``partition_by`` and ``dynamic`` an overwrite replaces only
    the partitions the data holds; without partitions it replaces the whole folder. ``sort_by`` orders
    the rows within each partition's files, so that filters on it skip most of them. With ``tasks`` so many
    tasks sort and write about equal shares, each a range in that order, however many rows are alike."""
    writer = df.write.mode(mode).option("compression", codec)
    if partition_by:
        # Rebalance by the partition columns before writing: each task then writes few files,
        # and adaptive execution splits a partition value holding most rows (a hot month)
        # over several tasks instead of one.
        order = [*partition_by, *sort_by]
        df = df.repartitionByRange(tasks, *order, F.monotonically_increasing_id()) if tasks else df.hint("rebalance", *partition_by)
        if sort_by:
            df = df.sortWithinPartitions(*order)
        writer = (
            df.write.mode(mode)
            .option("compression", codec)
            .partitionBy(*partition_by)
            # explicit either way, so the session default cannot change what an overwrite removes
            .option("partitionOverwriteMode", "dynamic" if dynamic else "static")
        )
    writer.parquet(path)


def read_parquet(spark: SparkSession, path: str, ddl: str | None = None) -> DataFrame:
    reader = spark.read
    if ddl:
        reader = reader.schema(ddl)
    return reader.parquet(path)


def write_csv(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Text with a header, UTF-8, in parallel part files of bounded length. Read it back with ``read_csv``.

    A table needs two columns: with one, a row of NULL would be an empty line, which readers skip.
    """
    if len(df.columns) < 2:
        raise ValueError("a text table needs at least two columns to keep rows of NULL")
    df.write.mode(mode).options(**TEXT_WRITE_OPTIONS, maxRecordsPerFile=TEXT_FILE_ROWS).csv(path)


def read_csv(spark: SparkSession, path: str, ddl: str | None = None, infer: bool = False, text: Sequence[str] = ()) -> DataFrame:
    """Read text written by ``write_csv`` (a file or a folder of part files; a UTF-8 byte-order mark is
    skipped). With ``ddl`` the columns get declared types; otherwise every column is text,
    or, with ``infer``, types are inferred in an extra pass over the data. Columns named in ``text`` stay
    text even then, so that values like ``007`` keep every character."""
    reader = spark.read.options(**TEXT_READ_OPTIONS)
    if ddl:
        return reader.schema(ddl).csv(path)
    found = reader.option("inferSchema", infer).csv(path)
    kept = {name.lower() for name in text}
    if not infer or not kept:
        return found
    fields = [T.StructField(f.name, T.StringType() if f.name.lower() in kept else f.dataType) for f in found.schema]
    return reader.schema(T.StructType(fields)).csv(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a Parquet table has been written at ``path``."""
    try:
        spark.read.parquet(path).schema
        return True
    except AnalysisException as err:
        if err.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return False
        raise


def replace_partitions(df: DataFrame, path: str, partition_by: Sequence[str], values: Sequence[tuple], codec: str = "snappy") -> None:
    """Make the partitions ``values`` of the table at ``path`` hold exactly the rows of ``df``
    (which must only hold rows of those partitions, and may be computed from the table itself).

    The rows are first written beside the table, then the list of partitions, which marks them as
    complete; only then is the table touched. A stop before the list leaves the table as it was, and
    after a later stop ``finish_replacement`` puts the same rows in place again.
    """
    spark, pending = df.sparkSession, f"{path.rstrip('/')}_pending"
    write_parquet(df, f"{pending}/rows", codec="zstd")  # read once, so small rather than quick to read
    listed = spark.createDataFrame([tuple(v) for v in values], df.select(*partition_by).schema)
    write_parquet(listed, f"{pending}/partitions")
    finish_replacement(spark, path, partition_by, codec)


def finish_replacement(spark: SparkSession, path: str, partition_by: Sequence[str], codec: str = "snappy") -> None:
    """Put a completely written replacement in place, if an earlier run left one. Jobs that update a
    table call this before they read it.

    Partitions with rows are replaced by a dynamic overwrite; a listed partition left without
    any row is replaced by an empty folder, since a dynamic overwrite only touches partitions
    present in the written rows. The number of such partitions is bounded by the list.
    """
    pending = f"{path.rstrip('/')}_pending"
    if not path_exists(spark, f"{pending}/partitions"):
        return
    listed = read_parquet(spark, f"{pending}/partitions")
    values = [tuple(r) for r in listed.collect()]
    if not values:
        return
    df = read_parquet(spark, f"{pending}/rows")
    write_parquet(df, path, partition_by, codec=codec)
    present = {tuple(r) for r in df.select(*partition_by).distinct().collect()}
    data_cols = [c for c in df.columns if c not in partition_by]
    for value in values:
        if value not in present:
            folder = "/".join([path.rstrip("/"), *[f"{c}={v}" for c, v in zip(partition_by, value)]])
            df.select(*data_cols).limit(0).write.mode("overwrite").parquet(folder)
    write_parquet(spark.createDataFrame([], listed.schema), f"{pending}/partitions")
