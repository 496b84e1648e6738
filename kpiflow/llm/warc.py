"""Writes web pages as WARC archives and reads them back.

Records are range-sorted by page and dealt into shards by their bytes, so the same pages always give
the same files. A task writes its shard as gzip members to temporary names and starts another file when
one reaches the roll size. A manifest lists what successful tasks wrote; only those files get
their final names. Files of lost or repeated attempts stay temporary and go with that folder.
Stopped between manifest and renaming, `commit` finishes the job.
"""

from __future__ import annotations

import gzip
import hashlib
import re
import uuid
from base64 import b32decode, b32encode
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyarrow.fs import FileSystem, FileType
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kpiflow.llm.text import arrow_schema, map_rows, to_batch, utf8

#: Cells of the page id range over which bytes are counted to cut shards.
CELLS = 4096
#: Bits by which a cell that holds too much is cut finer.
FINER = 8
MANIFEST = "shard int, part int, temporary string, records bigint, bytes bigint"


def write(pages: DataFrame, folder: str, shard_bytes: int = 16 << 20, roll_bytes: int = 1 << 30, least_revisit: int = 1000, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Writes a record per row of `pages` (page_id, url, html) into the new folder `folder`; returns its manifest.

    The payload is the html in UTF-8, NULL as empty. Of records with equal payloads of `least_revisit`
    bytes or more, that with the largest page_id is the response and the others revisit it. A shard holds
    about `shard_bytes`, more only so that there are at most as many shards as cells; files roll at
    `roll_bytes` compressed. Rows that repeat a page_id each get a record. Other columns are ignored.
    """
    payload = pages.select("page_id", F.regexp_replace("url", r"[\x00-\x20]", "").alias("url"), utf8("html").alias("payload"))
    payload = payload.withColumn("digest", F.sha1("payload"))
    long = payload.where(F.length("payload") >= least_revisit).select("page_id", "digest")
    latest = long.groupBy("digest").agg(F.max("page_id").alias("refers_to"))
    revisits = long.join(latest, "digest").where("refers_to > page_id").distinct()
    # A revisit's target travels to the shard by itself and sorts just before the page, so payloads move only once.
    shard, shards = _shards(payload, shard_bytes)
    targets = revisits.select(shard.alias("shard"), "page_id", "digest", F.lit(None).cast("string").alias("url"), F.lit(None).cast("binary").alias("payload"), "refers_to")
    records = payload.select(shard.alias("shard"), "page_id", "digest", "url", "payload", F.lit(None).cast("bigint").alias("refers_to")).union(targets)
    sorted_records = records.repartitionById(shards, "shard").sortWithinPartitions("shard", "page_id", "digest", F.col("refers_to").desc_nulls_last(), "url")
    temporary = f"{folder}/temporary"
    written = sorted_records.mapInArrow(_writer(temporary, roll_bytes, date), MANIFEST)
    written.write.parquet(f"{folder}/manifest")
    return commit(pages.sparkSession, folder)


def commit(spark, folder: str) -> DataFrame:
    """Gives the files in the folder's manifest their final names; safe to repeat."""
    manifest = spark.read.parquet(f"{folder}/manifest").withColumn("path", F.format_string(f"{folder}/pages-%05d-%04d.warc.gz", "shard", "part"))
    manifest.select("temporary", "path").foreachPartition(_rename)
    files, path = FileSystem.from_uri(f"{folder}/temporary")
    if files.get_file_info(path).type == FileType.Directory:
        files.delete_dir(path)
    return manifest.drop("temporary")


def read(archives: DataFrame) -> DataFrame:
    """(page_id, url, payload_bytes, payload_digest, record_type, refers_to, payload) of each record in the files at `path`.

    Size and digest are those of the full payload, also for revisits, whose payload is NULL. A payload that
    doesn't match its digest raises an error.
    """
    return map_rows(archives.select("path").repartition(max(1, archives.count()), "path"), _read, "page_id bigint, url string, payload_bytes bigint, payload_digest string, record_type string, refers_to bigint, payload binary")


def _shards(payload: DataFrame, shard_bytes: int) -> tuple:
    """The shard of a row and the number of shards, from the bytes per cell of neighbouring page ids.

    Cells far above a shard's size are counted again in finer ones, so ids may be spread in any way.
    """
    low, high = payload.agg(F.min("page_id"), F.max("page_id")).first()
    if low is None:
        return F.lit(0), 1
    shift = next(bits for bits in range(64) if (high >> bits) - (low >> bits) < CELLS)
    cells, size, heavy, rows = {}, 0, None, payload
    while heavy is None or heavy:
        found = dict(rows.groupBy(F.shiftright("page_id", shift)).agg(F.sum(F.length("payload") + 500)).collect())
        found.pop(None, None)
        size = size or max(shard_bytes, sum(found.values()) // CELLS)
        heavy = {cell for cell, held in found.items() if shift and held > 4 * size}
        cells |= {cell << shift: held for cell, held in found.items() if cell not in heavy}
        rows = rows.where(F.shiftright("page_id", shift).isin(heavy))
        shift = max(0, shift - FINER)
    before, shard, starts = 0, 0, []
    for start, held in sorted(cells.items()):
        if before // size > shard:
            shard = before // size
            starts.append(start)
        before += held
    return F.size(F.filter(F.lit(starts).cast("array<bigint>"), lambda start: start <= F.col("page_id"))), len(starts) + 1


def _record(page: int | None, digest: str, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One record as a gzip member with fresh headers."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    body = http if refers_to is not None else http + payload
    headers = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: <urn:page:{'' if page is None else page}>", f"WARC-Date: {date}"]
    if url is not None:
        headers.append(f"WARC-Target-URI: {url}")
    if refers_to is not None:
        headers += [f"WARC-Refers-To: <urn:page:{refers_to}>", "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    headers += [f"WARC-Payload-Digest: sha1:{_base32(bytes.fromhex(digest))}", f"WARC-Block-Digest: sha1:{_base32(hashlib.sha1(body).digest())}", "Content-Type: application/http; msgtype=response", f"Content-Length: {len(body)}"]
    return gzip.compress("\r\n".join(headers).encode() + b"\r\n\r\n" + body + b"\r\n\r\n", 6, mtime=0)


def _base32(digest: bytes) -> str:
    return b32encode(digest).decode()


def _writer(folder: str, roll_bytes: int, date: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    schema = arrow_schema(MANIFEST)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, path = FileSystem.from_uri(folder)
        files.create_dir(path, recursive=True)
        stream, entry, target = None, None, (None, None, None)
        for row in (row for batch in batches for start in range(0, batch.num_rows, 500) for row in zip(*(column.to_pylist() for column in batch.slice(start, 500).columns))):
            if row[4] is None:
                target = row[1], row[2], row[5]
                continue
            if entry and (entry[0] != row[0] or entry[4] >= roll_bytes):
                stream.close()
                yield to_batch([tuple(entry)], schema)
                entry = [row[0], entry[1] + 1 if entry[0] == row[0] else 0, None, 0, 0]
            entry = entry or [row[0], 0, None, 0, 0]
            if entry[2] is None:
                name = uuid.uuid4().hex
                stream, entry[2] = files.open_output_stream(f"{path}/{name}", compression=None), f"{folder}/{name}"
            data = _record(*row[1:5], target[2] if target[:2] == row[1:3] else None, date)
            stream.write(data)
            entry[3:] = entry[3] + 1, entry[4] + len(data)
        if entry:
            stream.close()
            yield to_batch([tuple(entry)], schema)

    return run


def _rename(rows: Iterable) -> None:
    for temporary, final in rows:
        files, source = FileSystem.from_uri(temporary)
        target = FileSystem.from_uri(final)[1]
        if files.get_file_info(source).type == FileType.File:
            files.move(source, target)


def _read(path: str) -> Iterator[tuple]:
    files, name = FileSystem.from_uri(path)
    with files.open_input_file(name) as raw, gzip.GzipFile(fileobj=raw) as stream:
        while line := stream.readline():
            if not line.strip():
                continue
            headers = {}
            while (line := stream.readline().strip()):
                key, _, value = line.decode().partition(": ")
                headers[key] = value
            http, _, payload = stream.read(int(headers["Content-Length"])).partition(b"\r\n\r\n")
            digest = b32decode(headers["WARC-Payload-Digest"].removeprefix("sha1:")).hex()
            response = headers["WARC-Type"] == "response"
            if response and hashlib.sha1(payload).hexdigest() != digest:
                raise ValueError(f"payload of {headers['WARC-Record-ID']} in {path} doesn't match its digest")
            size = int(re.search(rb"Content-Length: (\d+)", http)[1])
            yield _page(headers["WARC-Record-ID"]), headers.get("WARC-Target-URI"), size, digest, headers["WARC-Type"], _page(headers.get("WARC-Refers-To", "")), payload if response else None


def _page(record: str) -> int | None:
    """The page id in a record id."""
    found = re.fullmatch(r"<urn:page:(-?\d+)>", record)
    return int(found[1]) if found else None
