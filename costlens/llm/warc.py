"""Web archives: writing WARC files, indexing them and reading selected records.

Reading starts from an index of offset, length, URL and digest per record.
Selected index rows are sorted by file and offset, and neighbouring records are
fetched with one byte-range read.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime

import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from costlens.runtime import materialize, scratch_path

#: Shorter payloads are always stored in full.
REVISIT_BYTES = 100
#: Records this near to each other are read together, up to so many bytes at once.
GAP_BYTES, READ_BYTES = 64 * 1024, 8 * 1024 * 1024
RECORD_END = "\r\n\r\n"
_HTTP = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
_ID = "urn:page:"

INDEX_SCHEMA = ("file string, offset bigint, length bigint, record_type string, record_id string, url string, "
                "digest string, refers_to string")


def _header(name: str, value: Column) -> Column:
    """One header line; none if the value is null."""
    return F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit("\r\n")), F.lit(""))


def _name(page_id: Column) -> Column:
    return F.concat(F.lit(f"<{_ID}"), page_id.cast("string"), F.lit(">"))


def _number(record_id: str) -> Column:
    """The id of a page from its record's name; null for a record of a page without one."""
    return F.replace(F.col(record_id), F.lit(_ID)).try_cast("bigint")


def write_archives(pages: DataFrame, path: str, id_col: str = "page_id", url_col: str = "url",
                   payload_col: str = "html", date: datetime | None = None) -> None:
    """Write one WARC record per row of `pages` to files under the new folder `path`.

    Of rows with equal payloads of at least REVISIT_BYTES bytes, the one with
    the smallest id is a response record and the others are revisit records
    that name it and carry no payload.  A null payload is empty, a null URL
    leaves the header out, and line breaks in a URL are percent-encoded.  Rows
    without an id are response records under a random name.  Every row that
    repeats an id has its own record; repeats of the response's row are
    responses too.
    """
    stamp = (date or datetime.now(UTC)).strftime("%Y-%m-%dT%H:%M:%SZ")
    body = F.coalesce(F.col(payload_col).cast("string"), F.lit(""))
    rows = pages.select(F.col(id_col).cast("bigint").alias("id"), F.col(url_col).alias("url"), body.alias("body"),
                        F.sha2(body.cast("binary"), 256).alias("digest"))
    light = rows.select("id", "digest", F.octet_length("body").alias("bytes")).where(F.col("bytes") >= REVISIT_BYTES)
    first = (light.groupBy("digest").agg(F.min("id").alias("first"), F.count("*").alias("copies"))
             .where("copies > 1").select("digest", "first"))
    # Stored first, the list of revisits has a known size: payloads are only shuffled if it is too long to broadcast.
    revisits = materialize(light.join(first, "digest").where("id != first").select("id", "digest", "first").distinct())
    again = F.col("first").isNotNull()
    block = F.when(again, F.lit(_HTTP)).otherwise(F.concat(F.lit(_HTTP), F.col("body")))
    record = F.concat(
        F.lit("WARC/1.1\r\n"),
        _header("WARC-Type", F.when(again, F.lit("revisit")).otherwise(F.lit("response"))),
        _header("WARC-Record-ID", F.coalesce(_name(F.col("id")), F.concat(F.lit("<urn:uuid:"), F.expr("uuid()"), F.lit(">")))),
        _header("WARC-Date", F.lit(stamp)),
        _header("WARC-Target-URI", F.replace(F.replace(F.col("url"), F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))),
        _header("WARC-Payload-Digest", F.concat(F.lit("sha256:"), F.col("digest"))),
        _header("WARC-Refers-To", F.when(again, _name(F.col("first")))),
        _header("WARC-Profile", F.when(again, F.lit(
            "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"))),
        F.lit("Content-Type: application/http; msgtype=response\r\n"),
        _header("Content-Length", F.octet_length(block).cast("string")),
        F.lit("\r\n"), block)
    # The text writer puts the end mark of a record between and after rows, which makes each part file an archive.
    (rows.join(revisits, ["id", "digest"], "left").select(record.alias("value"))
     .write.mode("error").option("lineSep", RECORD_END).text(path))


def _open(path: str) -> pa.NativeFile:
    fs, inner = pafs.FileSystem.from_uri(path if re.match(r"\w+:/", path) else f"file://{path}")
    return fs.open_input_file(inner)


def _headers(head: bytes) -> dict[str, str]:
    lines = head.decode("utf-8", "replace").split("\r\n")[1:]
    return {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines) if k}


def _records(path: str) -> Iterator[tuple[int, int, dict[str, str]]]:
    """(offset, length, headers) of each record of an archive; payloads are skipped, not read."""
    with _open(path) as file:
        size, at = file.size(), 0
        data, base = b"", 0  # the part of the file at hand
        while at < size:
            end = -1
            while end < 0:
                end = data.find(b"\r\n\r\n", at - base) if base <= at < base + len(data) else -1
                if end < 0:
                    if base == at and base + len(data) >= size:
                        raise ValueError(f"no record header at byte {at} of {path}")
                    want = max(READ_BYTES // 8, 2 * len(data) if base == at else 0)
                    file.seek(at)
                    data, base = file.read(want), at
            headers = _headers(data[at - base : end])
            length = base + end + 4 - at + int(headers["content-length"])
            yield at, length, headers
            at += length + len(RECORD_END)


def index_archives(spark: SparkSession, path: str) -> DataFrame:
    """INDEX_SCHEMA rows for every record of the archives under `path`; one task reads one file's headers."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [c.split()[0] for c in INDEX_SCHEMA.split(", ")]
        for batch in batches:
            for file in batch.column(0).to_pylist():
                rows = [
                    (file, at, length, h.get("warc-type"), h.get("warc-record-id", "").strip("<>"),
                     h.get("warc-target-uri"), h.get("warc-payload-digest", "").removeprefix("sha256:"),
                     h["warc-refers-to"].strip("<>") if "warc-refers-to" in h else None)
                    for at, length, h in _records(file)]
                if rows:
                    types = [pa.int64() if n in ("offset", "length") else pa.string() for n in names]
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path).select("path", "length")
    return files.where("length > 0").repartition("path").select("path").mapInArrow(run, INDEX_SCHEMA)


def read_records(selected: DataFrame) -> DataFrame:
    """Rows of an index with `payload`, the bytes after the HTTP header of each record (null for a revisit)."""

    def fetch(held: list[dict]) -> Iterator[dict]:
        start = held[0]["offset"]
        with _open(held[0]["file"]) as file:
            file.seek(start)
            data = file.read(held[-1]["offset"] + held[-1]["length"] - start)
        for row in held:
            record = data[row["offset"] - start : row["offset"] - start + row["length"]]
            block = record.partition(b"\r\n\r\n")[2]
            payload = None if row["record_type"] == "revisit" else block.partition(b"\r\n\r\n")[2]
            yield row | {"payload": payload}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[dict] = []
        schema = None
        for batch in batches:
            schema = schema or batch.schema.append(pa.field("payload", pa.binary()))
            for row in batch.to_pylist():
                if held and (row["file"] != held[0]["file"]
                             or row["offset"] - held[-1]["offset"] - held[-1]["length"] > GAP_BYTES
                             or row["offset"] + row["length"] - held[0]["offset"] > READ_BYTES):
                    yield pa.RecordBatch.from_pylist(list(fetch(held)), schema=schema)
                    held = []
                held.append(row)
        if held:
            yield pa.RecordBatch.from_pylist(list(fetch(held)), schema=schema)

    ordered = selected.repartitionByRange("file", "offset").sortWithinPartitions("file", "offset")
    return ordered.mapInArrow(run, f"{INDEX_SCHEMA}, payload binary")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages, then read the archives back: size, digest and record type of every page.

    A revisit has the payload of the response that it names, so its size and
    digest are those of that record.  There is one row per row of the pages,
    also where ids are null or repeat.
    """
    path = scratch_path(spark, "archives")
    write_archives(spark.read.parquet(f"{data_dir}/pages.parquet"), path)
    index = materialize(index_archives(spark, path))
    facts = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url"]
    stored = materialize(read_records(index.where("record_type = 'response'")).select(
        _number("record_id").alias("page_id"), F.octet_length("payload").cast("bigint").alias("payload_bytes"),
        F.sha2("payload", 256).alias("payload_digest"), "record_type", _number("refers_to").alias("refers_to"), "url"))
    known = stored.select(F.col("page_id").alias("refers_to"), "payload_digest", "payload_bytes").distinct()
    revisits = index.where("record_type = 'revisit'").select(
        _number("record_id").alias("page_id"), F.col("digest").alias("payload_digest"), "record_type",
        _number("refers_to").alias("refers_to"), "url")
    return stored.select(facts).unionByName(revisits.join(known, ["refers_to", "payload_digest"]).select(facts))
