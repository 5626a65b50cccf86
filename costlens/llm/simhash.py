"""Near-duplicate documents by SimHash fingerprints.

Two texts are linked if their 64-bit fingerprints differ in few bits.  The
fingerprint is cut into blocks; if at most `max_bits` bits differ, at least
`blocks - max_bits` blocks are equal, so close pairs always meet in a bucket
of rows that agree in that many blocks.  A bucket yields a spanning set of
links, never all of its pairs, which keeps connectivity exact and the output
linear in the size of a group of copies.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from costlens.operators.components import connected_components
from costlens.runtime import materialize

SHINGLE_WORDS = 3
MAX_BITS = 3
BLOCKS = 6
#: A bucket with more rows is split once more by its free bits.
BUCKET_ROWS = 8192


def simhash(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """Unsigned 64-bit fingerprint: a bit is set if over half of the shingles' hashes have it."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    wide = min(shingle_words, len(words)) - 1
    digest = xxhash.xxh64_intdigest
    spans = zip(starts[: len(words) - wide].tolist(), ends[wide:].tolist())
    hashes = np.array([digest(joined[s:e], 42) for s, e in spans], dtype="<u8")
    votes = np.zeros(64, dtype=np.int64)
    for at in range(0, len(hashes), 4096):
        bits = np.unpackbits(hashes[at : at + 4096].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        votes += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(votes * 2 > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, fingerprint) of every row, the fingerprint as a signed bigint; null text counts as empty."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.array([simhash(t.as_py(), shingle_words) for t in batch.column(1)], dtype=np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(values.view(np.int64))],
                                             names=["doc_id", "fingerprint"])

    source = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).alias("text"))
    return source.mapInArrow(run, "doc_id bigint, fingerprint bigint")


def _masks(bits: list[int], blocks: int, max_bits: int) -> list[int]:
    """For each choice of blocks that may differ, the mask of all the other bits of `bits`, as a signed integer."""
    parts = [[int(b) for b in part] for part in np.array_split(bits, blocks)]
    masks = []
    for free in combinations(range(blocks), max_bits):
        mask = sum(1 << b for k, part in enumerate(parts) if k not in free for b in part)
        masks.append(mask - (1 << 64) if mask >> 63 else mask)
    return masks


def _spanning_links(values: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions (from, to) of a spanning forest of the graph that links values at most max_bits apart."""
    left, sources, targets = np.arange(1, len(values)), [], []
    queue, head = [0], 0
    while True:
        if head == len(queue):
            if not len(left):
                break
            queue.append(int(left[0]))
            left = left[1:]
        at, head = queue[head], head + 1
        near = np.bitwise_count(values[left] ^ values[at]) <= max_bits
        if near.any():
            found = left[near]
            sources.append(np.full(len(found), at))
            targets.append(found)
            queue.extend(found.tolist())
            left = left[~near]
    if not sources:
        return np.empty(0, dtype=np.int64), np.empty(0, dtype=np.int64)
    return np.concatenate(sources), np.concatenate(targets)


def _bucket_links(max_bits: int, most: int | None):
    """Read rows sorted by bucket; give links, and the rows of buckets over `most` unlinked."""
    names = ["a", "b", "choice", "fingerprint"]

    def out(a, b, choice, value) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(a, pa.int64()), pa.array(b, pa.int64()), pa.array(choice, pa.int32()),
             pa.array(value, pa.int64())], names=names)

    def linked(ids: np.ndarray, values: np.ndarray) -> pa.RecordBatch:
        a, b = _spanning_links(values.view(np.uint64), max_bits)
        return out(ids[a], ids[b], np.zeros(len(a), np.int32), np.zeros(len(a), np.int64))

    def unlinked(ids: np.ndarray, values: np.ndarray, choice: int) -> pa.RecordBatch:
        return out(ids, pa.nulls(len(ids), pa.int64()), np.full(len(ids), choice, np.int32), values)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, held, size, over = None, [], 0, False  # the bucket that may go on in the next batch
        for batch in batches:
            if not batch.num_rows:
                continue
            choice, bucket, value, ids = (c.to_numpy(zero_copy_only=False) for c in batch.columns)
            cuts = np.flatnonzero((np.diff(choice) != 0) | (np.diff(bucket) != 0)) + 1
            starts, ends = np.concatenate(([0], cuts)), np.concatenate((cuts, [len(ids)]))
            again = key == (choice[0], bucket[0])
            several = (ends - starts > 1) | (starts == 0) | (ends == len(ids))  # single rows link nothing
            for s, e in zip(starts[several].tolist(), ends[several].tolist()):
                if s or not again:
                    if size > 1 and not over:
                        yield linked(*map(np.concatenate, zip(*held)))
                    key, held, size, over = (choice[s], bucket[s]), [], 0, False
                held.append((ids[s:e], value[s:e]))
                size += e - s
                if most and size > most:
                    over = True
                if over:
                    for part in held:
                        yield unlinked(*part, int(choice[s]))
                    held = []
        if size > 1 and not over:
            yield linked(*map(np.concatenate, zip(*held)))

    return run


def _links(rows: DataFrame, max_bits: int, most: int | None) -> DataFrame:
    return (
        rows.repartition("choice", "bucket")
        .sortWithinPartitions("choice", "bucket")
        .select("choice", "bucket", "fingerprint", "node")
        .mapInArrow(_bucket_links(max_bits, most), "a bigint, b bigint, choice int, fingerprint bigint")
    )


def fingerprint_links(nodes: DataFrame, max_bits: int = MAX_BITS, blocks: int = BLOCKS,
                      bucket_rows: int = BUCKET_ROWS) -> DataFrame:
    """Links (a, b) that connect all (node, fingerprint) rows whose fingerprints differ in few bits.

    Fingerprints must be distinct.  Two rows are connected through the links if
    and only if a chain of fingerprints, each at most `max_bits` from the next,
    joins them.  A bucket of more than `bucket_rows` rows is split by the same
    rule over the bits in which its rows may differ, which leaves few free bits.
    """
    masks = _masks(list(range(64)), blocks, max_bits)
    keyed = nodes.select(
        "node", "fingerprint",
        F.posexplode(F.array(*[F.col("fingerprint").bitwiseAND(F.lit(m)) for m in masks])).alias("choice", "bucket"))
    first = materialize(_links(keyed, max_bits, bucket_rows))
    links = first.where("b is not null").select("a", "b")
    crowded = first.where("b is null")
    if crowded.isEmpty():
        return links
    finer = [[m | f for f in _masks([b for b in range(64) if not m >> b & 1], blocks, max_bits)] for m in masks]
    split = crowded.select(
        F.col("a").alias("node"), "fingerprint", "choice",
        F.posexplode(F.element_at(F.array(*[F.array(*map(F.lit, row)) for row in finer]), F.col("choice") + 1))
        .alias("part", "mask"))
    split = split.select("node", "fingerprint", (F.col("choice") * len(masks) + F.col("part")).alias("choice"),
                         F.col("fingerprint").bitwiseAND(F.col("mask")).alias("bucket"))
    return links.unionByName(_links(split, max_bits, None).select("a", "b"))


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """(doc_id, fingerprint, component_id) of every row; component_id is the smallest doc_id of its group.

    Null and empty texts have fingerprint zero and are linked like any other.
    Equal texts share a fingerprint, so copies meet in one node.  Rows that
    repeat a doc_id are returned as often; a null doc_id gets the group of its
    fingerprint but never names one unless no other row does.  An empty table
    gives an empty result.
    """
    found = materialize(fingerprints(docs, id_col, text_col, shingle_words))
    nodes = materialize(found.groupBy("fingerprint").agg(F.min("doc_id").alias("node")))
    links = fingerprint_links(nodes.where("node is not null"), max_bits)
    groups = connected_components(links, "a", "b")
    named = nodes.join(groups, "node", "left").select("fingerprint", F.coalesce("component", "node").alias("component_id"))
    return found.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """The rows of `docs` without near copies: of each group, the document with the smallest doc_id stays.

    Rows that share a doc_id are one document.  Rows without a doc_id stay.
    """
    groups = near_duplicate_groups(docs, shingle_words=shingle_words, max_bits=max_bits)
    copies = groups.where("doc_id != component_id").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents, with the fingerprint as 16 hex digits."""
    groups = near_duplicate_groups(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))
