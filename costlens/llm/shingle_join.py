"""Documents that share most of their word shingles: an exact Jaccard join over the whole table.

Two sets are linked if their intersection is at least `percent` % of their
union.  The join never compares all pairs:

1. Sets are put into bands by size.  A band cuts the range of hashes into
   slices of at most 256 shingles per set.  If two sets are alike enough, so
   are their parts in at least one slice.
2. Parts that are alike enough share one of their rarest shingles, so they meet
   in the tile of that shingle.  Each part brings a bitmap of its shingles; the
   bits that only one of two bitmaps has bound their overlap from above.
3. What passes forms small groups.  Each group is cut into tiles of bounded
   size, in which full bitmaps and then the sorted hashes themselves decide.

Links inside a group are given as a spanning set, so copies cost no more than
other rows.  Shingles are compared by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from costlens.operators.components import connected_components
from costlens.runtime import materialize

SHINGLE_WORDS = 4
PERCENT = 85
SLICE = 256
BITS = 512
#: Counters of shingle frequencies.  They only decide which shingles count as rare, never the result.
COUNTERS = 1 << 18
#: Shingles in a tile that compares whole sets: 16 MiB of hashes.
TILE_SHINGLES = 1 << 21
#: In a group of several tiles, so many sets stand in every tile and tie the tiles' copies together.
PIVOTS = 8
#: A list of documents up to this many rows is broadcast (32 bytes a row); a longer one is joined by a shuffle.
BROADCAST_ROWS = 1 << 20

_CHUNK = 1 << 20
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True


def _mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit number."""
    for _ in range(2):
        x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def _powers(base: int, n: int) -> np.ndarray:
    return np.cumprod(np.array([1] + [base] * n, np.uint64))


_BASE = 0x9E3779B97F4A7C15
_UP, _DOWN = _powers(_BASE, _CHUNK), _powers(pow(_BASE, -1, 1 << 64), _CHUNK)
_BYTES = _mix(np.arange(1, 257, dtype=np.uint64))


def _words_in(part: np.ndarray) -> np.ndarray:
    """A hash of every word, as differences of running polynomial sums; at most _CHUNK bytes."""
    edges = np.flatnonzero(np.diff(_SPACE[part], prepend=True, append=True))
    starts, ends = edges[::2], edges[1::2]
    sums = np.zeros(len(part) + 1, np.uint64)
    np.cumsum(_BYTES[part] * _UP[: len(part)], out=sums[1:])
    return _mix((sums[ends] - sums[starts]) * _DOWN[starts])


def _word_hashes(text: bytes) -> np.ndarray:
    """A hash of every word of a text of any length, read in parts that end at white space."""
    data, at, out = np.frombuffer(text, np.uint8), 0, [np.empty(0, np.uint64)]
    while at < len(data):
        end = min(at + _CHUNK, len(data))
        spaces = np.flatnonzero(_SPACE[data[at:end]]) if end - at == _CHUNK else None
        if spaces is None or end == len(data) and len(spaces):
            out.append(_words_in(data[at:end]))
        elif len(spaces):
            end = at + int(spaces[-1]) + 1
            out.append(_words_in(data[at:end]))
        else:  # a word as long as a part, or longer
            pieces = []
            while at < len(data) and not (len(pieces) and _SPACE[data[at]]):
                stop = np.flatnonzero(_SPACE[data[at : at + _CHUNK]])
                end = at + int(stop[0]) if len(stop) else min(at + _CHUNK, len(data))
                pieces.append(_words_in(data[at:end]))
                at = end
            out.append(_folded(np.concatenate(pieces)))
        at = end
    return np.concatenate(out)


def _folded(hashes: np.ndarray) -> np.ndarray:
    """One hash of a whole sequence."""
    places = _mix(np.arange(len(hashes), dtype=np.uint64) + np.uint64(len(hashes)))
    return _mix(np.sum(_mix(hashes + places), dtype=np.uint64, keepdims=True))


def shingle_set(text: str | None, shingle_words: int = SHINGLE_WORDS) -> np.ndarray:
    """Sorted distinct hashes of the text's shingles; a text with fewer words has one, an empty text none."""
    words = _word_hashes((text or "").encode().lower())
    if len(words) <= shingle_words:
        return _folded(words) if len(words) else words
    total = np.zeros(len(words) - shingle_words + 1, np.uint64)
    for k in range(shingle_words):
        total += words[k : k + len(total)] * np.uint64(2 * pow(_BASE, k + 1, 1 << 62) + 1)
    return np.unique(_mix(total))


def _set_id(hashes: np.ndarray) -> int:
    return int(_folded(hashes).view(np.int64)[0]) if len(hashes) else 0


def _sets(batch: pa.RecordBatch, shingle_words: int) -> list[np.ndarray]:
    return [shingle_set(t.as_py(), shingle_words) for t in batch.column("text")]


def _rarity(docs: DataFrame, shingle_words: int) -> np.ndarray:
    """For each counter, how many times the usual number of shingles it has, as a power of two from 0 on."""
    pieces = 16

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(COUNTERS, np.int64)
        for batch in batches:
            if batch.num_rows:
                places = np.concatenate(_sets(batch, shingle_words)) & np.uint64(COUNTERS - 1)
                total += np.bincount(places.astype(np.int64), minlength=COUNTERS)
        yield out(total)

    def out(total: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(range(pieces), pa.int32()), pa.array([p.tobytes() for p in np.split(total, pieces)])],
            names=["piece", "counts"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for piece, counts in zip(*(c.to_pylist() for c in batch.columns)):
                totals[piece] = totals.get(piece, 0) + np.frombuffer(counts, np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(list(totals), pa.int32()), pa.array(
            [t.tobytes() for t in totals.values()], pa.binary())], names=["piece", "counts"])

    kind = "piece int, counts binary"
    rows = docs.mapInArrow(count, kind).repartition("piece").mapInArrow(add, kind).collect()  # 2 MiB in all
    total = np.concatenate([np.frombuffer(r.counts, np.int64) for r in sorted(rows, key=lambda r: r.piece)])
    return np.log2(np.maximum(total / max(total.mean(), 1), 1)).astype(np.uint8)


def _bitmap(hashes: np.ndarray, bits: int) -> np.ndarray:
    flags = np.zeros(bits, dtype=bool)
    flags[((hashes >> np.uint64(20)) & np.uint64(bits - 1)).astype(np.int64)] = True
    return np.packbits(flags)


def _slices(hashes: np.ndarray, rarity: np.ndarray, percent: int) -> Iterator[tuple[np.ndarray, int, bytes]]:
    """(keys, size, bitmap) of every part of a set, in its own band and in the next one if partners may be there."""
    n = len(hashes)
    band = max(n - 1, 1).bit_length()
    for level in (band, band + 1) if n * 100 > percent * (1 << band) else (band,):
        halvings = max(0, level - SLICE.bit_length() + 1)
        ends = np.searchsorted(hashes, np.arange(1, 1 << halvings, dtype=np.uint64) << np.uint64(64 - halvings))
        for part in np.split(hashes, ends):
            if len(part):
                # Parts that are alike enough must share one of so many shingles, in any order common to all sets.
                most = len(part) - (percent * len(part) + 99) // 100 + 1
                order = np.argsort(rarity[part & np.uint64(COUNTERS - 1)], kind="stable")[:most]
                keys = _mix(part[order] + np.uint64(level)).view(np.int64)
                yield keys, len(part), _bitmap(part, BITS).tobytes()


def _described(docs: DataFrame, rarity: np.ndarray, shingle_words: int, percent: int) -> DataFrame:
    """(doc_id, n_shingles, set_id, slices) of every document."""
    kind = "doc_id bigint, n_shingles bigint, set_id bigint, slices array<struct<keys: array<bigint>, size: int, bits: binary>>"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = _sets(batch, shingle_words)
            parts = [list(_slices(s, rarity, percent)) if len(s) else [] for s in sets]
            flat = [p for of_set in parts for p in of_set]
            ends = lambda sizes: pa.array(np.concatenate(([0], np.cumsum(sizes))).astype(np.int32))
            keys = np.concatenate([np.empty(0, np.int64), *(p[0] for p in flat)])
            slices = pa.StructArray.from_arrays(
                [pa.ListArray.from_arrays(ends([len(p[0]) for p in flat]), pa.array(keys)),
                 pa.array([p[1] for p in flat], pa.int32()), pa.array([p[2] for p in flat], pa.binary())],
                names=["keys", "size", "bits"])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([len(s) for s in sets], pa.int64()),
                 pa.array([_set_id(s) for s in sets], pa.int64()),
                 pa.ListArray.from_arrays(ends([len(p) for p in parts]), slices)],
                names=["doc_id", "n_shingles", "set_id", "slices"])

    return docs.mapInArrow(run, kind)


def _may_link(sizes: np.ndarray, bits: np.ndarray, a: np.ndarray | int, b: np.ndarray, percent: int) -> np.ndarray:
    """Whether sets can be alike enough: shingles behind bits that only one set has are not in the other."""
    only_a = np.bitwise_count(bits[a] & ~bits[b]).sum(1, dtype=np.int64)
    only_b = np.bitwise_count(bits[b] & ~bits[a]).sum(1, dtype=np.int64)
    most = np.minimum(sizes[a] - only_a, sizes[b] - only_b)
    return 100 * most >= percent * (sizes[a] + sizes[b] - most)


def _spanning(labels: np.ndarray, searched: np.ndarray, near: Callable[[int, np.ndarray], np.ndarray]) -> list[tuple[int, int]]:
    """Links that join all rows which a chain of near rows joins; rows of equal label are joined already.

    Every searched row is compared with all rows that are not yet joined to it.
    """
    labels, left, links = labels.copy(), np.ones(len(labels), dtype=bool), []
    for at in searched.tolist():
        left[at] = False
        others = np.flatnonzero(left & (labels != labels[at]))
        found = others[near(at, others)] if len(others) else others
        if len(found):
            joined, first = np.unique(labels[found], return_index=True)
            links += [(at, int(i)) for i in found[first]]
            labels[np.isin(labels, joined)] = labels[at]
        if (labels == labels[0]).all():
            break
    return links


def _groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Whole runs of equal first columns, many to a table, from sorted rows."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        key = batch.column(0).to_numpy()
        cut = int(np.searchsorted(key, key[-1]))
        if cut or (held and held[-1].column(0)[-1].as_py() != key[0]):
            done = pa.Table.from_batches([*held, batch.slice(0, cut)])
            held = []
            if done.num_rows:
                yield done
        held.append(batch.slice(cut))
    if held:
        yield pa.Table.from_batches(held)


def _runs(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    key = table.column(0).to_numpy()
    starts = np.concatenate(([0], np.flatnonzero(np.diff(key)) + 1))
    return starts, np.append(starts[1:], len(key))


def _pairs(a: np.ndarray, b: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], names=["a", "b"])


def _candidates(described: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) of set ids that join all sets which pass the bitmaps of a shared tile."""
    parts = described.select("set_id", F.posexplode("slices").alias("slice", "part"))
    keyed = parts.select(F.explode("part.keys").alias("key"), "set_id", "slice")
    # Most shingles stand in one set only; the others are found before bitmaps are attached.
    order = F.struct("set_id", "slice")
    beside = keyed.repartition("key").sortWithinPartitions("key", "set_id", "slice").mapInArrow(
        _repeated, "key bigint, set_id bigint, slice int")
    tiles = beside.join(parts.select("set_id", "slice", "part.size", "part.bits"), ["set_id", "slice"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _groups(batches):
            ids, sizes = (table.column(c).to_numpy().astype(np.int64) for c in ("set_id", "size"))
            bits = np.frombuffer(b"".join(table.column("bits").to_pylist()), np.uint64).reshape(len(ids), -1)
            starts, ends = _runs(table)
            twos = starts[ends - starts == 2]  # by far the most tiles
            twos = twos[_may_link(sizes, bits, twos, twos + 1, percent)]
            links = []
            for s, e in zip(starts[ends - starts > 2].tolist(), ends[ends - starts > 2].tolist()):
                near = lambda at, others: _may_link(sizes[s:e], bits[s:e], at, others, percent)
                links += [(s + a, s + b) for a, b in _spanning(ids[s:e], np.arange(e - s), near)]
            a, b = np.array(links, np.int64).reshape(-1, 2).T
            yield _pairs(ids[np.concatenate((twos, a))], ids[np.concatenate((twos + 1, b))])

    sorted_tiles = tiles.select("key", "set_id", "size", "bits").repartition("key").sortWithinPartitions("key")
    return sorted_tiles.mapInArrow(run, "a bigint, b bigint").where("a != b").distinct()


def _repeated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of sorted rows, those whose key is that of another set too."""
    for table in _groups(batches):
        starts, ends = _runs(table)
        ids = table.column("set_id").to_numpy()
        yield from table.filter(pa.array(np.repeat(ids[starts] != ids[ends - 1], ends - starts))).to_batches()


def _exact_links(docs: DataFrame, members: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """Links (a, b) found in tiles of whole sets.

    `members` names sets by doc_id and set_id, gives the label of those joined
    already and lists the tiles they stand in, each with whether the set is
    compared with all others there.
    """
    kind = "set_id bigint, label bigint, tiles array<struct<tile: bigint, searched: boolean>>, hashes binary"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = _sets(batch, shingle_words)
            kept = pa.array([_set_id(s) == i for s, i in zip(sets, batch.column("set_id").to_pylist())], pa.bool_())
            yield pa.RecordBatch.from_arrays(
                [*batch.select(["set_id", "label", "tiles"]).columns, pa.array([s.tobytes() for s in sets], pa.binary())],
                names=["set_id", "label", "tiles", "hashes"]).filter(kept)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _groups(batches):
            ids, labels, searched = (table.column(c).to_numpy() for c in ("set_id", "label", "searched"))
            for s, e in zip(*(r.tolist() for r in _runs(table))):
                sets = [np.frombuffer(h, np.uint64) for h in table.column("hashes").slice(s, e - s).to_pylist()]
                sizes = np.array([len(x) for x in sets])
                width = min(1 << 13, max(64, 1 << int(2 * np.median(sizes)).bit_length()))
                bits = np.stack([_bitmap(x, width) for x in sets]).view(np.uint64)

                def near(at: int, others: np.ndarray) -> np.ndarray:
                    passed = _may_link(sizes, bits, at, others, percent)
                    for i in np.flatnonzero(passed).tolist():
                        both = np.intersect1d(sets[at], sets[others[i]], assume_unique=True).size
                        passed[i] = 100 * both >= percent * (sizes[at] + sizes[others[i]] - both)
                    return passed

                a, b = np.array(_spanning(labels[s:e], np.flatnonzero(searched[s:e]), near), np.int64).reshape(-1, 2).T
                yield _pairs(ids[s:e][a], ids[s:e][b])

    members = materialize(members)
    small = members.count() <= BROADCAST_ROWS
    named = members.withColumnRenamed("doc_id", "member")
    rows = docs.join(F.broadcast(named) if small else named, F.col("doc_id").eqNullSafe(F.col("member")))
    tiles = rows.select("text", "set_id", "label", "tiles").mapInArrow(run, kind).select(
        F.inline("tiles"), "set_id", "label", "hashes").dropDuplicates(["tile", "searched", "set_id"])
    return tiles.repartition("tile").sortWithinPartitions("tile").mapInArrow(compare, "a bigint, b bigint")


def _blocks(shingles):
    return F.ceil(shingles / TILE_SHINGLES).cast("int")


def _set_links(docs: DataFrame, sets: DataFrame, candidates: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """Links that join exactly the sets which a chain of alike sets joins."""
    groups = connected_components(candidates, "a", "b").select(F.col("node").alias("set_id"), F.col("component").alias("group"))
    members = sets.join(groups, "set_id")
    members = members.join(members.groupBy("group").agg(_blocks(F.sum("n_shingles")).alias("blocks")), "group")
    members = materialize(members.withColumn("block", F.pmod(F.xxhash64("set_id"), "blocks").cast("int")))
    several = members.where("blocks > 1")
    pivots = several.groupBy("group", F.pmod("set_id", F.lit(PIVOTS))).agg(F.min("set_id").alias("set_id"))
    first = members.join(pivots.select("set_id", F.lit(True).alias("pivot")), "set_id", "left")
    inside = F.when(F.col("pivot"), F.sequence(F.lit(0), F.col("blocks") - 1)).otherwise(F.array("block"))
    links = materialize(_exact_links(docs, first.select(
        "doc_id", "set_id", F.col("set_id").alias("label"), F.transform(inside, lambda b: F.struct(
            F.xxhash64("group", b).alias("tile"), F.lit(True).alias("searched"))).alias("tiles")), shingle_words, percent))
    if several.isEmpty():
        return links
    # Copies are joined by now.  What is outside a group's largest part is compared with the whole group, tile by tile.
    joined = connected_components(links, "a", "b").select(F.col("node").alias("set_id"), F.col("component").alias("label"))
    labelled = materialize(several.join(joined, "set_id", "left").withColumn("label", F.coalesce("label", "set_id")))
    largest = labelled.groupBy("group", "label").count().groupBy("group").agg(F.max_by("label", "count").alias("largest"))
    labelled = labelled.join(largest, "group").withColumn("outside", F.col("label") != F.col("largest"))
    outside = labelled.where("outside").groupBy("group").agg(_blocks(F.sum("n_shingles")).alias("rows"))
    labelled = labelled.join(outside, "group").withColumn("row", F.pmod(F.xxhash64("set_id", F.lit(1)), "rows").cast("int"))

    def tile(row, block, searched):
        return F.struct(F.xxhash64("group", row, block).alias("tile"), F.lit(searched).alias("searched"))

    across = F.transform(F.sequence(F.lit(0), F.col("rows") - 1), lambda r: tile(r, F.col("block"), False))
    along = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda b: tile(F.col("row"), b, True))
    more = _exact_links(docs, labelled.select("doc_id", "set_id", "label", F.when(
        F.col("outside"), F.concat(across, along)).otherwise(across).alias("tiles")), shingle_words, percent)
    return links.unionByName(more)


def alike_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = SHINGLE_WORDS,
                    percent: int = PERCENT) -> DataFrame:
    """(doc_id, n_shingles, component_id) of every row; component_id is the smallest doc_id that links reach.

    A document's set has the distinct shingles of its lower-cased words, or the
    whole text as one if it has fewer words.  Null, empty and blank texts have
    an empty set and are linked with nothing, not even with each other.

    Rows that repeat a doc_id are returned as often, each with its own text.  A
    null doc_id gets the component of its text and names one only if no other
    row does.  An empty table gives an empty result; other columns are ignored.
    """
    docs = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).alias("text"))
    found = materialize(_described(docs, _rarity(docs.select("text"), shingle_words), shingle_words, percent))
    full = found.where("n_shingles > 0")
    sets = materialize(full.groupBy("set_id", "n_shingles").agg(F.min("doc_id").alias("doc_id")))
    firsts = full.join(sets.select("set_id", "doc_id"), ["set_id", "doc_id"], "left_semi")
    links = _set_links(docs, sets, _candidates(firsts, percent), shingle_words, percent)
    groups = connected_components(links, "a", "b").select(F.col("node").alias("set_id"), "component")
    named = sets.join(groups, "set_id", "left").withColumn("component", F.coalesce("component", "set_id"))
    least = named.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    known = named.join(least, "component").select("set_id", "component_id")
    return full.join(known, "set_id").select("doc_id", "n_shingles", "component_id").unionByName(
        found.where("n_shingles = 0").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id")))


def shingle_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their four-word shingles."""
    return alike_documents(spark.read.parquet(f"{data_dir}/documents.parquet"))
