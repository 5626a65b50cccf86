"""Short codes for vectors: each part of a vector is replaced by the nearest entry of a learned codebook.

The codebooks are learned in rounds of exact integer k-means.  A vector keeps,
for each group of entries, a lower bound of its distance to them and the round
in which it was measured.  All earlier codebooks are kept, so a bound loosens
only by how far entries have really moved since then, not by the sum of their
steps.  Only groups whose bound cannot rule them out are measured again.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from costlens.runtime import materialize

PARTS = 4
ENTRIES = 256
ROUNDS = 4
SCALE = 1024
#: Scaled components beyond this size count as this size, so that squared distances of up to 2,048 components fit 64 bits.
LIMIT = 1 << 25
#: Groups of entries that share a bound.
GROUPS = 4

Codebooks = list[np.ndarray]  # one array (entry, position) for each part


def _squares(x: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Exact squared distances between integer rows, by floating point where that is exact too."""
    most = max(int(np.abs(x).max(initial=0)), int(np.abs(entries).max(initial=0)))
    kind = np.float64 if 4 * x.shape[1] * most * most < 1 << 53 else np.int64
    x, entries = x.astype(kind), entries.astype(kind)
    return ((x * x).sum(1)[:, None] - 2 * (x @ entries.T) + (entries * entries).sum(1)).astype(np.int64)


def _groups(entries: int) -> list[np.ndarray]:
    return [g for g in np.array_split(np.arange(entries), GROUPS) if len(g)]


def assign(x: np.ndarray, codes: np.ndarray, bounds: np.ndarray, stamps: np.ndarray, history: list[np.ndarray]):
    """(codes, squared distances, bounds, stamps) of the rows under the last codebook of one part's history.

    `bounds[:, g]` is at most the distance to any entry of group g other than
    the row's own, in the codebook `history[stamps[:, g]]`.
    """
    book, now, at = history[-1], len(history) - 1, np.arange(len(x))
    own = ((x - book[codes]) ** 2).sum(1)
    moved = np.array([np.sqrt(((book - old) ** 2).sum(1, dtype=np.float64)) for old in history])
    new_codes, best = codes.copy(), own.copy()
    bounds, stamps = bounds.copy(), stamps.copy()
    seen = []
    for g, group in enumerate(_groups(len(book))):
        low = bounds[:, g] - moved[:, group].max(1)[stamps[:, g]] * (1 + 1e-6)
        left = np.flatnonzero(np.sqrt(own) * (1 + 1e-6) >= low)
        squares = _squares(x[left], book[group])
        first = squares.argmin(1)
        nearest = squares[at[: len(left)], first]
        squares[at[: len(left)], first] = np.iinfo(np.int64).max
        seen.append((group, low, left, group[first], nearest, squares.min(1)))
        better = (nearest < best[left]) | ((nearest == best[left]) & (group[first] < new_codes[left]))
        new_codes[left[better]], best[left[better]] = group[first][better], nearest[better]
    for g, (group, low, left, first, nearest, second) in enumerate(seen):
        # A row that leaves an entry must count it among the others of its group.
        gone = np.flatnonzero((new_codes != codes) & np.isin(codes, group))
        bounds[gone, g], stamps[gone, g] = np.minimum(low[gone], np.sqrt(own[gone])) * (1 - 1e-6), now
        bounds[left, g] = np.sqrt(np.where(first == new_codes[left], second, nearest)) * (1 - 1e-6)
        stamps[left, g] = now
    return new_codes, best, bounds, stamps


def _matrix(column: pa.Array, rows: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(rows, -1)


def _lists(values: np.ndarray, kind: pa.DataType) -> pa.Array:
    ends = np.arange(len(values) + 1, dtype=np.int32) * values.shape[1]
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(values.reshape(-1), kind))


def _spans(dims: int) -> list[slice]:
    """The parts of a vector; where they cannot be equal, the first ones are longer by one."""
    cuts = np.cumsum([0] + [len(p) for p in np.array_split(np.arange(dims), PARTS)])
    return [slice(int(a), int(b)) for a, b in zip(cuts, cuts[1:])]


def _assigned(state: DataFrame, history: list[Codebooks], dims: int) -> DataFrame:
    """The state of all vectors under the last codebooks."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n = batch.num_rows
            if not n:
                continue
            vectors, codes = (_matrix(batch.column(c), n).astype(np.int64) for c in ("vector", "codes"))
            bounds = _matrix(batch.column("bounds"), n).astype(np.float64).reshape(n, PARTS, -1)
            stamps = _matrix(batch.column("stamps"), n).reshape(n, PARTS, -1)
            parts = [assign(vectors[:, span], codes[:, p], bounds[:, p], stamps[:, p], [books[p] for books in history])
                     for p, span in enumerate(_spans(dims))]
            codes, errors, bounds, stamps = (np.stack(a, axis=1) for a in zip(*parts))
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), batch.column("vector"), _lists(codes, pa.int32()), pa.array(errors.sum(1)),
                 _lists(bounds.astype(np.float32).reshape(n, -1), pa.float32()), _lists(stamps.reshape(n, -1), pa.int8())],
                names=["row", "vector", "codes", "error", "bounds", "stamps"])

    return state.mapInArrow(run, state.schema)


def _moved(state: DataFrame, books: Codebooks, dims: int) -> Codebooks:
    """Each entry replaced by the mean of its parts, rounded down; entries without parts stay."""

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = [np.zeros((len(b), b.shape[1] + 1), np.int64) for b in books]  # the last column counts
        for batch in batches:
            if batch.num_rows:
                vectors, codes = (_matrix(c, batch.num_rows) for c in batch.columns)
                for p, span in enumerate(_spans(dims)):
                    np.add.at(totals[p][:, :-1], codes[:, p], vectors[:, span])
                    totals[p][:, -1] += np.bincount(codes[:, p], minlength=len(totals[p]))
        for p, total in enumerate(totals):
            used = np.flatnonzero(total[:, -1])
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(used), p, np.int32)), pa.array(used.astype(np.int32)), _lists(total[used], pa.int64())],
                names=["part", "entry", "totals"])

    parts = state.select("vector", "codes").mapInArrow(sums, "part int, entry int, totals array<bigint>")
    rows = parts.select("part", "entry", F.posexplode("totals")).groupBy("part", "entry", "pos").agg(F.sum("col").alias("total"))
    totals = [np.zeros((len(b), b.shape[1] + 1), np.int64) for b in books]
    for r in rows.collect():  # as many rows as the codebooks have components
        totals[r.part][r.entry, r.pos] = r.total
    return [np.where(t[:, -1:] > 0, t[:, :-1] // np.maximum(t[:, -1:], 1), b) for t, b in zip(totals, books)]


def _scaled(x: Column) -> Column:
    whole = F.floor(F.greatest(F.least(x.cast("double") * SCALE, F.lit(float(LIMIT))), F.lit(float(-LIMIT))))
    return whole.cast("int")


def encode(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", entries: int = ENTRIES,
           rounds: int = ROUNDS) -> tuple[DataFrame, Codebooks]:
    """(row, codes, error) of every usable vector, and the codebooks that the codes refer to.

    `row` holds the input's other columns, `codes` an entry for each part and
    `error` the squared distance to the coded vector, in scaled integers.
    Codebooks start as the vectors with the smallest ids (null last, ties by
    value); with fewer vectors than entries they are shorter.

    Left out are null vectors, those that hold null, NaN or infinite
    components, and those that are empty or have not as many components as the
    first usable one.  Repeated rows count as often as they occur.  No usable
    vector gives an empty result and no codebooks.
    """
    spark, others = vectors.sparkSession, [c for c in vectors.columns if c != vector_col]
    odd = lambda x: x.isNull() | F.isnan(x) | (F.abs(x.cast("double")) == float("inf"))
    usable = vectors.where(F.col(vector_col).isNotNull() & (F.size(vector_col) > 0) & ~F.exists(vector_col, odd)).select(
        F.struct(*others).alias("row"), F.transform(vector_col, _scaled).alias("vector"))
    ordered = [F.col("row")[id_col].asc_nulls_last(), "vector"]
    head = usable.orderBy(*ordered).select("vector").first()
    dims = len(head.vector) if head else 0
    kept = usable.where(F.size("vector") == dims)
    first = np.array([r.vector for r in kept.orderBy(*ordered).limit(entries).select("vector").collect()], np.int64)
    fill = lambda value, n, kind: F.array_repeat(F.lit(value).cast(kind), n)
    groups = len(_groups(len(first)))
    state = kept.select("row", "vector", fill(0, PARTS, "int").alias("codes"), F.lit(0).cast("bigint").alias("error"),
                        fill(0, PARTS * groups, "float").alias("bounds"), fill(0, PARTS * groups, "tinyint").alias("stamps"))
    if not dims:
        return spark.createDataFrame([], state.schema).select("row", "codes", "error"), []
    history = [[first[:, span] for span in _spans(dims)]]
    for _ in range(rounds):
        state = materialize(_assigned(state, history, dims))
        history.append(_moved(state, history[-1], dims))
    return materialize(_assigned(state, history, dims).select("row", "codes", "error")), history[-1]


def codebook_digest(books: Codebooks) -> str:
    """SHA-256 of all components as decimal numbers, by part, entry and position."""
    return hashlib.sha256(",".join(str(v) for book in books for v in book.reshape(-1).tolist()).encode()).hexdigest()


def compressed_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Codes of the embeddings table with the error of each vector and of all vectors with its label."""
    found, books = encode(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
    code = F.lower(F.array_join(F.transform("codes", lambda c: F.lpad(F.hex(c), 2, "0")), ""))
    rows = found.select("row.vec_id", F.struct("row.label").alias("label"), code.alias("code"), "error")
    by_label = rows.groupBy("label").agg(F.sum("error").alias("label_error"))
    return rows.join(by_label, "label").select(
        "vec_id", "code", "error", "label_error", F.lit(codebook_digest(books)).alias("codebooks_sha256"))
