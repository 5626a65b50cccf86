"""Personal data in documents: fixed formats by pattern, other numbers and credentials by a sequence tagger.

The tagger is a linear-chain conditional random field over the shapes of words
(length, case, digits) and punctuation marks.  It is trained from a small table
of marked sentences and decoded by Viterbi for many pieces of text at once.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cache
from hashlib import sha256
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

EXAMPLES = Path(__file__).with_name("personal_data_examples.txt")
BASE_KINDS = ("email", "ip", "card", "phone")
TAGGED_KINDS = ("number", "secret")

_LOCAL = re.compile(r"[A-Za-z0-9._%+-]")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
# Possessive repeats and the look-behind only save attempts that cannot match: a run of digits is tried once.
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Local part, @ and a domain with a dot; found from each @, so that long words cost nothing."""
    last, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > last and _LOCAL.match(text, start - 1):
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            last = domain.end()
            yield start, last
        at = text.find("@", max(at + 1, last))


def _luhn(digits: str) -> bool:
    odd, even = digits[-1::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)) % 10 == 0


def _digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def fixed_spans(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) of the fixed formats, by kind and start; matches that fail their test are dropped."""
    spans = [("email", s, e) for s, e in _emails(text)]
    spans += [("ip", *m.span()) for m in _IP.finditer(text) if all(len(p.lstrip("0")) < 4 and int(p[-4:]) <= 255
                                                                  for p in m[0].split("."))]
    for m in _CARD.finditer(text):
        if 13 <= len(found := _digits(m[0])) <= 19 and _luhn(found):
            spans.append(("card", *m.span()))
    spans += [("phone", *m.span()) for m in _PHONE.finditer(text) if 9 <= len(_digits(m[0])) <= 15]
    return spans


# Shapes: words by letters in use (small, capital, digit) and length; every punctuation mark by its character.
_SPACE, _BREAK, _SMALL, _CAPITAL, _DIGIT, _MARK = range(6)
_LENGTHS = np.digitize(np.arange(65), [2, 3, 4, 5, 6, 8, 10, 13, 16, 17, 20, 28])
_MARKS = 8 * 13
_END = _MARKS + 64
_SHAPES = _END + 1
_CLASS = np.full(0x3001, _SMALL, dtype=np.uint8)
_CLASS[:128] = _MARK
_CLASS[[*range(9, 14), 32, 160]] = _SPACE
_CLASS[10] = _BREAK
_CLASS[48:58], _CLASS[65:91], _CLASS[97:123] = _DIGIT, _CAPITAL, _SMALL
_CLASS[0x2000:0x2070] = _MARK
_REACH = 2
_STATES = 1 + 2 * len(TAGGED_KINDS)  # outside, then begin and inside of each kind
_CORE, _MARGIN = 96, 16


def _shapes(text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(shape, start, end) of the words, marks and line breaks of a text."""
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype="<u4")
    kinds = _CLASS[np.minimum(points, 0x3000)]
    word = (kinds >= _SMALL) & (kinds <= _DIGIT)
    first = (kinds != _SPACE) & ~(word & np.concatenate(([False], word[:-1])))
    starts = np.flatnonzero(first)
    if not len(starts):
        return starts, starts, starts
    last = (kinds != _SPACE) & ~(word & np.concatenate((word[1:], [False])))
    ends = np.flatnonzero(last) + 1
    used = np.bitwise_or.reduceat(np.array([0, 0, 1, 2, 4, 0], np.uint8)[kinds], starts)
    shape = used * 13 + _LENGTHS[np.minimum(ends - starts, 64)]
    own = kinds[starts]
    shape = np.where(own == _MARK, _MARKS + points[starts] % 64, np.where(own == _BREAK, _END, shape))
    return shape.astype(np.int64), starts, ends


def _rules() -> np.ndarray:
    """Scores that forbid an inside state after anything but its own kind."""
    allowed = np.zeros((_STATES, _STATES), np.float32)
    for inside in range(2, _STATES, 2):
        allowed[:, inside] = -1e4
        allowed[[inside - 1, inside], inside] = 0
    return allowed


def _scores(weights: np.ndarray, shapes: np.ndarray) -> np.ndarray:
    """Score of every state at every place of rows of shapes, from the shapes around it."""
    wide = np.pad(shapes, ((0, 0), (_REACH, _REACH)), constant_values=_END)
    out = sum(weights[k][wide[:, k : k + shapes.shape[1]]] for k in range(2 * _REACH + 1))
    out[shapes == _END, 1:] -= 1e4
    return out


def read_examples(path: Path = EXAMPLES) -> list[tuple[str, list[tuple[str, int, int]]]]:
    """(text, spans) of the marked sentences."""
    rows = []
    for line in path.read_text(encoding="utf-8").splitlines():
        if line.startswith("#"):
            continue
        text, spans = "", []
        for k, part in enumerate(re.split(r"\[(number|secret) ([^]]*)\]", line)):
            if k % 3 == 1:
                kind = part
                continue
            if k % 3 == 2:
                spans.append((kind, len(text), len(text) + len(part)))
            text += part
        rows.append((text, spans))
    return rows


@cache
def train(path: Path = EXAMPLES, steps: int = 200, rate: float = 0.3,
          penalty: float = 0.002) -> tuple[np.ndarray, np.ndarray]:
    """State weights and transition scores that maximise the likelihood of the marked sentences.

    Forward and backward sums run over all sentences at once.
    """
    rows = [(*_shapes(text), spans) for text, spans in read_examples(path)]
    size = max(len(r[0]) for r in rows) + 1
    shapes, gold = np.full((len(rows), size), _END), np.zeros((len(rows), size), np.int64)
    for k, (shape, starts, _, spans) in enumerate(rows):
        shapes[k, : len(shape)] = shape
        for kind, start, end in spans:
            inside = np.flatnonzero((starts >= start) & (starts < end))
            gold[k, inside] = 2 + 2 * TAGGED_KINDS.index(kind)
            gold[k, inside[0]] -= 1
    weights, moves = np.zeros((2 * _REACH + 1, _SHAPES, _STATES)), np.zeros((_STATES, _STATES))
    wide = np.pad(shapes, ((0, 0), (_REACH, _REACH)), constant_values=_END)
    one = np.eye(_STATES)
    seen = np.einsum("rti,rtj->ij", one[gold[:, :-1]], one[gold[:, 1:]])
    squares = [np.full_like(weights, 1e-8), np.full_like(moves, 1e-8)]
    for _ in range(steps):
        local, step = _scores(weights, shapes), moves + _rules()
        ahead, back = np.empty_like(local), np.zeros_like(local)
        ahead[:, 0] = local[:, 0]
        for t in range(1, size):
            ahead[:, t] = local[:, t] + np.logaddexp.reduce(ahead[:, t - 1, :, None] + step, axis=1)
        for t in range(size - 2, -1, -1):
            back[:, t] = np.logaddexp.reduce(step + (local[:, t + 1] + back[:, t + 1])[:, None, :], axis=2)
        total = np.logaddexp.reduce(ahead[:, -1], axis=1)[:, None, None]
        state = np.exp(ahead + back - total)
        pairs = np.exp(ahead[:, :-1, :, None] + step + (local[:, 1:] + back[:, 1:])[:, :, None, :] - total[..., None])
        slopes = [-penalty * weights * len(rows), seen - pairs.sum(axis=(0, 1)) - penalty * moves * len(rows)]
        for k in range(2 * _REACH + 1):
            np.add.at(slopes[0][k], wide[:, k : k + size], one[gold] - state)
        for value, slope, square in zip((weights, moves), slopes, squares):
            square += slope**2
            value += rate * slope / np.sqrt(square)
    return weights.astype(np.float32), (moves + _rules()).astype(np.float32)


def decode(shapes: np.ndarray, weights: np.ndarray, moves: np.ndarray) -> np.ndarray:
    """The likeliest state of every place of a long row of shapes.

    The row is decoded in pieces side by side; each piece is read with a margin
    on both sides, longer than any span, so its cut has no influence.
    """
    pieces = -(-len(shapes) // _CORE)
    wide = np.full(pieces * _CORE + 2 * _MARGIN, _END)
    wide[_MARGIN : _MARGIN + len(shapes)] = shapes
    rows = np.lib.stride_tricks.sliding_window_view(wide, _CORE + 2 * _MARGIN)[::_CORE]
    local = np.ascontiguousarray(_scores(weights, rows).transpose(1, 2, 0))  # place, state, piece
    best, came = local[0], np.empty(local.shape, np.int8)
    for t in range(1, len(local)):
        top, source = best[0] + moves[0][:, None], np.zeros(best.shape, np.int8)
        for k in range(1, _STATES):
            other = best[k] + moves[k][:, None]
            source[other > top] = k
            np.maximum(top, other, out=top)
        best, came[t] = top + local[t], source
    states = np.empty((len(local), pieces), np.int8)
    states[-1] = best.argmax(axis=0)
    for t in range(len(local) - 1, 0, -1):
        states[t - 1] = np.take_along_axis(came[t], states[t][None].astype(np.int64), axis=0)[0]
    return states[_MARGIN : _MARGIN + _CORE].T.reshape(-1)[: len(shapes)]


def tagged_spans(texts: list[str], model: tuple[np.ndarray, np.ndarray]) -> list[list[tuple[str, int, int]]]:
    """(kind, start, end) of the numbers and credentials in each text."""
    found = [_shapes(text) for text in texts]
    joined = np.concatenate([part for shape, _, _ in found for part in (shape, [_END])] or [np.empty(0)]).astype(np.int64)
    states = decode(joined, *model) if len(joined) else joined
    out, at = [], 0
    for shape, starts, ends in found:
        own = states[at : at + len(shape)]
        at += len(shape) + 1
        spans = []
        for first in np.flatnonzero(own % 2 == 1).tolist():
            last = first
            while last + 1 < len(own) and own[last + 1] == own[first] + 1:
                last += 1
            if any(shape[first : last + 1] // 13 % 8 >= 4):  # no number or credential is without a digit
                spans.append((TAGGED_KINDS[own[first] // 2], int(starts[first]), int(ends[last])))
        out.append(spans)
    return out


def _joined(spans: list[tuple[str, int, int]]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       examples: Path = EXAMPLES) -> DataFrame:
    """(doc_id, n_email, n_ip, n_card, n_phone, base_sha256, spans) of every row of `docs`.

    The counts and the digest cover the fixed formats.  `spans` lists those and
    then the tagged numbers and credentials that do not overlap them, as
    kind:start:end in characters, by kind and start.  Null and empty texts have
    no spans; ids may be null or repeat.
    """
    model = train(examples)
    names = ["doc_id", *[f"n_{kind}" for kind in BASE_KINDS], "base_sha256", "spans"]

    def rows(ids: list, texts: list[str]) -> Iterator[tuple]:
        for doc_id, text, tagged in zip(ids, texts, tagged_spans(texts, model)):
            base = fixed_spans(text)
            free = sorted(t for t in tagged if all(t[2] <= s or e <= t[1] for _, s, e in base))
            yield (doc_id, *[sum(b[0] == kind for b in base) for kind in BASE_KINDS],
                   sha256(_joined(base).encode()).hexdigest(), _joined(base + free))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        types = [pa.int64()] * (1 + len(BASE_KINDS)) + [pa.string()] * 2
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                ids, texts = (column.to_pylist() for column in batch.slice(at, 256).columns)
                columns = zip(*rows(ids, [text or "" for text in texts]))
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=names)

    schema = "doc_id bigint, n_email bigint, n_ip bigint, n_card bigint, n_phone bigint, base_sha256 string, spans string"
    return docs.selectExpr(f"cast(`{id_col}` as bigint)", f"`{text_col}`").mapInArrow(run, schema)


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in all documents."""
    return find_personal_data(spark.read.parquet(f"{data_dir}/documents.parquet"))
