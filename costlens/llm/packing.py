"""Packing tokenized documents into training sequences of a fixed capacity.

A piece of length n belongs to class k = capacity // n, and a sequence of class
k takes exactly k pieces.  Documents are cut so that every piece nearly fills
its share of a sequence, and each worker fills the sequences of its classes on
its own while it reads its rows, so nothing is shuffled or ranked globally.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CAPACITY = 4096
#: A piece is cut further if a sequence of its class would leave more than this share empty.
MAX_WASTE = 0.02
END_ID = 2
TOKENIZER_FILE = "word_bpe_49k.json"

_SCHEMA = ("doc_id bigint, start bigint, length bigint, doc_tokens bigint, sequence_id bigint, "
           "offset bigint, token_ids binary")


class WordEncoder:
    """Token ids of texts as little-endian 32-bit integers, equal to encoding each whole text.

    The tokenizer drops white space and never joins text across it, so words
    are encoded once and remembered, at most `most` of them.
    """

    _SEPARATOR = "<|endoftext|>"

    def __init__(self, path: str, most: int = 1_000_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        self._separator_id = self._tokenizer.token_to_id(self._SEPARATOR)
        self._known: dict[str, bytes] = {}
        self._most = most

    def _encode(self, words: list[str]) -> None:
        """Remember the ids of new words, encoded together around a separator that is a token of its own."""
        plain = [w for w in words if self._SEPARATOR not in w]
        for at in range(0, len(plain), 1024):
            part = plain[at : at + 1024]
            ids = self._tokenizer.encode_batch_fast([self._SEPARATOR.join(part)], add_special_tokens=False)[0].ids
            ids = np.array(ids, dtype="<u4")
            cuts = np.flatnonzero(ids == self._separator_id)
            starts, ends = [0, *(4 * (cuts + 1)).tolist()], [*(4 * cuts).tolist(), 4 * len(ids)]
            data = ids.tobytes()
            self._known.update((w, data[s:e]) for w, s, e in zip(part, starts, ends))
        for word in set(words) - set(plain):
            self._known[word] = np.array(self._tokenizer.encode(word, add_special_tokens=False).ids, "<u4").tobytes()

    @staticmethod
    def _stem(word: str) -> tuple[str, str]:
        """The word without a final comma or full stop after a letter and with a small first letter; the mark."""
        mark = ""
        if word[-1:] in (".", ",") and word[-2:-1].isalpha() and len(word[-2].lower()) == 1:
            word, mark = word[:-1], word[-1]
        if "A" <= word[:1] <= "Z":
            word = word[0].lower() + word[1:]
        return word, mark

    def __call__(self, texts: list[str]) -> list[bytes]:
        known = self._known
        if len(known) > self._most:
            known.clear()
        split = [text.replace("\n", " ").split(" ") for text in texts]
        new = set(chain.from_iterable(split)).difference(known)
        stems = {w: self._stem(w) for w in new}
        self._encode(list({part for pair in stems.values() for part in pair}.difference(known)))
        known.update((w, known[stem] + known[mark]) for w, (stem, mark) in stems.items() if w not in known)
        return [b"".join(map(known.__getitem__, words)) for words in split]


@cache
def _encoder(path: str) -> WordEncoder:
    """One encoder per worker process, so later tasks find the words of earlier ones."""
    return WordEncoder(path)


def cut_lengths(tokens: int, capacity: int = CAPACITY, max_waste: float = MAX_WASTE) -> list[tuple[int, int]]:
    """(length, class) of the pieces of a document, in order."""
    pieces = [(capacity, 1)] * (tokens // capacity)
    rest = tokens % capacity
    while rest:
        k = capacity // rest
        if capacity - k * rest <= max_waste * capacity:
            pieces.append((rest, k))
            break
        share = capacity // (k + 1)
        pieces.append((share, k + 1))
        rest -= share
    return pieces


class _Packer:
    """Fills the sequences of one worker; holds at most one open sequence per class."""

    def __init__(self, capacity: int, max_waste: float, first_id: int):
        self.capacity, self.max_waste, self.next_id = capacity, max_waste, first_id
        self.open: dict[int, list[tuple]] = {}

    def close(self, pieces: list[tuple]) -> Iterator[tuple]:
        offset = 0
        for doc, start, tokens, ids in pieces:
            yield doc, start, len(ids) // 4, tokens, self.next_id, offset, ids
            offset += len(ids) // 4
        self.next_id += 1

    def add(self, doc: int | None, ids: bytes) -> Iterator[tuple]:
        tokens, start = len(ids) // 4, 0
        for length, k in cut_lengths(tokens, self.capacity, self.max_waste):
            held = self.open.setdefault(k, [])
            held.append((doc, start, tokens, ids[4 * start : 4 * (start + length)]))
            start += length
            if len(held) == k:
                yield from self.close(self.open.pop(k))

    def finish(self) -> Iterator[tuple]:
        """Lay the pieces of unfinished sequences end to end and cut them at full sequences, then at powers of two."""
        left = [piece for k in sorted(self.open) for piece in self.open[k]]
        total = sum(len(piece[3]) // 4 for piece in left)
        room, held = 0, []
        for doc, start, tokens, ids in left:
            while ids:
                if not room:
                    room = self.capacity if total >= self.capacity else 1 << total.bit_length() - 1
                part, ids = ids[: 4 * room], ids[4 * room :]
                held.append((doc, start, tokens, part))
                size = len(part) // 4
                start, room, total = start + size, room - size, total - size
                if not room:
                    yield from self.close(held)
                    held = []


def pack(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text", capacity: int = CAPACITY,
         max_waste: float = MAX_WASTE, end_id: int = END_ID) -> DataFrame:
    """Pieces of all documents with their places in sequences of at most `capacity` tokens.

    One row per piece: doc_id, start (the document's tokens before it), length,
    doc_tokens (with the end token), sequence_id, offset in the sequence and
    token_ids (little-endian 32-bit).  Null and empty texts consist of the end
    token alone.  Repeated rows and null ids are packed like any other row.
    `tokenizer` is the path of a tokenizer file that every worker can read.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end = _encoder(tokenizer), np.array([end_id], "<u4").tobytes()
        packer = _Packer(capacity, max_waste, TaskContext.get().partitionId() << 33)
        schema = pa.schema([(n, pa.binary() if n == "token_ids" else pa.int64()) for n in
                            (c.split()[0] for c in _SCHEMA.split(", "))])

        def batch_of(rows: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

        rows: list[tuple] = []
        for batch in batches:
            for at in range(0, batch.num_rows, 512):
                docs, texts = (column.to_pylist() for column in batch.slice(at, 512).columns)
                for doc, ids in zip(docs, encode([text or "" for text in texts])):
                    rows.extend(packer.add(doc, ids + end))
                if rows:
                    yield batch_of(rows)
                    rows = []
        rows.extend(packer.finish())
        if rows:
            yield batch_of(rows)

    return docs.select(F.col(id_col).cast("bigint"), F.col(text_col)).mapInArrow(run, _SCHEMA)


def default_tokenizer() -> str:
    """The word-level tokenizer in the folder named by TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences; each piece with a checksum of its token ids."""
    pieces = pack(spark.read.parquet(f"{data_dir}/documents.parquet"), default_tokenizer())
    return pieces.select("doc_id", "start", "length", F.crc32("token_ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")
