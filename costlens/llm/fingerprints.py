"""Weighted document fingerprints by consistent weighted sampling.

Every sample draws, for each term of a text, two gamma variables and a uniform
one that depend on the term and the sample alone, and keeps the term and level
that come first.  Two texts agree in a sample with a probability equal to the
generalised Jaccard similarity of their term weights, the sum of the smaller
weights over the sum of the larger ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A likeness has a standard error of at most 1 / (2 sqrt(SAMPLES)), here 0.0625.
SAMPLES = 64
#: Low bits of a sample that name its term and level; the bits above order the draws.
NAME_BITS = 24
_SPACE = r"[ \t\n\x0B\f\r]+"


def _terms(text: Column) -> Column:
    """(term, weight) of a text: hashes of its lower-case words with their counts, by runs of the sorted hashes."""
    words = F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), _SPACE), lambda w: w != "")
    hashes = F.sort_array(F.transform(words, lambda w: F.xxhash64(w)))

    def runs(h: Column) -> Column:
        places = F.sequence(F.lit(0), F.size(h) - 1)
        starts = F.filter(places, lambda i: (i == 0) | (F.get(h, i) != F.get(h, i - 1)))
        ends = F.filter(places, lambda i: (i == F.size(h) - 1) | (F.get(h, i) != F.get(h, i + 1)))
        return F.zip_with(starts, ends, lambda s, e: F.struct(F.get(h, s).alias("term"), (e - s + 1).alias("weight")))

    # As a lambda's argument the sorted array is made once, not once for each place that reads it.
    return F.flatten(F.transform(F.filter(F.array(hashes), lambda h: F.size(h) > 0), runs))


def _uniform(bits: Column, start: int, width: int) -> Column:
    """A number in (0, 1] from `width` bits of a hash, scaled by 2 ** width."""
    part = F.shiftrightunsigned(bits, start) if start else bits
    return (part.bitwiseAND(F.lit((1 << width) - 1)) + 1).cast("double")


def weighted_fingerprints(texts: DataFrame, keys: list[str], text_col: str = "text",
                          samples: int = SAMPLES) -> DataFrame:
    """The key columns and `fingerprint`, an array of `samples` integers, of every text.

    Keys must identify a row; rows that repeat a key share the smallest draws
    of all their terms.  Null and empty texts have the fingerprint of zeros.
    """
    counted = texts.select(*keys, F.explode_outer(_terms(F.col(text_col))).alias("t"))
    terms = counted.select(*keys, F.col("t.term").alias("term"), F.ln("t.weight").alias("level"))

    def draw(i: int) -> Column:
        # Two hashes hold the bits of all five uniform numbers; a product of two makes a gamma variable.
        first, second = F.xxhash64("term", F.lit(i)), F.xxhash64("term", F.lit(-1 - i))
        r = -F.ln(_uniform(first, 0, 32) * _uniform(first, 32, 32) * F.lit(2.0**-64))
        c = F.ln(-F.ln(_uniform(second, 0, 24) * _uniform(second, 24, 24) * F.lit(2.0**-48)))
        beta = F.shiftrightunsigned(second, 48).cast("double") * F.lit(2.0**-16)
        step = F.floor(F.col("level") / r + beta)
        order = ((c - r * (step - beta + 1) + 128) * F.lit(2.0**31)).cast("bigint")
        low = F.lit((1 << NAME_BITS) - 1)
        name = (F.shiftrightunsigned(first, 20) + step.bitwiseAND(low) * F.lit(0x9E3779)).bitwiseAND(low)
        return F.min(F.shiftleft(order, NAME_BITS) + name)

    found = terms.groupBy(*keys).agg(*[draw(i).alias(f"s{i}") for i in range(samples)])
    return found.select(*keys, F.array(*[
        F.coalesce(F.col(f"s{i}").bitwiseAND(F.lit((1 << NAME_BITS) - 1)), F.lit(0)).cast("int") for i in range(samples)
    ]).alias("fingerprint"))


def likeness(a: Column, b: Column) -> Column:
    """Share of samples in which two fingerprints agree, an estimate of their generalised Jaccard similarity."""
    return F.size(F.filter(F.zip_with(a, b, lambda x, y: x == y), lambda same: same)) / F.size(a)


def as_text(fingerprint: Column) -> Column:
    """The fingerprint as hex digits, of equal width for every sample."""
    return F.array_join(F.transform(fingerprint, lambda x: F.lpad(F.hex(x), NAME_BITS // 4, "0")), "")
