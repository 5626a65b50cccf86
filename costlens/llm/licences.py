"""Licence notices in documents, by Dice coefficient over word bigrams.

A document is compared as a whole, by paragraph, line and sentence.  The
coefficient of two texts with a and b bigrams is at most 2 min(a, b) / (a + b),
so a notice is compared only with passages of a length from which it can reach
the threshold: passages and notices are joined on that length.
"""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from costlens.llm.columns import once

MIN_DICE = 0.8
#: An empty line, or a full stop and the like before white space, but not after a single letter as in "v. 2.0".
_SENTENCE_END = r"""\n\s*\n|(?<![^\p{L}\p{N}]\p{L})[.!?]["')\]]*\s"""
NOTICES = Path(__file__).with_name("licence_notices.txt")


def read_notices(path: Path = NOTICES) -> list[tuple[str, str]]:
    """(licence, notice) from a file of blocks: a line `== licence`, then the notice."""
    blocks = path.read_text().split("== ")[1:]
    return [(name.strip(), text.strip()) for name, _, text in (b.partition("\n") for b in blocks)]


def _normal(text: Column) -> Column:
    """Lower-case words with single spaces; line breaks stay."""
    return F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}\n]+", " ")


def _sentences(text: Column) -> Column:
    """Normal words of each sentence, also if it is broken into lines."""
    return F.split(_normal(F.translate(F.regexp_replace(text, _SENTENCE_END, "\f"), "\n\f", " \n")), "\n")


def _bigrams(words: Column) -> Column:
    """Distinct hashes of neighbouring words; of a single word, its own."""
    return F.array_distinct(once(words, lambda all_words: F.transform(
        F.slice(all_words, 1, F.greatest(F.size(all_words) - 1, F.lit(1))),
        lambda w, i: F.xxhash64(w, F.get(all_words, i + 1)))))


def find_licences(docs: DataFrame, notices: list[tuple[str, str]], id_col: str = "doc_id", text_col: str = "text",
                  min_dice: float = MIN_DICE) -> DataFrame:
    """(doc_id, licence, dice, passage): the best notice of every passage that resembles one.

    Passages that differ in case and punctuation alone are one per document.
    Ties go to the first licence by name.  Null and empty texts have no
    passages.  Rows that repeat an id are searched together.
    """
    spark = docs.sparkSession
    known = spark.createDataFrame(notices, "licence string, notice string").select(
        "licence", _bigrams(F.split(F.trim(F.replace(_normal(F.col("notice")), F.lit("\n"), F.lit(" "))), " +")).alias("known"))
    share = min_dice / (2 - min_dice)
    hashes = [r[0] for r in known.select(F.explode("known")).distinct().collect()]  # as few as the notices' words
    reach = known.select("licence", "known", F.explode(F.sequence(
        F.ceil(F.size("known") * share).cast("int"), F.floor(F.size("known") / share).cast("int"))).alias("size"))
    longest = 2 * max((len(text.split()) for _, text in notices), default=0)
    normal = docs.select(F.col(id_col).alias("doc_id"), _normal(F.col(text_col)).alias("text"),
                         _sentences(F.col(text_col)).alias("sentences"))
    parts = normal.select("doc_id", F.explode(F.array_distinct(F.concat(
        F.array("text"), F.split("text", r"\n *\n"), F.split("text", "\n"), "sentences"))).alias("passage"))
    plain = parts.select("doc_id", F.trim(F.replace("passage", F.lit("\n"), F.lit(" "))).alias("passage"))
    # Words are counted by their spaces before any passage is split; double spaces only count too many by one each.
    spaces = F.octet_length("passage") - F.octet_length(F.replace("passage", F.lit(" ")))
    passages = (plain.where((spaces > 0) & (spaces <= 2 * longest))
                .select("doc_id", "passage", _bigrams(F.split("passage", " +")).alias("own")))
    # A passage can reach the threshold only if this share of its bigrams stands in notices at all.
    passages = passages.where(once(F.col("own"), lambda own: F.size(F.filter(own, lambda b: b.isin(hashes)))
                                   >= F.floor(F.size(own) * share)))
    dice = 2 * F.size(F.array_intersect("own", "known")) / (F.size("own") + F.size("known"))
    hits = (passages.withColumn("size", F.size("own")).join(F.broadcast(reach), "size")
            .select("doc_id", F.regexp_replace("passage", " +", " ").alias("passage"), "licence", dice.alias("dice"))
            .where(F.col("dice") >= min_dice))
    best = F.min(F.struct((-F.col("dice")).alias("order"), "licence"))
    return hits.groupBy("doc_id", "passage").agg(best.alias("best")).select(
        "doc_id", "best.licence", (-F.col("best.order")).alias("dice"), "passage")


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence notices found in all documents."""
    return find_licences(spark.read.parquet(f"{data_dir}/documents.parquet"), read_notices())
