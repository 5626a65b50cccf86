"""Removal of lines that many documents share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from costlens.runtime import materialize

MIN_CHARS = 20
MIN_DOCS = 3
_SPACE = " \t\n\x0b\f\r"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def _key(line: Column) -> Column:
    """The line without white space at its ends, in lower case for A-Z."""
    return F.translate(F.btrim(line, F.lit(_SPACE)), _UPPER, _LOWER)


def _occurrences(docs: DataFrame, id_col: str, text_col: str, min_chars: int) -> DataFrame:
    """(id, text_hash, line, key) of every line long enough to count; the key as two independent hashes."""
    lines = docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text_hash"),
                        F.posexplode(_lines(F.col(text_col))).alias("line", "value"))
    keyed = lines.select("id", "text_hash", "line", _key(F.col("value")).alias("value"))
    return keyed.where(F.char_length("value") >= min_chars).select(
        "id", "text_hash", "line",
        F.struct(F.xxhash64("value").alias("a"), F.xxhash64(F.lit(1), "value").alias("b")).alias("key"))


def dedup_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_chars: int = MIN_CHARS,
                min_docs: int = MIN_DOCS, counts: str | None = None) -> DataFrame:
    """`docs` with shared lines taken out of the text.

    A line of at least `min_chars` characters that at least `min_docs`
    documents hold stays only in the document with the largest id, however
    often that one repeats it.  Other lines keep their order.  `counts` names
    an extra column with the struct (n_lines, n_dropped).

    Null text is one empty line and becomes empty text.  Rows that repeat an id
    are one document.  Rows with a null id are no documents: they do not count
    and lose nothing.  All other columns pass through unchanged.
    """
    found = materialize(_occurrences(docs.where(F.col(id_col).isNotNull()), id_col, text_col, min_chars))
    # Stored first, the shared lines have a known size: they are broadcast if few, and else the join splits the commonest.
    shared = materialize(found.groupBy("key").agg(F.count_distinct("id").alias("docs"), F.max("id").alias("keeper"))
                         .where(F.col("docs") >= min_docs).select("key", "keeper"))
    drops = (found.join(shared, "key").where("id != keeper")
             .groupBy("id", "text_hash").agg(F.collect_set("line").alias("lines")))
    # Positions are joined by id and text, so that rows repeating an id with another text keep their own lines.
    joined = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("doc"), docs[id_col].alias("id"),
                         F.xxhash64(docs[text_col]).alias("text_hash")).join(drops, ["id", "text_hash"], "left")
    lines = _lines(F.col("doc").getField(text_col))
    kept = F.when(F.col("lines").isNull(), F.coalesce(F.col("doc").getField(text_col), F.lit(""))).otherwise(
        F.array_join(F.transform(F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col("lines")),
                                 lambda at: F.get(F.col("split"), at)), "\n"))
    columns = [kept.alias(c) if c == text_col else F.col("doc").getField(c).alias(c) for c in docs.columns]
    if counts:
        columns.append(F.struct(F.size("split").cast("bigint").alias("n_lines"),
                                F.coalesce(F.size("lines"), F.lit(0)).cast("bigint").alias("n_dropped")).alias(counts))
    return joined.withColumn("split", lines).select(*columns)


def documents_without_shared_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line counts and a digest of the remaining text of every document."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return dedup_lines(docs, counts="counts").select(
        "doc_id", "counts.n_lines", "counts.n_dropped", F.sha2("text", 256).alias("kept_sha256"))
