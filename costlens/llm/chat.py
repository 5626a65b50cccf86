r"""Chat conversations as training text with a loss mask.

A conversation becomes blocks, one per run of turns with the same role:

    <|start|>role<|text|>first text<|next|>second text<|end|>

followed by a line break.  Inside roles and texts, `<|` is written `<\|`, and
one backslash is added wherever backslashes already stand between the two
characters, so a text can hold any control string and reads back unchanged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

START, TEXT, NEXT, END = "<|start|>", "<|text|>", "<|next|>", "<|end|>\n"
LOSS_ROLE = "assistant"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def _starts(lengths: Column) -> Column:
    """Running sums of the lengths before each element."""
    state = F.struct(F.lit(0).cast("bigint").alias("at"), F.array().cast("array<bigint>").alias("starts"))
    return F.aggregate(
        lengths, state,
        lambda a, n: F.struct((a["at"] + n).alias("at"), F.array_append(a["starts"], a["at"]).alias("starts")),
        lambda a: a["starts"])


def format_conversations(turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                         text_col: str = "text", loss_role: str = LOSS_ROLE) -> DataFrame:
    """(conv_id, formatted, loss_spans) of every conversation.

    Every row is a turn; rows are ordered by turn, ties by role and text.
    loss_spans lists (start, length) in characters of the texts of `loss_role`,
    without markers.  Null roles and texts count as empty, and a null
    conversation id is a conversation of its own.  No rows give no result.
    """
    rows = turns.select(
        F.col(conv_col).alias("conv_id"),
        F.struct(F.col(turn_col).alias("turn"), F.coalesce(F.col(role_col), F.lit("")).alias("role"),
                 F.coalesce(F.col(text_col), F.lit("")).alias("text")).alias("t"))
    chats = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("turns"))

    def piece(t: Column, at: Column) -> Column:
        """What stands before a turn's text, and the text: a turn that repeats the role joins the open block."""
        before = F.get(F.col("turns"), at - 1)["role"]
        fresh = F.concat(F.lit(START), escape(t["role"]), F.lit(TEXT))
        lead = F.when(at == 0, fresh).when(before == t["role"], F.lit(NEXT)).otherwise(F.concat(F.lit(END), fresh))
        return F.struct(lead.alias("lead"), escape(t["text"]).alias("text"), (t["role"] == loss_role).alias("loss"))

    pieces = chats.select("conv_id", F.transform("turns", piece).alias("pieces"))
    placed = pieces.select(
        "conv_id",
        F.concat(F.array_join(F.transform("pieces", lambda p: F.concat(p["lead"], p["text"])), ""),
                 F.lit(END)).alias("formatted"),
        F.transform("pieces", lambda p: F.struct(
            F.char_length(p["lead"]).alias("lead"), F.char_length(p["text"]).alias("text"), p["loss"].alias("loss"))
        ).alias("sizes"),
    ).withColumn("starts", _starts(F.transform("sizes", lambda s: s["lead"] + s["text"])))
    spans = F.filter(
        F.zip_with("starts", "sizes", lambda at, s: F.struct(
            (at + s["lead"]).alias("start"), s["text"].cast("bigint").alias("length"), s["loss"].alias("loss"))),
        lambda s: s["loss"])
    return placed.select("conv_id", "formatted", F.transform(
        spans, lambda s: F.struct(s["start"].alias("start"), s["length"].alias("length"))).alias("loss_spans"))


def read_conversations(chats: DataFrame) -> DataFrame:
    """The formatted conversations with `turns` (role, text) and `loss_texts` read back from text and mask."""
    blocks = F.filter(F.split("formatted", r"<\|end\|>\n", -1), lambda b: b != "")

    def turns_of(block: Column) -> Column:
        parts = F.split(block, r"<\|text\|>", 2)
        role = unescape(F.substr(F.get(parts, F.lit(0)), F.lit(len(START) + 1)))
        return F.transform(F.split(F.get(parts, F.lit(1)), r"<\|next\|>", -1),
                           lambda t: F.struct(role.alias("role"), unescape(t).alias("text")))

    return chats.select(
        "*", F.flatten(F.transform(blocks, turns_of)).alias("turns"),
        F.transform("loss_spans", lambda s: unescape(F.substr(
            F.col("formatted"), (s["start"] + 1).cast("int"), s["length"].cast("int")))).alias("loss_texts"))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations, read them back and digest what was read."""
    back = read_conversations(format_conversations(turns))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    loss = F.array_join("loss_texts", "")
    return back.select(
        "conv_id", F.size("turns").cast("bigint").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
        F.char_length(loss).cast("bigint").alias("loss_chars"), F.sha2(loss, 256).alias("loss_sha256"),
        F.char_length("formatted").cast("bigint").alias("formatted_chars"))


def formatted_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Formatted text and loss spans of the conversations table."""
    return format_conversations(spark.read.parquet(f"{data_dir}/conversations.parquet"))
