"""Documents that contain benchmark questions, also in other letter case or with other numbers, names and units.

Texts become templates: numbers, capitalised words and units turn into typed
placeholders.  In a second form, capitalised words stay words in any letter
case.  Windows of both forms are hash-joined with those of the benchmark, and
the text around each hit is then aligned with the question.  A hit counts if
the aligned run is long enough and its placeholders are filled consistently:
equal values of the question stand for equal values in the text.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from costlens.llm.columns import once
from costlens.runtime import materialize

WINDOW = 8
#: Tokens that must agree in a row; a shorter question must agree as a whole.
MIN_RUN = 12
#: Runs with changed values need so many words outside placeholders.  Questions with fewer words besides numbers and
#: units are searched word for word, if they have so many tokens at all; shorter ones are too common to tell apart.
MIN_WORDS = 4
#: The benchmark's windows are sent to all workers up to so many rows, about 40 MB; beyond that, both sides are shuffled.
BROADCAST_WINDOWS = 1_000_000
#: Words for units of measure, time and money.
UNITS = [
    "mm", "cm", "km", "mg", "kg", "ml", "millimeters", "centimeters", "meters", "metres", "kilometers", "kilometres",
    "inches", "feet", "yards", "miles", "grams", "kilograms", "pounds", "ounces", "tons", "liters", "litres", "gallons",
    "seconds", "minutes", "hours", "days", "weeks", "months", "years", "dollars", "cents", "euros", "percent", "degrees",
]
_NUMBER, _NAME, _UNIT = 1, 2, 3


def _tokens(text: Column) -> Column:
    """Words and numbers; a point or comma between digits belongs to the number."""
    split = F.split(F.coalesce(text, F.lit("")), r"(?:[^\p{L}\p{N}.,]|(?<![0-9])[.,]|[.,](?![0-9]))+")
    return F.filter(split, lambda t: t != "")


def _folded(token: Column) -> Column:
    """The same for all letter cases, also where a capital has more than one small form."""
    return F.lower(F.upper(token))


def _codes(tokens: Column) -> Column:
    """A hash per token in any letter case, or the small number of a number's or unit's placeholder."""

    def code(token: Column) -> Column:
        return (F.when(F.substr(token, F.lit(1), F.lit(1)).between("0", "9"), F.lit(_NUMBER).cast("bigint"))
                .otherwise(once(_folded(token), lambda small: F.when(small.isin(UNITS), F.lit(_UNIT).cast("bigint"))
                                .otherwise(F.xxhash64(small)))))

    return F.transform(tokens, code)


def _named(tokens: Column, codes: Column) -> Column:
    """The codes with placeholders for capitalised words."""

    def code(token: Column, plain: Column) -> Column:
        first = F.substr(token, F.lit(1), F.lit(1))
        return F.when(first != F.lower(first), F.lit(_NAME).cast("bigint")).otherwise(plain)

    return F.zip_with(tokens, codes, code)


def _verbatim(tokens: Column) -> Column:
    """A hash per token in any letter case, without placeholders."""
    return F.transform(tokens, lambda t: F.xxhash64(_folded(t)))


def _is_word(code: Column) -> Column:
    return ~code.between(_NUMBER, _UNIT)


def _words(codes: Column) -> Column:
    return F.size(F.filter(codes, _is_word))


def _no_windows() -> Column:
    return F.array().cast("array<struct<at:int,hash:bigint>>")


def _windows(codes: Column, width: int, step: int, also: Column | None = None) -> Column:
    """(at, hash) of the windows that begin at every step-th token, and at the places in `also`."""
    last = F.size(codes) - width
    starts = F.sequence(F.lit(0), F.greatest(last, F.lit(0)), F.lit(step))
    starts = F.when(last >= 0, starts if also is None else F.concat(starts, also))
    return F.coalesce(F.transform(starts, lambda i: F.struct(
        i.alias("at"), F.xxhash64(F.lit(width), *[F.get(codes, i + k) for k in range(width)]).alias("hash"))), _no_windows())


def _beside_gaps(codes: Column) -> Column:
    """Starts of the windows that hold a single word, at their edge, beside a window of placeholders alone.

    Windows of placeholders alone fit too many texts and are never looked up.
    A run that has a word, but only such windows at every step-th token, holds one of these.
    """
    places = F.array_compact(F.transform(codes, lambda c, i: F.when(_is_word(c), i)))
    return once(places, lambda p: F.array_compact(F.flatten(F.transform(p, lambda at, j: F.array(
        F.when(F.coalesce(F.get(p, j + 1), F.size(codes)) - at > WINDOW, at),
        F.when(at - F.coalesce(F.when(j > 0, F.get(p, j - 1)), F.lit(-1)) > WINDOW, at - (WINDOW - 1)))))))


def _longest_run(faced: Column, question: Column) -> Column:
    """(run, same) of the longest run that counts, where token i of `faced` faces question token i.

    `same` says whether all its values are the question's.  The run is 0 if none counts.
    """

    def cells(faced: Column) -> Column:
        def coded(tokens: Column) -> Column:
            return once(_codes(tokens), lambda codes: F.zip_with(
                codes, _named(tokens, codes), lambda c, n: F.struct(c.alias("plain"), n.alias("named"))))

        codes = F.zip_with(coded(question), coded(faced), lambda a, b: F.struct(
            ((a["plain"] == b["plain"]) | (a["named"] == b["named"])).alias("agrees"),
            a["named"].between(_NUMBER, _UNIT).alias("slot")))
        values = F.zip_with(question, faced, lambda q, t: F.struct(_folded(q).alias("question"), _folded(t).alias("text")))
        return F.transform(F.zip_with(values, codes, lambda v, c: F.struct(v["question"], v["text"], c["agrees"], c["slot"])),
                           lambda c, i: F.struct(i.alias("at"), c["question"], c["text"], c["agrees"], c["slot"]))

    def bar(first: Column, last: Column) -> Column:
        return F.struct(last.alias("last"), first.alias("first"))

    def conflicts(all_cells: Column) -> Column:
        """Neighbouring places of one value of the question that face different values."""
        slots = F.array_sort(F.transform(F.filter(all_cells, lambda c: c["slot"] & c["agrees"]),
                                         lambda c: F.struct(c["question"], c["at"], c["text"])))
        return once(slots, lambda s: F.array_compact(F.transform(s, lambda b, i: once(
            F.when(i > 0, F.get(s, i - 1)),
            lambda a: F.when((a["question"] == b["question"]) & (a["text"] != b["text"]), bar(a["at"], b["at"]))))))

    def longest(all_cells: Column, bars: Column, counts: Callable[[Column], Column]) -> Column:
        """The longest part that counts, of those that end before a bar's last cell if they hold its first.

        The next part begins at a conflicting cell, or after a cell that does not agree (first and last are the same).
        """
        size = F.size(all_cells)

        def step(best: Column, b: Column) -> Column:
            length = b["last"] - best["start"]
            part = F.slice(all_cells, best["start"] + 1, F.greatest(length, F.lit(0)))
            ends = b["first"] >= best["start"]
            better = ends & (length >= F.least(F.lit(MIN_RUN), size)) & (length > best["run"]) & counts(part)
            return once(better, lambda yes: F.struct(
                F.when(ends, b["last"] + (b["first"] == b["last"]).cast("int")).otherwise(best["start"]).alias("start"),
                F.when(yes, length).otherwise(best["run"]).alias("run"),
                F.when(yes, ~F.exists(part, lambda c: c["question"] != c["text"])).otherwise(best["same"]).alias("same")))

        none = F.struct(F.lit(0).alias("start"), F.lit(0).alias("run"), F.lit(False).alias("same"))
        return F.aggregate(F.array_sort(F.concat(bars, F.array(bar(size, size)))), none, step,
                           lambda best: F.struct(best["run"].alias("run"), best["same"].alias("same")))

    def best(all_cells: Column) -> Column:
        other = F.transform(F.filter(all_cells, lambda c: ~c["agrees"]), lambda c: bar(c["at"], c["at"]))
        changed = F.transform(F.filter(all_cells, lambda c: c["question"] != c["text"]), lambda c: bar(c["at"], c["at"]))
        return F.array_max(F.array(
            longest(all_cells, F.concat(other, conflicts(all_cells)),
                    lambda part: F.size(F.filter(part, lambda c: ~c["slot"])) >= MIN_WORDS),
            longest(all_cells, changed, lambda part: F.lit(True))))

    return once(cells(faced), best)


def find_benchmark_text(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                        item_col: str = "item_id", question_col: str = "text") -> DataFrame:
    """(doc_id, item_id, run, question_tokens, changed) of every document that contains text of a benchmark item.

    `run` is the number of tokens in a row that agree, at least MIN_RUN or the
    whole question.  Every such run is found if it has the question's words in
    any letter case, with the same or other numbers and units, or if it has
    other names too and capitals where the question has them.  A run ends where
    a value conflicts with an earlier one, and the next begins there; runs that
    are the question's word for word need no such test.  Questions with fewer than MIN_WORDS
    words besides numbers and units are found word for word only, and those with fewer
    than MIN_WORDS tokens not at all.  `changed` says whether values in
    placeholders differ from the question's.  Null and empty texts match
    nothing, and rows without an id are not reported.  Rows that repeat an id
    are searched together; equal items are all reported.
    """
    size, step = F.size("question"), MIN_RUN - WINDOW + 1
    questions = materialize(
        benchmark.select(F.col(item_col).alias("item_id"), _tokens(F.col(question_col)).alias("question"))
        .where(size >= MIN_WORDS)
        .withColumns({"codes": _codes(F.col("question")), "wording": F.xxhash64("question")})
        .withColumns({"named": _named(F.col("question"), F.col("codes")), "few_words": _words(F.col("codes")) < MIN_WORDS}))
    own_width = F.when(size < MIN_RUN, size).otherwise(WINDOW)
    # A run of MIN_RUN tokens holds a whole window that begins at a multiple of the step; there are at most MIN_RUN widths.
    used = [(r[0], r[1], r[2]) for r in questions.select("few_words", own_width, size < MIN_RUN).distinct().collect()]
    widths, verbatim = ([(n, 1 if whole else step) for few, n, whole in sorted(used) if few == kind] for kind in (False, True))

    def wanted_windows(form: Column, kind: Column, own: list[tuple[int, int]], least: int) -> list[Column]:
        """The windows of every width in use that hold at least so many words."""
        return [F.when((own_width == n) & ((size < MIN_RUN) == (by == 1)) & kind, F.filter(
            _windows(form, n, 1), lambda w: _words(F.slice(form, w["at"] + 1, F.lit(n))) >= least)).otherwise(_no_windows())
            for n, by in own]

    few, named = F.col("few_words"), F.col("named")
    wanted = questions.select("item_id", "wording", size.alias("question_tokens"), F.explode(F.concat(
        _no_windows(), *wanted_windows(F.col("codes"), ~few, widths, 1),
        *wanted_windows(named, ~few & (_words(named) >= MIN_WORDS), widths, 1),
        *wanted_windows(_verbatim(F.col("question")), few, verbatim, 0))).alias("w"))
    wanted = materialize(wanted.select("item_id", "wording", "question_tokens", F.col("w.at").alias("question_at"),
                                       F.col("w.hash").alias("hash")).distinct())
    if wanted.count() <= BROADCAST_WINDOWS:
        wanted = F.broadcast(wanted)
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))

    def template_windows(codes: Column) -> Column:
        return F.concat(_no_windows(), *[_windows(codes, n, by, _beside_gaps(codes) if by > 1 else None) for n, by in widths])

    def text_windows(tokens: Column) -> Column:
        templates = once(_codes(tokens), lambda codes: F.concat(
            template_windows(codes), once(_named(tokens, codes), template_windows)))
        if not verbatim:
            return templates
        return F.concat(templates, once(_verbatim(tokens), lambda codes: F.concat(*[_windows(codes, n, by) for n, by in verbatim])))

    windows = texts.select("doc_id", F.explode(once(_tokens(F.col("text")), text_windows)).alias("w"))
    hit = F.struct("item_id", "wording", "question_tokens", (F.col("at") - F.col("question_at")).alias("shift"))
    hits = materialize(
        windows.select("doc_id", F.col("w.at").alias("at"), F.col("w.hash").alias("hash")).join(wanted, "hash")
        .groupBy("doc_id").agg(F.collect_set(hit).alias("hits")))

    def faced(tokens: Column, h: Column) -> Column:
        """The tokens that face the question's, empty where the text has none."""
        places = F.sequence(h["shift"], h["shift"] + h["question_tokens"] - 1)
        return F.transform(places, lambda i: F.coalesce(F.when(i >= 0, F.get(tokens, i)), F.lit("")))

    # A text is cut into tokens once, for all its hits.
    around = texts.join(hits, "doc_id").select("doc_id", F.explode(once(_tokens(F.col("text")), lambda tokens: F.transform(
        "hits", lambda h: F.struct(h["item_id"], h["wording"], faced(tokens, h).alias("faced"))))).alias("h"))
    aligned = (around.select("doc_id", "h.*").join(questions.select("item_id", "wording", "question"), ["item_id", "wording"])
               .select("doc_id", "item_id", size.alias("question_tokens"),
                       _longest_run(F.col("faced"), F.col("question")).alias("found")))
    best = F.max(F.struct("found.run", "question_tokens", "found.same"))
    return aligned.where("found.run > 0").groupBy("doc_id", "item_id").agg(best.alias("b")).select(
        "doc_id", "item_id", "b.run", "b.question_tokens", (~F.col("b.same")).alias("changed"))


def drop_benchmark_text(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of `docs` that contain no benchmark text; rows without a doc_id stay."""
    found = find_benchmark_text(docs, benchmark).select("doc_id").distinct()
    return docs.join(found, "doc_id", "left_anti").select(*docs.columns)


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents that contain text of a benchmark item."""
    return find_benchmark_text(spark.read.parquet(f"{data_dir}/documents.parquet"),
                               spark.read.parquet(f"{data_dir}/benchmark.parquet"))
