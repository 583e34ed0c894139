"""Quality rules from repetition: inside one text, and of lines across a host's texts.

A line that stands in very many different texts of one host is boilerplate
(menus, notices, footers).  Such lines are removed, and a text with too few
words left is rejected.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.common import WHITESPACE, WHITESPACE_CLASS, saved

SYMBOLS = "#*$%&|<>"
WINDOW_WORDS = 8
LEAST_WORDS = 20
MOST_REPEATED_PERCENT = 30
# A line is boilerplate in a host if over this many of its texts hold it.
LINE_TEXTS = 20
# Lines of at most so many words recur by chance in a large host, so they must also stand in over this share of its texts.
SHORT_WORDS = 2
LINE_SHARE = 0.02


def _bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value worked out once, however often ``use`` needs it."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _words(text: Column) -> Column:
    trimmed = F.btrim(text, F.lit(WHITESPACE))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, WHITESPACE_CLASS + "+"))


def repeated_window_words(words: Column, window: int = WINDOW_WORDS) -> Column:
    """Words inside runs of ``window`` words that occur twice or more in the text; ``window`` is a power of two.

    Runs are compared by 64-bit hashes.  Only texts that repeat a run are sorted.
    """

    def doubled(hashes: Column, reach: int) -> Column:
        if reach == window:
            return F.slice(hashes, 1, F.greatest(F.size(hashes) - (window - 1), F.lit(0)))
        shifted = F.slice(hashes, reach + 1, F.greatest(F.size(hashes), F.lit(1)))
        return _bound(F.zip_with(hashes, shifted, lambda a, b: F.xxhash64(a, b)), lambda h: doubled(h, 2 * reach))

    def covered(runs: Column) -> Column:
        marked = F.sort_array(F.transform(runs, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        again = _bound(marked, lambda s: F.filter(s, lambda x, k: _like(x, F.get(s, k - 1)) | _like(x, F.get(s, k + 1))))
        starts = F.sort_array(F.transform(again, lambda x: x["i"]))
        new = _bound(starts, lambda p: F.transform(p, lambda at, k: F.least(F.lit(window), F.coalesce(at - F.get(p, k - 1), F.lit(window)))))
        return F.aggregate(new, F.lit(0), lambda total, n: total + n)

    runs = _bound(F.transform(words, lambda w: F.xxhash64(w)), lambda h: doubled(h, 1))
    return _bound(runs, lambda r: F.when(F.size(F.array_distinct(r)) == F.size(r), F.lit(0)).otherwise(covered(r)))


def _like(run: Column, other: Column) -> Column:
    return run["h"].eqNullSafe(other["h"])


def line_key(line: Column) -> Column:
    """Hash of a line without case, digits' values and the width of its white space."""
    plain = F.regexp_replace(F.regexp_replace(F.lower(line), r"\d", "0"), WHITESPACE_CLASS + "+", " ")
    return F.xxhash64(F.btrim(plain))


def text_statistics(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", host_col: str = "source") -> DataFrame:
    """One row per document with its counts, its verdict by its own text, and its lines as ``(key, words)``."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    lines = F.filter(F.split("_text", "\n"), lambda line: F.btrim(line, F.lit(WHITESPACE)) != "")
    counted = (
        docs.select(F.col(id_col), F.coalesce(F.col(host_col), F.lit("")).alias("_host"), text.alias("_text"))
        .withColumn("_measures", _bound(_words(F.col("_text")), lambda w: F.struct(
            F.size(w).cast("long").alias("n_words"), repeated_window_words(w).cast("long").alias("n_repeat_words"))))
        .withColumn("_lines", _bound(lines, lambda own: F.struct(
            (F.size(own) - F.size(F.array_distinct(own))).cast("long").alias("n_dup_lines"),
            F.transform(own, lambda line: F.struct(line_key(line).alias("key"), F.size(_words(line)).alias("words"))).alias("lines"))))
    )
    own = counted.select(
        id_col,
        "_host",
        F.monotonically_increasing_id().alias("_row"),
        F.xxhash64("_text").alias("_content"),
        "_measures.n_words",
        F.length(F.translate("_text", WHITESPACE, "")).cast("long").alias("word_chars"),
        (F.length("_text") - F.length(F.translate("_text", SYMBOLS, ""))).cast("long").alias("n_symbols"),
        "_lines.n_dup_lines",
        "_measures.n_repeat_words",
        F.col("_lines.lines").alias("_lines"),
    )
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words"))
    return own.withColumn("base_failed", failed)


def frequent_lines(statistics: DataFrame, texts: int = LINE_TEXTS, share: float = LINE_SHARE) -> DataFrame:
    """``(_host, key)`` of lines in more than ``texts`` different texts of a host, whatever its size.

    Lines of one or two words must also stand in more than ``share`` of its different texts.
    Copies of one text count once, so duplication alone makes no line boilerplate.
    """
    lines = (
        statistics.select("_host", "_content", F.explode("_lines").alias("_line"))
        .select("_host", "_content", "_line.key", "_line.words")
        .distinct()
        .groupBy("_host", "key")
        .agg(F.count("*").alias("count"), F.max("words").alias("words"))
    )
    hosts = statistics.select("_host", "_content").distinct().groupBy("_host").agg(F.count("*").alias("_texts"))
    common = lines.where(F.col("count") > texts).join(hosts, "_host").where((F.col("words") > SHORT_WORDS) | (F.col("count") > share * F.col("_texts")))
    return common.select("_host", "key")


def judge_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", host_col: str = "source") -> DataFrame:
    """Counts and verdict of every document.

    Returns ``id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    base_failed, kept, boilerplate_words, boilerplate`` (the keys of the lines to
    remove).  A text fails by itself if it has under 20 words or over 30 % of
    them in repeated runs of eight.  It is also rejected if under 20 words are
    left once its host's boilerplate lines are gone.  A null text has no words,
    and a null host is the host named ''.
    """
    statistics = saved(text_statistics(docs, id_col, text_col, host_col), "text_statistics")
    lines = statistics.select("_row", "_host", F.explode("_lines").alias("_line")).select("_row", "_host", "_line.*")
    removed = (
        lines.join(frequent_lines(statistics), ["_host", "key"], "left_semi")
        .groupBy("_row")
        .agg(F.sum("words").alias("boilerplate_words"), F.collect_set("key").alias("boilerplate"))
    )
    judged = statistics.join(removed, "_row", "left").withColumn("boilerplate_words", F.coalesce("boilerplate_words", F.lit(0)))
    left = F.col("n_words") - F.col("boilerplate_words")
    return judged.withColumn("kept", ~F.col("base_failed") & (left >= LEAST_WORDS)).select(
        id_col, "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "boilerplate_words", "boilerplate"
    )


def without_lines(text: Column, keys: Column) -> Column:
    """``text`` without the lines whose keys are listed; unchanged for a null list."""
    kept = F.filter(F.split(text, "\n"), lambda line: ~F.array_contains(keys, line_key(line)))
    return F.when(keys.isNull(), text).otherwise(F.array_join(kept, "\n"))


def clean_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", host_col: str = "source") -> DataFrame:
    """The documents that pass, with boilerplate lines taken out of their texts.  Ids must be unique."""
    verdicts = judge_documents(docs, id_col, text_col, host_col).where("kept").select(id_col, F.col("boilerplate").alias("_boilerplate"))
    joined = docs.join(verdicts, id_col)
    return joined.withColumn(text_col, without_lines(F.col(text_col), F.col("_boilerplate"))).select(*docs.columns)
