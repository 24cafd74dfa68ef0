"""Quality rules: drop documents made of noise or of lines that a host repeats.

Lines are normalised and hashed, and the distinct documents of a host that
hold a line are counted; exact copies count as one document.  Lines above a limit,
the same for hosts of any size, are boilerplate: they are cut out of the text, and
a document left with too few words is rejected.  Everything is a DataFrame expression, so no row leaves
the JVM.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from innkeep.llm.components import saved

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
MIN_LINE_DOCS = 10

SPACE_CHARS = " \t\n\x0b\f\r"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, which is computed once however often it is used."""
    return F.transform(F.array(value), body)[0]


def words(text: Column) -> Column:
    """Runs of characters other than space and \\t to \\r."""
    return F.array_remove(F.split(F.regexp_replace(text, r"[\x09-\x0D]", " "), " "), "")


def repeated_words(tokens: Column) -> Column:
    """Words in three-word windows that a text holds twice or more."""
    windows = F.when(F.size(tokens) < 3, F.array().cast("array<bigint>")).otherwise(F.transform(
        F.slice(tokens, 3, F.size(tokens)), lambda w, i: F.xxhash64(F.get(tokens, i), F.get(tokens, i + 1), w)))

    def positions(pairs: Column) -> Column:
        twice = F.transform(pairs, lambda p, k: F.when(
            F.coalesce(p["h"] == F.get(pairs, k - 1)["h"], F.lit(False))
            | F.coalesce(p["h"] == F.get(pairs, k + 1)["h"], F.lit(False)), p["i"]))
        return F.sort_array(F.filter(twice, lambda p: p.isNotNull()))

    def covered(starts: Column) -> Column:
        steps = F.transform(starts, lambda p, k: F.least(F.lit(3), F.coalesce(F.get(starts, k + 1) - p, F.lit(3))))
        return F.aggregate(steps, F.lit(0), lambda a, b: a + b)

    def count(found: Column) -> Column:
        pairs = F.sort_array(F.transform(found, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        return F.when(F.size(F.array_distinct(found)) == F.size(found), 0).otherwise(
            let(let(pairs, positions), covered))

    return let(windows, count).cast("bigint")


def _lines(text: Column) -> Column:
    return F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(SPACE_CHARS)) != "")


def _line_hashes(text: Column, host: Column) -> Column:
    """Hash of each line of a host, without case and outer spaces; null for blank lines."""
    def named(line: Column) -> Column:
        bare = F.btrim(line, F.lit(SPACE_CHARS))
        return F.when(bare != "", F.xxhash64(host, F.lower(bare)))
    return F.transform(F.split(text, "\n"), named)


def _without(text: Column, places: Column) -> Column:
    """``text`` without the lines at ``places``."""
    def rest(lines: Column) -> Column:
        left = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), places)
        return F.array_join(F.transform(left, lambda i: F.get(lines, i)), "\n")
    return let(F.split(text, "\n"), rest)


def quality_rules(docs: DataFrame, host: str = "source") -> DataFrame:
    """Measure every document and decide whether it is kept.

    ``docs`` needs ``doc_id``, ``text`` and the column named by ``host``.
    Returns one row per input row: ``doc_id``, ``n_words``, ``word_chars``,
    ``n_symbols``, ``n_dup_lines``, ``n_repeat_words``, ``base_failed`` (under
    50 words, or over half of them in repeated three-word windows), ``kept`` (not
    failed, and 50 words are left), ``boilerplate`` (share of the text in
    boilerplate lines) and ``text`` without those lines.  A line is boilerplate
    when over 10 distinct texts of its host hold it.
    A null text has no words and fails; null hosts form one host.
    """
    text = F.coalesce("text", F.lit(""))
    # A second scan finds the key again; rows that share it are equal.
    keyed = docs.select("doc_id", "text", F.coalesce(host, F.lit("")).alias("host")).withColumn("row", F.xxhash64("doc_id", "text", "host"))
    listed = saved(keyed.select("row", F.xxhash64("text").alias("content"), _line_hashes(text, F.col("host")).alias("lines")))
    lines = listed.select("row", "content", F.posexplode("lines").alias("place", "line")).where("line is not null")
    common = (lines.select("line", "content").distinct().groupBy("line").count()
              .where(F.col("count") > MIN_LINE_DOCS).select("line"))
    gone = lines.join(saved(common), "line").groupBy("row").agg(F.collect_set("place").alias("gone"))
    left = F.when(F.col("gone").isNull(), F.col("text")).otherwise(_without(F.col("text"), F.col("gone")))
    measured = keyed.join(saved(gone), "row", "left").select(
        "doc_id", "text", "gone", left.alias("left"),
        let(words(text), lambda w: F.struct(
            F.size(w).cast("bigint").alias("n_words"),
            F.length(F.array_join(w, "")).cast("bigint").alias("word_chars"),
            repeated_words(w).alias("n_repeat_words"))).alias("m"),
        F.length(F.regexp_replace(text, r"[^#*$%&|<>]+", "")).cast("bigint").alias("n_symbols"),
        let(_lines(text), lambda found: (F.size(found) - F.size(F.array_distinct(found))).cast("bigint")).alias("n_dup_lines"))
    measured = measured.select("doc_id", "text", "gone", "left", "m.*", "n_symbols", "n_dup_lines")
    failed = ((F.col("n_words") < MIN_WORDS)
              | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")))
    n_left = F.when(F.col("gone").isNull(), F.col("n_words")).otherwise(F.size(words(F.col("left"))))
    chars = lambda name: F.length(F.replace(F.col(name), F.lit("\n"), F.lit("")))
    share = F.when(F.col("gone").isNull(), 0.0).otherwise((chars("text") - chars("left")) / F.length("text"))
    return measured.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", failed.alias("base_failed"),
        (~failed & (n_left >= MIN_WORDS)).alias("kept"), share.alias("boilerplate"), F.col("left").alias("text"))
