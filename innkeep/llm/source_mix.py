"""Mix sources to target weights by weighted sampling without replacement.

Every source gets a word budget.  Whole epochs of a source come first; the
rest of its budget is filled with documents in the order of exponential keys
(Efraimidis and Spirakis): a document of weight ``w`` draws ``-ln(u) / w`` and
small keys go first, so better documents are taken more often.  ``u`` comes
from a hash of the document, so reruns agree.

No source is sorted in one task.  Keys are split into ``BINS`` ranges, the
sizes of the ranges are summed, and only the range in which a budget ends is
sorted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from innkeep.llm.components import saved
from innkeep.llm.line_rules import words

BINS = 65536
MAX_EPOCHS = 3


def word_count(text: str) -> Column:
    return F.size(words(F.coalesce(text, F.lit("")))).cast("bigint")


def quality_weight(text: str) -> Column:
    """Weight from 0.1 to 1: one less the share of ``#*$%&|<>`` characters, tenfold."""
    marks = F.length(text) - F.length(F.regexp_replace(text, r"[#*$%&|<>]+", ""))
    share = marks / F.greatest(F.length(text), F.lit(1))
    return F.coalesce(F.greatest(F.lit(0.1), 1 - 10 * share), F.lit(0.1))


def source_targets(sizes: DataFrame, max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """Word budget of each source; ``sizes`` has ``source`` and ``source_size``.

    Sources by code point, null last, weigh 1, 2, 3, 1, 2, 3 and so on and
    share all words by weight.  A target stops at ``max_epochs`` times its
    source; the excess is shared among the others by weight until none is
    above.  A source hits its limit in the order of ``source_size / weight``,
    so running sums in that order give the final shares at once.
    """
    rank = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weighed = sizes.withColumn("weight", (rank % 3 + 1).cast("double")).withColumn("ratio", F.col("source_size") / F.col("weight"))
    upto = Window.orderBy("ratio", F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    shared = (weighed
              .withColumn("total", F.sum("source_size").over(everything))
              .withColumn("used", max_epochs * F.coalesce(F.sum("source_size").over(upto), F.lit(0)))
              .withColumn("open", F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(upto), F.lit(0.0)))
              .withColumn("level", (F.col("total") - F.col("used")) / F.col("open")))
    # The first source whose limit lies above the level ends the limited ones.
    level = F.min(F.when(F.col("level") <= max_epochs * F.col("ratio"), F.struct("ratio", "level"))).over(everything)
    return (shared.withColumn("final", level["level"])
            .select("source", "source_size",
                    F.least(F.col("weight") * F.col("final"), F.col("source_size") * F.lit(float(max_epochs))).alias("target")))


def mix_sources(docs: DataFrame, max_epochs: int = MAX_EPOCHS, seed: int = 7) -> DataFrame:
    """How many words of each document the mix takes.

    ``docs`` needs ``doc_id``, ``text`` and ``source``.  Returns one row per
    input row: ``doc_id``, ``source``, ``size`` (words), ``source_size``,
    ``target`` (words wanted of the source), ``taken`` (words taken, repeats
    counted) and ``copies`` (times the document is taken).  A source ends within
    half a document of its target.  Null and
    wordless texts have size 0; null sources form one source.  Documents are told
    apart by id and text, so ids may be null or shared; repeated rows share their
    key and are taken one after the other.  Other columns are ignored.
    """
    measured = (docs.select("doc_id", "source", "text", word_count("text").alias("size"), quality_weight("text").alias("weight"))
                .withColumn("u", (F.xxhash64(F.lit(seed), "doc_id", "text").bitwiseAND(F.lit(2**52 - 1)) + 0.5) / float(2**52))
                .withColumn("key", -F.ln("u") / F.col("weight"))
                .withColumn("bin", F.floor((1 - F.exp(-F.col("key"))) * BINS).cast("int")))
    # ``row`` only parts rows that are equal in everything else, so reruns agree.
    measured = saved(measured.select("doc_id", "source", "size", "key", "bin", F.monotonically_increasing_id().alias("row")))
    bins = saved(measured.groupBy("source", "bin").agg(F.sum("size").alias("bin_size")))
    targets = source_targets(bins.groupBy("source").agg(F.sum("bin_size").alias("source_size")), max_epochs)
    before = Window.partitionBy("source").orderBy("bin").rowsBetween(Window.unboundedPreceding, -1)
    plan = (bins.withColumn("start", F.coalesce(F.sum("bin_size").over(before), F.lit(0)))
            .withColumnRenamed("source", "of").join(targets, F.col("of").eqNullSafe(F.col("source"))).drop("of")
            .withColumn("epochs", F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0))
            .withColumn("rest", F.col("target") - F.col("epochs") * F.col("source_size")))
    plan = saved(plan.select(F.col("source").alias("of"), F.col("bin").alias("part"), "bin_size", "start", "source_size", "target", "epochs", "rest"))
    placed = measured.join(plan, F.col("source").eqNullSafe(F.col("of")) & (F.col("bin") == F.col("part")))
    cut = (F.col("start") < F.col("rest")) & (F.col("start") + F.col("bin_size") > F.col("rest"))
    whole = placed.where(~cut).withColumn("chosen", F.col("start") < F.col("rest"))
    along = (Window.partitionBy("source", "bin").orderBy("key", "row")
             .rowsBetween(Window.unboundedPreceding, -1))
    edge = placed.where(cut).withColumn(
        "chosen", F.col("start") + F.coalesce(F.sum("size").over(along), F.lit(0)) + F.col("size") / 2 <= F.col("rest"))
    picked = saved(whole.unionByName(edge).select(
        "doc_id", "source", "size", "key", "row", "source_size", "target", "epochs", "rest", "chosen"))
    # Long documents leave gaps; the document left over that fits a gap best goes in as well.
    gaps = picked.groupBy(F.col("source").alias("of")).agg(
        (F.max("rest") - F.sum(F.when(F.col("chosen"), F.col("size")).otherwise(0))).alias("gap"))
    miss = F.abs(F.col("size") - F.col("gap"))
    fill = (picked.where(~F.col("chosen")).join(saved(gaps), F.col("source").eqNullSafe(F.col("of")))
            .where(miss < F.col("gap")).groupBy("of")
            .agg(F.min(F.struct(miss, "key", "row")).alias("fill")))
    filled = F.coalesce(F.col("row") == F.col("fill.row"), F.lit(False))
    times = F.col("epochs") + (F.col("chosen") | filled).cast("int")
    return (picked.join(saved(fill), F.col("source").eqNullSafe(F.col("of")), "left")
            .select("doc_id", "source", "size", "source_size", "target", (F.col("size") * times).cast("bigint").alias("taken"),
                    times.cast("int").alias("copies")))
