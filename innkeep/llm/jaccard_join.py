"""Near-duplicate documents by the Jaccard similarity of their word shingles.

The join filters candidates under many different token orders.  An order is a
seeded hash of the shingles; the first shingle of a document under it is its
prefix.  Two sets of similarity ``s`` have the same prefix with probability
``s``.  A filter asks for equal prefixes under seven or eight orders at once, and
a pair is a candidate when it passes one of many such intersections.  Their
number follows from the threshold: a pair that just reaches it fails them all
with a probability of ``MISS``, while documents that share no more than a
passage pass almost never, however common the passage is.

Documents with equal shingle sets form a class and are compared once.
Candidates are gathered into clusters, and each cluster is verified exactly: a
product of document-by-shingle matrices gives all intersection sizes.  Clusters
above ``BLOCK`` classes are verified as pairs of blocks, so no task holds more
than two blocks.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from innkeep.llm.components import components, saved
from innkeep.llm.grouped import key_groups, local_roots
from innkeep.llm.repeats import row_key, with_row_key
from innkeep.llm.rolling import prefix_sums, scramble, span_hashes, text_bytes, word_hashes

MISS = 2e-8
MAX_ORDERS = 1024
BLOCK = 1024
COLUMNS_AT_ONCE = 8192

_SEEDS = np.random.default_rng(20240115)
_ORDERS = _SEEDS.integers(1, 2**63, MAX_ORDERS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingles(data: np.ndarray, width: int) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct ``width``-word shingles of a text.

    A-Z are lower-cased.  A text with fewer words is one shingle; a text
    without words has none.
    """
    words = word_hashes(data, lower=True)
    if not len(words):
        return words
    take = min(width, len(words))
    starts = np.arange(len(words) - take + 1)
    return np.unique(span_hashes(prefix_sums(words), starts, starts + take))


def filter_shape(percent: int) -> tuple[int, int]:
    """Number of filters and orders per filter for a threshold of 80 or more."""
    if not 80 <= percent <= 100:
        raise ValueError("the threshold must lie between 80 and 100 per cent")
    orders = 8 if percent >= 90 else 7
    pass_one = (percent / 100) ** orders
    return (1 if pass_one == 1 else math.ceil(math.log(MISS) / math.log(1 - pass_one))), orders


def filter_keys(found: np.ndarray, filters: int, orders: int) -> list[int]:
    """One key per filter: the prefixes under its orders, hashed together."""
    used = _ORDERS[:filters * orders]
    least = np.full(len(used), np.iinfo(np.uint64).max, dtype=np.uint64)
    for start in range(0, len(found), 256):
        part = found[start:start + 256, None] * used[None, :]
        np.minimum(least, part.min(axis=0), out=least)
    keys = np.arange(1, filters + 1, dtype=np.uint64)
    for i in range(orders):
        keys = scramble(keys + least[i::orders])
    return keys.view(np.int64).tolist()


def class_of(found: np.ndarray) -> int | None:
    """A 64-bit name of a shingle set; null for the empty set."""
    if not len(found):
        return None
    return int.from_bytes(hashlib.blake2b(found.tobytes(), digest_size=8).digest(), "little", signed=True)


def _describe(width: int, percent: int):
    shape = filter_shape(percent)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, classes, keys = [], [], []
            for text in batch.column("text"):
                found = shingles(text_bytes(text), width)
                sizes.append(len(found))
                classes.append(class_of(found))
                keys.append(filter_keys(found, *shape) if len(found) else None)
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(classes, pa.int64()),
                 pa.array(keys, pa.list_(pa.int64()))], ["row", "doc_id", "n_shingles", "class", "keys"])
    return run


def linked(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """Which of the sets have ``100 * intersection >= percent * union``."""
    sizes = np.array([len(s) for s in sets], dtype=np.int64)
    rows = np.repeat(np.arange(len(sets)), sizes)
    _, columns, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = counts[columns] > 1
    rows, columns = rows[shared], columns[shared]
    _, columns = np.unique(columns, return_inverse=True)
    order = np.argsort(columns, kind="stable")
    rows, columns = rows[order], columns[order]
    common = np.zeros((len(sets), len(sets)), dtype=np.int64)
    total = int(columns[-1]) + 1 if len(columns) else 0
    for start in range(0, total, COLUMNS_AT_ONCE):
        lo, hi = np.searchsorted(columns, [start, start + COLUMNS_AT_ONCE])
        part = np.zeros((len(sets), min(COLUMNS_AT_ONCE, total - start)), dtype=np.float32)
        part[rows[lo:hi], columns[lo:hi] - start] = 1
        common += (part @ part.T).astype(np.int64)
    links = 100 * common >= percent * (sizes[:, None] + sizes[None, :] - common)
    np.fill_diagonal(links, False)
    return links


def _verify(width: int, percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in key_groups(batches, "tile"):
            sets = {}
            for text, name in zip(group.column("text"), group.column("class").to_pylist()):
                if name not in sets:
                    found = shingles(text_bytes(text), width)
                    if class_of(found) == name:  # another text may have the same row key
                        sets[name] = found
            names = np.array(list(sets), dtype=np.int64)
            if len(names) < 2:
                continue
            roots = local_roots(linked(list(sets.values()), percent))
            moved = roots != np.arange(len(roots))
            yield pa.RecordBatch.from_arrays([pa.array(names[moved]), pa.array(names[roots[moved]])], ["a", "b"])
    return run


def _tiles(clusters: DataFrame) -> DataFrame:
    """Each class of a cluster with the tiles (pairs of blocks) that it takes part in."""
    sizes = clusters.groupBy("root").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    placed = clusters.join(saved(sizes), "root").withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")))
    other = F.explode(F.expr("sequence(0, blocks - 1)")).alias("other")
    return (placed.select("node", "root", "blocks", "block", other)
            .where("blocks = 1 or block != other")
            .select(F.col("node").alias("class"),
                    F.xxhash64("root", F.least("block", "other"), F.greatest("block", "other")).alias("tile")))


def _grouped(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """``row`` (see ``with_row_key``), ``doc_id``, ``n_shingles`` and ``group`` of each document.

    ``group`` names the near-duplicates of a document and is null without words.
    """
    spark = docs.sparkSession
    docs = with_row_key(docs)
    rows = saved(docs.mapInArrow(
        _describe(width, percent), "row bigint, doc_id bigint, n_shingles bigint, class bigint, keys array<bigint>"))
    classes = saved(rows.where("class is not null").groupBy("class")
                    .agg(F.min("row").alias("row"), F.first("keys").alias("keys")))
    keyed = classes.select("class", F.explode("keys").alias("key"))
    stars = saved(keyed.groupBy("key").agg(F.min("class").alias("hub"), F.count("*").alias("n"))
                  .where("n > 1").select("key", "hub"))
    candidates = keyed.join(stars, "key").select(F.col("class").alias("a"), F.col("hub").alias("b"))
    tiles = _tiles(components(candidates)).join(classes.select("class", "row"), "class")
    parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), spark.sparkContext.defaultParallelism)
    links = (docs.join(saved(tiles), "row").select("tile", "class", "text")
             .repartition(parts, "tile").sortWithinPartitions("tile")
             .mapInArrow(_verify(width, percent), "a bigint, b bigint"))
    roots = components(links)
    return saved(rows.join(roots, rows["class"] == roots["node"], "left")
                 .select("row", "doc_id", "n_shingles", F.coalesce("root", "class").alias("group")))


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Label each document with the smallest id of its group of near-duplicates.

    ``docs`` needs ``doc_id`` (bigint) and ``text``.  Documents link when their
    distinct ``width``-word shingles have a Jaccard similarity of at least
    ``percent`` per cent, which must be 80 or more.

    Returns one row per input row: ``doc_id``, ``n_shingles`` and
    ``component_id``.  Null and wordless texts have no shingles and stay alone.
    Repeated rows are kept and share a component.  Other columns are ignored.
    """
    labelled = _grouped(docs, width, percent)
    least = saved(labelled.where("group is not null").groupBy("group").agg(F.min("doc_id").alias("least")))
    return (labelled.join(least, "group", "left")
            .select("doc_id", "n_shingles", F.coalesce("least", "doc_id").alias("component_id")))


def without_near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """One row of ``docs`` for each group of near-duplicates, that with the smallest id.

    Groups are those of ``near_duplicates``.  They depend on the texts alone, so
    different texts stay even where they share an id or have none (a null id
    counts as the largest).  All null and wordless texts stay.
    """
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row"))
    kept = (_grouped(docs, width, percent).where("group is not null").groupBy("group").agg(first.alias("first"))
            .select(F.col("first.row").alias("row")))
    worded = F.coalesce(F.col("text").rlike(r"[^\x20\x09-\x0D]"), F.lit(False))
    whole = F.struct(*docs.columns).alias("whole")
    chosen = docs.where(worded).select(row_key().alias("row"), whole).join(kept, "row", "left_semi").dropDuplicates(["row"])
    return chosen.select("whole.*").union(docs.where(~worded))
