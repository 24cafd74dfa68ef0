"""Near-duplicate embeddings by cosine, found with int8 tile products.

Each distinct vector is scaled to length one and quantised to int8 with a
scale of its own.  The length of its quantisation error is kept, which bounds
how far the cosine of two quantised vectors can lie from the true one.  Blocks
of vectors are multiplied as tiles; only pairs whose bound leaves the answer
open are computed again in double precision, so the result is exact.

Equal vectors are compared once and counted by their number.  A tile returns a
link count per vector and one edge per vector to its local group, never its
pairs.  Comparing all rows takes work that grows with the square of the number
of distinct vectors; memory per task stays at two blocks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from innkeep.llm.components import components, saved
from innkeep.llm.grouped import key_groups

BLOCK = 2048
STRIP = 256
ROUNDING = 1e-12  # above the rounding error of sums in double precision


def _classes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        names, vectors = [], []
        for value in batch.column("embedding"):
            inner = value.values
            usable = inner is not None and len(inner) and not inner.null_count
            vector = inner.to_numpy().astype(np.float64) + 0.0 if usable else None  # + 0.0 turns -0.0 into 0.0
            if vector is None or not np.isfinite(vector).all() or not vector.any():
                names.append(None)
                vectors.append(None)
                continue
            data = vector.tobytes()
            names.append(int.from_bytes(hashlib.blake2b(data, digest_size=8).digest(), "little", signed=True))
            vectors.append(data)
        yield pa.RecordBatch.from_arrays(
            [batch.column("vec_id"), pa.array(names, pa.int64()), pa.array(vectors, pa.binary())],
            ["vec_id", "class", "vector"])


def unit_rows(vectors: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Vectors of length one, zero-padded to a common width, and their own widths."""
    widths = np.array([len(v) // 8 for v in vectors])
    rows = np.zeros((len(vectors), widths.max()))
    for row, data in zip(rows, vectors):
        row[:len(data) // 8] = np.frombuffer(data)
    rows /= np.abs(rows).max(axis=1, keepdims=True)  # keeps squares of extreme values finite
    return rows / np.linalg.norm(rows, axis=1, keepdims=True), widths


def quantise(units: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Int8 codes, their scale and the length of the error, per row."""
    scale = np.abs(units).max(axis=1) / 127
    codes = np.rint(units / scale[:, None]).astype(np.int8)
    error = np.linalg.norm(units - codes * scale[:, None], axis=1) + ROUNDING
    return codes, scale, error


def tile_links(units: np.ndarray, others: np.ndarray, threshold: float) -> np.ndarray:
    """Which rows of ``units`` and ``others`` have a cosine of at least ``threshold``."""
    codes, scale, error = quantise(units)
    other_codes, other_scale, other_error = quantise(others)
    links = np.zeros((len(units), len(others)), dtype=bool)
    for top in range(0, len(units), STRIP):
        rows = slice(top, top + STRIP)
        # Products of int8 codes are whole numbers; float32 holds their sums exactly in slices of 1024.
        near = np.zeros((len(codes[rows]), len(others)))
        for start in range(0, codes.shape[1], 1024):
            part = slice(start, start + 1024)
            near += codes[rows, part].astype(np.float32) @ other_codes[:, part].astype(np.float32).T
        near *= scale[rows, None] * other_scale[None, :]
        bound = error[rows, None] + (1 + error[rows, None]) * other_error[None, :]
        i, j = np.nonzero(near + bound >= threshold)
        sure = near[i, j] - bound[i, j] >= threshold
        links[top + i[sure], j[sure]] = True
        i, j = top + i[~sure], j[~sure]
        links[i, j] = np.einsum("ij,ij->i", units[i], others[j]) >= threshold
    return links


def _roots(links: np.ndarray, names: np.ndarray, others: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Smallest name that each row and each column reaches through links."""
    while True:
        top = np.iinfo(np.int64).max
        left = np.minimum(names, np.where(links, others[None, :], top).min(axis=1, initial=top))
        right = np.minimum(others, np.where(links, left[:, None], top).min(axis=0, initial=top))
        if (left == names).all() and (right == others).all():
            return left, right
        names, others = left, right


def _compare(threshold: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in key_groups(batches, "tile"):
            names, block, copies = (group.column(c).to_numpy() for c in ("class", "block", "copies"))
            units, widths = unit_rows([v.as_py() for v in group.column("vector")])
            a = np.flatnonzero(block == block.min())
            within = not group.column("crossing")[0].as_py()
            b = a if within else np.flatnonzero(block != block.min())
            links = tile_links(units[a], units[b], threshold) & (widths[a][:, None] == widths[b][None, :])
            if within:
                np.fill_diagonal(links, False)
            rows, columns = np.flatnonzero(links.any(axis=1)), np.flatnonzero(links.any(axis=0))
            links, a, b = links[np.ix_(rows, columns)], a[rows], b[columns]
            left, right = _roots(links, names[a], names[b])
            i, j = np.nonzero(links)
            sides = [(names[a], left, np.bincount(i, copies[b][j], len(a)))]
            if not within:
                sides.append((names[b], right, np.bincount(j, copies[a][i], len(b))))
            for side, roots, counts in sides:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(side), pa.array(roots), pa.array(counts.astype(np.int64))], ["class", "root", "links"])
    return run


def near_embeddings(vectors: DataFrame, threshold: float = 0.95) -> DataFrame:
    """Count and group the vectors whose cosine reaches ``threshold``.

    ``vectors`` needs ``vec_id`` (bigint) and ``embedding`` (array of float or
    double).  Returns one row per input row: ``vec_id``, ``n_links`` (other
    rows linked directly), ``component_id`` (smallest id reachable by links)
    and ``kept`` (the row has that id).  Null, empty and zero vectors and those
    with null or non-finite components link with nothing, nor do vectors of
    different lengths.  Repeated rows link with each other.
    """
    spark = vectors.sparkSession
    described = vectors.select("vec_id", "embedding").mapInArrow(
        _classes, "vec_id bigint, class bigint, vector binary")
    described = saved(described)
    classes = saved(described.where("class is not null").groupBy("class")
                    .agg(F.count("*").alias("copies"), F.first("vector").alias("vector")))
    blocks = max(1, -(-classes.count() // BLOCK))
    placed = classes.withColumn("block", F.pmod(F.xxhash64("class"), F.lit(blocks)).cast("int"))
    tiles = (placed.withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
             .withColumn("crossing", F.col("block") != F.col("other"))
             .withColumn("tile", F.least("block", "other") * F.lit(blocks).cast("bigint") + F.greatest("block", "other"))
             .drop("other"))
    parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), spark.sparkContext.defaultParallelism)
    found = saved(tiles.repartition(parts, "tile").sortWithinPartitions("tile")
                  .mapInArrow(_compare(threshold), "class bigint, root bigint, links bigint"))
    links = found.groupBy("class").agg(F.sum("links").alias("links"))
    roots = components(found.select(F.col("class").alias("a"), F.col("root").alias("b")))
    groups = saved(classes.select("class", "copies").join(links, "class", "left")
                   .join(roots, F.col("class") == F.col("node"), "left")
                   .select("class", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                           F.coalesce("root", "class").alias("group")))
    labelled = saved(described.drop("vector").join(groups, "class", "left"))
    least = saved(labelled.where("group is not null").groupBy("group").agg(F.min("vec_id").alias("least")))
    out = labelled.join(least, "group", "left").withColumn("component_id", F.coalesce("least", "vec_id"))
    return out.select("vec_id", F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"), "component_id",
                      F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)).alias("kept"))
