"""Group the spelling variants of a corpus' words.

Words are near if one inserted, deleted or replaced letter tells them apart.  Such
words agree in their first or in their last half, so only words that share a half
are compared.  A block of them is held as bit sets: for each place and letter, the
words with that letter there.  Reading a word letter by letter, a few set operations
keep the words equal so far and those one error away, where an extra letter shifts
the places by one.  One operation treats 64 words.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from innkeep.llm.components import saved

LETTERS = "A-Za-zÀ-ÿ"
LEAST_LETTERS = 5
LEAST_COUNT = 3
DOMINANCE = 2

#: Letters that one block holds at most, unless two words alone have more.
BLOCK_LETTERS = 8_192

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def word_counts(docs: DataFrame, least_letters: int = LEAST_LETTERS, least_count: int = LEAST_COUNT) -> DataFrame:
    """``word`` and its number of occurrences ``n``, with A-Z lower-cased."""
    found = F.regexp_extract_all("text", F.lit(f"([{LETTERS}]{{{least_letters},}})"), 1)
    written = docs.select(F.explode(found).alias("word")).groupBy("word").agg(F.count("*").alias("n"))
    return (written.groupBy(F.translate("word", _UPPER, _LOWER).alias("word")).agg(F.sum("n").alias("n"))
            .where(F.col("n") >= least_count))


def one_error_pairs(codes: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows of ``codes`` (letters by place, zero behind the end) one replaced or added letter apart.

    A pair with a replaced letter comes in both orders, one with an added letter
    only as the shorter and the longer word.
    """
    n, places = codes.shape
    width = -(-n // 64) * 64
    letters, coded = np.unique(codes, return_inverse=True)
    coded = coded.reshape(n, places)

    def bits(rows: np.ndarray) -> np.ndarray:
        padded = np.zeros((len(rows), width), dtype=bool)
        padded[:, :n] = rows
        return np.packbits(padded, axis=1, bitorder="little").view(np.uint64)

    def index(place: int) -> np.ndarray:
        return bits(coded[:, place] == np.arange(len(letters))[:, None])

    of_length = bits(lengths == np.arange(places + 2)[:, None])
    equal = np.tile(bits(np.ones((1, n), dtype=bool)), (n, 1))
    replaced, added = np.zeros_like(equal), np.zeros_like(equal)
    here = index(0)
    for place in range(int(lengths.max())):
        after = index(place + 1)
        reading = np.flatnonzero(lengths > place)
        letter = coded[reading, place]
        same, shifted = here[letter], after[letter]
        before = equal[reading]
        replaced[reading] = replaced[reading] & same | before & ~same
        added[reading] = (added[reading] | before) & shifted
        equal[reading] = before & same
        here = after
    near = replaced & of_length[lengths] | (added | equal) & of_length[lengths + 1]
    rows, cells = np.nonzero(near)
    hit, bit = np.nonzero(np.unpackbits(near[rows, cells].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little"))
    return rows[hit], cells[hit] * 64 + bit


def _gathered(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Whole blocks of a sorted partition, as many together as ``BLOCK_LETTERS`` allows."""
    held: list[pa.RecordBatch] = []
    letters = 0
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column("block").to_numpy()
        cuts = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1).tolist(), len(keys)]
        sizes = np.add.reduceat(batch.column("letters").to_numpy(), cuts[:-1])
        for start, stop, size in zip(cuts, cuts[1:], sizes.tolist()):
            if held and keys[start] != last and letters + size > BLOCK_LETTERS:
                yield pa.Table.from_batches(held)
                held, letters = [], 0
            held.append(batch.slice(start, stop - start))
            letters += size
            last = keys[start]
    if held:
        yield pa.Table.from_batches(held)


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for table in _gathered(batches):
        words, n = table["word"].combine_chunks(), table["n"].combine_chunks()
        block, half, tile, core, lengths = (table[c].to_numpy() for c in ("block", "half", "tile", "core", "letters"))
        codes = np.zeros((len(words), int(lengths.max()) + 1), dtype=np.uint32)
        codes[np.arange(codes.shape[1]) < lengths[:, None]] = np.frombuffer("".join(words.to_pylist()).encode("utf-32-le"), dtype=np.uint32)
        a, b = one_error_pairs(codes, lengths)
        # Words of a block are compared where the shorter one has the length it is made
        # for, and words that share both halves only where they meet by the first.
        a, b = (x[(block[a] == block[b]) & (lengths[a] == core[a]) & ((tile[a] != tile[b]) | (tile[a] == 0))] for x in (a, b))
        head = np.arange(codes.shape[1]) < (core[a] // 2)[:, None]
        met = ((codes[a] == codes[b]) | ~head).all(axis=1) == (half[a] == 0)
        a, b = a[met], b[met]
        longer = lengths[b] > lengths[a]
        a, b = np.concatenate([a, b[longer]]), np.concatenate([b, a[longer]])
        yield pa.RecordBatch.from_arrays([words.take(pa.array(a)), words.take(pa.array(b)), n.take(pa.array(b))], ["word", "near", "near_n"])


def near_words(counts: DataFrame, least_letters: int = LEAST_LETTERS) -> DataFrame:
    """Every ``word`` with each ``near`` word and that one's count ``near_n``.

    ``core`` is the length of the shorter word of a pair.  Words sharing a half are
    one group; a group of more than ``BLOCK_LETTERS`` letters is dealt into tiles,
    and each pair of tiles makes a block of its own.
    """
    letters = F.char_length("word")
    sized = counts.select("word", "n", letters.cast("int").alias("letters"))
    cores = F.filter(F.array(F.col("letters"), F.col("letters") - 1), lambda c: c >= least_letters)
    keyed = sized.select("*", F.explode(cores).alias("core")).select("*", F.explode(F.array(F.lit(0), F.lit(1))).alias("half"))
    part = F.when(F.col("half") == 0, F.expr("left(word, core div 2)")).otherwise(F.expr("right(word, core div 2)"))
    keyed = keyed.withColumn("part", part)
    group = ["core", "half", "part"]
    large = (keyed.groupBy(*group).agg(F.ceil(F.sum("letters") / BLOCK_LETTERS).cast("int").alias("tiles"))
             .where("tiles > 1"))
    own = F.pmod(F.xxhash64("word"), F.col("tiles")).cast("int")
    dealt = (keyed.join(large, group, "left").withColumn("tiles", F.coalesce("tiles", F.lit(1))).withColumn("own", own)
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1))))
    # Tile 0 marks blocks of a single tile, tiles 1 and 2 the sides of a pair.
    tile = F.when(F.col("own") == F.col("other"), 0).when(F.col("own") < F.col("other"), 1).otherwise(2)
    blocks = dealt.select(F.xxhash64(*group, F.least("own", "other"), F.greatest("own", "other")).alias("block"),
                          "core", "half", tile.alias("tile"), "letters", "word", "n")
    return (blocks.repartition("block").sortWithinPartitions("core", "half", "block")
            .mapInArrow(_compare, "word string, near string, near_n bigint"))


def follow(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``, the last word reached from each ``word`` by its ``form``.

    Every round doubles the steps taken; there must be no circles.
    """
    roots = saved(forms.select("word", F.col("form").alias("root")))
    while True:
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        roots = saved(roots.join(ahead, "root", "left").select("word", F.coalesce("further", "root").alias("root"),
                                                              F.col("further").isNotNull().alias("moved")))
        if roots.where("moved").isEmpty():
            return roots.select("word", "root")
        roots = roots.select("word", "root")


def spelling_variants(docs: DataFrame, least_letters: int = LEAST_LETTERS, least_count: int = LEAST_COUNT) -> DataFrame:
    """Lead every word of a corpus to the common form that it probably misspells.

    ``docs`` needs ``text``, read whole.  Words are runs of the letters A-Z, a-z and
    U+00C0 to U+00FF with ``least_letters`` or more of them and ``least_count``
    occurrences in all texts together.  A word's form is its most frequent near word
    (of equals the first in code-point order), if that one is ``DOMINANCE`` times as
    frequent as the word or more.

    Returns one row per word: ``word``, ``form`` (or null), ``root`` (reached by
    following forms, the word itself without one), ``n``, ``n_near`` (number of near
    words) and ``form_n``.  Null and empty texts hold no words, repeated rows count
    again, and other columns are ignored.
    """
    counts = saved(word_counts(docs, least_letters, least_count))
    best = F.min(F.struct((-F.col("near_n")).alias("rank"), F.col("near").alias("form")))
    near = near_words(counts, least_letters).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    dominant = -F.col("best.rank") >= DOMINANCE * F.col("n")
    found = saved(counts.join(near, "word", "left").select(
        "word", F.when(dominant, F.col("best.form")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(dominant, -F.col("best.rank")).alias("form_n")))
    roots = follow(found.where("form is not null"))
    return found.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
