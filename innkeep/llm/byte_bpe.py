"""Byte-level BPE encoding and decoding with recursive DuckDB queries.

Spark deals out the texts; inside a task, DuckDB holds one row per token and
position.  A recursive query joins neighbouring tokens with the merge table and
contracts the leftmost pair of least rank of each piece until no pair is left.
Long pieces are encoded as overlapping windows, joined where both hold the same
token.  Decoding joins the tokens with the vocabulary and aggregates their bytes in
order.  A task remembers pieces with their ids and bytes.  Two generations of up
to about ``REMEMBERED`` pieces each are kept: when the newer one is full, the older
one goes, but pieces met again in between have moved on.  The end of the task
frees them, since the worker may serve other jobs next.
"""

from __future__ import annotations

import base64
import hashlib
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, pairwise

import duckdb
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from innkeep.llm.batches import text_slices

#: Splits a text into pieces; merges never cross them.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: What ``SPLIT`` tells apart; all other code points are kind 0.
KINDS = {1: r"\s+", 2: r"\p{L}+", 3: r"\p{N}+"}
SPACE = 1
CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")

REMEMBERED = 300_000
PIECES_AT_ONCE = 25_000
LONG_PIECE = 256
STRIDE = 64
#: Sum of squared piece lengths in one query, which bounds its token rows.
SQUARES_AT_ONCE = 8_000_000

_STEPS = """
WITH RECURSIVE steps AS (
  SELECT piece, place, id, next_place, next_id, 0 AS step FROM start
  UNION ALL
  ({contract})
)
SELECT piece, place, id FROM steps
SEMI JOIN (SELECT piece, max(step) AS step FROM steps GROUP BY piece) USING (piece, step)
ORDER BY place
"""

#: Contract the leftmost pair of least rank of every piece.
ENCODE_SQL = _STEPS.format(contract="""
  WITH least AS (
    SELECT s.piece, min(m.rank * 4294967296 + s.place) AS best,
           arg_min(s.next_place, m.rank * 4294967296 + s.place) AS gone
    FROM steps s JOIN merges m ON m.pair = s.id::BIGINT * 65536 + s.next_id GROUP BY s.piece),
  merged AS (
    SELECT b.piece, b.best % 4294967296 AS place, (b.best // 4294967296)::INTEGER AS id, b.gone, s.next_place, s.next_id
    FROM least b JOIN steps s ON s.place = b.gone)
  SELECT s.piece, s.place, CASE WHEN s.place = m.place THEN m.id ELSE s.id END,
         CASE WHEN s.place = m.place THEN m.next_place ELSE s.next_place END,
         CASE WHEN s.place = m.place THEN m.next_id WHEN s.next_place = m.place THEN m.id ELSE s.next_id END,
         s.step + 1
  FROM steps s JOIN merged m ON m.piece = s.piece WHERE s.place != m.gone""")

#: The same result for long pieces in fewer steps.  A merge is calm when its
#: token takes part in no merge of lower rank; then contracting one occurrence
#: cannot disturb the next, and all are contracted at once, every second one
#: where they overlap.
ENCODE_LONG_SQL = _STEPS.format(contract="""
  WITH pairs AS (
    SELECT s.piece, s.place, s.next_place, m.rank, m.calm
    FROM steps s JOIN merges m ON m.pair = s.id::BIGINT * 65536 + s.next_id),
  least AS (SELECT piece, min(rank) AS rank, arg_min(place, rank * 4294967296 + place) AS place FROM pairs GROUP BY piece),
  hits AS (
    SELECT p.piece, p.place, p.next_place, p.rank::INTEGER AS id,
           lag(p.next_place) OVER (ORDER BY p.place) IS DISTINCT FROM p.place AS fresh
    FROM pairs p JOIN least b ON b.piece = p.piece AND b.rank = p.rank WHERE p.calm OR p.place = b.place),
  runs AS (SELECT *, sum(fresh::INTEGER) OVER (ORDER BY place) AS run FROM hits),
  chosen AS (SELECT * FROM runs QUALIFY row_number() OVER (PARTITION BY run ORDER BY place) % 2 = 1),
  kept AS (
    SELECT s.piece, s.place, coalesce(c.id, s.id) AS id, s.step,
           CASE WHEN c.id IS NULL THEN s.next_place ELSE gone.next_place END AS next_place,
           CASE WHEN c.id IS NULL THEN s.next_id ELSE gone.next_id END AS next_id
    FROM steps s SEMI JOIN least USING (piece)
    LEFT JOIN chosen c ON c.place = s.place LEFT JOIN steps gone ON gone.place = c.next_place
    ANTI JOIN chosen d ON d.next_place = s.place)
  SELECT k.piece, k.place, k.id, k.next_place, coalesce(c.id, k.next_id), k.step + 1
  FROM kept k LEFT JOIN chosen c ON c.place = k.next_place""")

DECODE_SQL = """
SELECT piece, string_agg(bytes, '' ORDER BY place) AS bytes
FROM tokens JOIN vocabulary USING (id) GROUP BY piece ORDER BY piece
"""


@lru_cache(maxsize=1)
def _kinds() -> np.ndarray:
    """Kind of every code point."""
    kinds = np.zeros(0x110000, dtype=np.uint8)
    everything = "".join(map(chr, range(len(kinds))))
    for kind, pattern in KINDS.items():
        for match in regex.finditer(pattern, everything):
            kinds[match.start():match.end()] = kind
    return kinds


def split_pieces(texts: list[str]) -> tuple[pa.Array, np.ndarray]:
    """All matches of ``SPLIT`` in ``texts``, one text after the other, as UTF-8.

    Also returns the place of the first piece of each text, and their total.
    A piece starts where the kind of character changes; a space joins the piece
    behind it, and other white space before text stands alone.
    """
    joined = "".join(texts)
    heads = np.cumsum([0, *map(len, texts)])
    points = np.frombuffer(joined.encode("utf-32-le"), dtype=np.uint32)
    n = len(points)
    kind = _kinds()[points]
    head = np.zeros(n + 1, dtype=bool)
    head[heads] = True
    start = head.copy()
    start[1:n] |= kind[1:] != kind[:-1]
    last = np.flatnonzero((kind[:-1] == SPACE) & (kind[1:] != SPACE) & ~head[1:n])
    start[last] = True
    start[last[points[last] == ord(" ")] + 1] = False
    quotes = np.flatnonzero(start[:n] & (points == ord("'")))
    for ending in CONTRACTIONS:
        found = quotes[quotes + len(ending) < n]
        for step, letter in enumerate(ending, 1):
            found = found[(points[found + step] == ord(letter)) & ~head[found + step]]
        start[found + 1] = False
        start[found + len(ending) + 1] = True
    starts = np.flatnonzero(start)
    width = np.ones(n + 1, dtype=np.uint8)
    for limit in (0x80, 0x800, 0x10000):
        width[1:] += points >= limit
    width[0] = 0
    offsets = np.cumsum(width, dtype=np.int64)[starts]
    pieces = pa.Array.from_buffers(pa.large_binary(), len(starts) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(joined.encode())])
    return pieces, np.searchsorted(starts, heads)


def read_ranks(path: str) -> bytes:
    """Content of a rank file: one base64 token and its rank per line."""
    with open(path, "rb") as f:
        return f.read()


class Codec:
    """Encoder and decoder of one vocabulary, for use inside a task."""

    def __init__(self, ranks: bytes):
        rank = {base64.b64decode(token): int(n) for token, n in map(bytes.split, ranks.splitlines())}
        left, right, merged = [], [], []
        for token, n in rank.items():
            for cut in range(1, len(token)):
                a, b = rank.get(token[:cut]), rank.get(token[cut:])
                if a is not None and b is not None:
                    left.append(a)
                    right.append(b)
                    merged.append(n)
        restless = {x for a, b, n in zip(left, right, merged) for x in (a, b) if n < x}
        pair = np.array(left, dtype=np.int64) * 65536 + np.array(right, dtype=np.int64)
        self.db = duckdb.connect(config={"threads": 1, "memory_limit": "200MB"})
        merges = pa.table({"pair": pair, "rank": pa.array(merged, pa.int64()), "calm": [n not in restless for n in merged]})
        vocabulary = pa.table({"id": pa.array(rank.values(), pa.int32()), "bytes": [t.hex() for t in rank]})
        self.db.register("merges_in", merges)
        self.db.register("vocabulary_in", vocabulary)
        self.db.execute("CREATE TABLE merges AS SELECT * FROM merges_in; CREATE TABLE vocabulary AS SELECT * FROM vocabulary_in")
        self.bytes = np.array([rank[bytes([b])] for b in range(256)], dtype=np.int32)
        self.width = np.zeros(max(rank.values()) + 1, dtype=np.int64)
        self.width[list(rank.values())] = [len(token) for token in rank]
        self.forget()

    def forget(self) -> None:
        """Free the remembered pieces."""
        #: Ids of each piece, with its decoded bytes only if they differ from it.
        self.recent: dict[bytes, bytes | tuple[bytes, bytes]] = {}
        self.older: dict[bytes, bytes | tuple[bytes, bytes]] = {}

    def tokens(self, pieces: list[bytes], sql: str) -> pa.Table:
        """Token rows of each piece: ``piece``, ``place`` and ``id``."""
        sizes = np.array([len(p) for p in pieces])
        ids = self.bytes[np.frombuffer(b"".join(pieces), dtype=np.uint8)]
        last = np.zeros(len(ids), dtype=bool)
        last[np.cumsum(sizes) - 1] = True
        self.db.register("start", pa.table({
            "piece": np.repeat(np.arange(len(pieces), dtype=np.int32), sizes), "place": np.arange(len(ids)), "id": ids,
            "next_place": pa.array(np.arange(1, len(ids) + 1), mask=last),
            "next_id": pa.array(np.append(ids[1:], ids[:1]), mask=last)}))
        return self.db.sql(sql).to_arrow_table()

    def decode(self, tokens: pa.Table) -> list[bytes]:
        """Bytes of each ``piece`` of token rows."""
        self.db.register("tokens", tokens)
        return [bytes.fromhex(x) for x in self.db.sql(DECODE_SQL).to_arrow_table()["bytes"].to_pylist()]

    def encoded(self, pieces: list[bytes]) -> Iterator[tuple[list[bytes], pa.Table]]:
        """Pieces and their token rows, in queries of bounded size."""
        loads = np.cumsum([len(p) ** 2 for p in pieces]) // SQUARES_AT_ONCE
        for first, end in pairwise([*np.flatnonzero(np.diff(loads, prepend=-1)).tolist(), len(pieces)]):
            for at in range(first, end, PIECES_AT_ONCE):
                chosen = pieces[at:min(at + PIECES_AT_ONCE, end)]
                yield chosen, self.tokens(chosen, ENCODE_SQL)

    def long_ids(self, piece: bytes, windows: list[np.ndarray]) -> np.ndarray:
        """Ids of a long piece, put together from those of its overlapping ``windows``.

        Merges apply the least rank first, so tokens are the encoding of their bytes
        if every two neighbours are.  Two windows may thus be joined at any token that
        both hold.  Where they hold none in common, the text from an earlier token on
        is encoded anew, from further and further back.
        """
        places, ids, done = [], [], 0
        for start, window in zip(range(0, len(piece), STRIDE), windows):
            if start + 2 * STRIDE <= done:
                continue
            back = 2 * STRIDE
            done = max(done, start + back)
            while not self.join(places, ids, start, window):
                start = places[max(bisect_right(places, done - 2 * back) - 1, 0)]
                done = max(done, min(start + 16 * back, len(piece)))
                window = self.tokens([piece[start:done]], ENCODE_LONG_SQL)["id"].to_numpy()
                back *= 2
        return np.array(ids, dtype=np.int32)

    def join(self, places: list[int], ids: list[int], start: int, window: np.ndarray) -> bool:
        """Go on with the tokens of ``window`` from the first one that ``ids`` holds too, if there is one."""
        more = (start + np.cumsum(self.width[window]) - self.width[window]).tolist()
        nth = {place: n for n, place in enumerate(more)}
        first = bisect_left(places, start)
        for own in range(first, len(ids)):
            other = nth.get(places[own])
            if other is not None and ids[own] == window[other]:
                break
        else:
            if start:
                return False
            own = other = 0
        places[own:], ids[own:] = more[other:], window[other:].tolist()
        return True

    def learn(self, pieces: list[bytes]) -> None:
        """Encode distinct pieces, then decode their ids."""
        for chosen, tokens in self.encoded([p for p in pieces if len(p) <= LONG_PIECE]):
            self.remember(chosen, tokens)
        windows = {p: [p[s:s + 2 * STRIDE] for s in range(0, len(p) - STRIDE, STRIDE)] for p in pieces if len(p) > LONG_PIECE}
        ids = {}
        for chosen, tokens in self.encoded(list(set(chain.from_iterable(windows.values())))):
            sizes = np.bincount(tokens["piece"].to_numpy())
            ids.update(zip(chosen, np.split(tokens["id"].to_numpy(), np.cumsum(sizes)[:-1])))
        for piece, own in windows.items():
            joined = self.long_ids(piece, [ids[window] for window in own])
            self.remember([piece], pa.table({"piece": np.zeros(len(joined), dtype=np.int32), "place": np.arange(len(joined)), "id": joined}))

    def remember(self, pieces: list[bytes], tokens: pa.Table) -> None:
        """Keep the ids of pieces and, where they differ from the piece, the decoded bytes."""
        ids = tokens["id"].to_numpy().astype("<u4").tobytes()
        ends = (4 * np.cumsum(np.bincount(tokens["piece"].to_numpy(), minlength=len(pieces)))).tolist()
        for piece, start, end, back in zip(pieces, [0, *ends], ends, self.decode(tokens)):
            self.recent[piece] = ids[start:end] if back == piece else (ids[start:end], back)

    def known(self, pieces: list[bytes]) -> list[tuple[bytes, bytes]]:
        """Ids and decoded bytes of distinct pieces."""
        if len(self.recent) > REMEMBERED:
            self.older, self.recent = self.recent, {}
        fresh = []
        for piece in pieces:
            if piece not in self.recent:
                if piece in self.older:
                    self.recent[piece] = self.older[piece]
                else:
                    fresh.append(piece)
        self.learn(fresh)
        known = [(piece, self.recent[piece]) for piece in pieces]
        return [found if isinstance(found, tuple) else (found, piece) for piece, found in known]

    def encode(self, texts: list[str]) -> tuple[list[memoryview], list[memoryview]]:
        """Ids of each text, four bytes each, and the bytes they decode to."""
        pieces, firsts = split_pieces(texts)
        coded = pieces.dictionary_encode()
        known = self.known(coded.dictionary.to_pylist())
        return tuple(_joined(pa.array(column, pa.large_binary()).take(coded.indices), firsts)
                     for column in ([ids for ids, _ in known], [back for _, back in known]))


def _joined(parts: pa.Array, firsts: np.ndarray) -> list[memoryview]:
    """Neighbouring parts put together, from each of ``firsts`` to the next."""
    _, offsets, data = parts.buffers()
    ends = np.frombuffer(offsets, dtype=np.int64)[firsts].tolist() if len(parts) else [0] * len(firsts)
    whole = memoryview(data or b"")
    return [whole[a:b] for a, b in zip(ends, ends[1:])]


@lru_cache(maxsize=1)
def _codec(digest: bytes, ranks: bytes) -> Codec:
    return Codec(ranks)


def _encode(shared, with_ids: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranks = shared.value
        codec = _codec(hashlib.sha256(ranks).digest(), ranks)
        try:
            for part in text_slices(batches):
                ids, back = codec.encode([text or "" for text in part.column("text").to_pylist()])
                columns = {
                    "doc_id": part.column("doc_id"), "n_tokens": pa.array([len(x) // 4 for x in ids], pa.int64()),
                    "ids_sha256": pa.array([hashlib.sha256(x).hexdigest() for x in ids]),
                    "decoded_sha256": pa.array([hashlib.sha256(x).hexdigest() for x in back])}
                if with_ids:
                    columns["ids"] = pa.array([np.frombuffer(x, dtype="<i4") for x in ids], pa.list_(pa.int32()))
                yield pa.RecordBatch.from_pydict(columns)
        finally:
            codec.forget()
            pa.default_memory_pool().release_unused()
    return run


def encode(docs: DataFrame, ranks_path: str, with_ids: bool = True) -> DataFrame:
    """Encode every whole text and decode it again.

    ``docs`` needs ``doc_id`` and ``text``; ``ranks_path`` names a rank file that
    the driver can read.  Returns one row per input row: ``doc_id``,
    ``n_tokens``, SHA-256 digests of the ids (little-endian, four bytes each) and
    of the decoded bytes, and the ``ids`` themselves on request.  A null text
    counts as empty and has no tokens.  Other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(read_ranks(ranks_path))
    schema = "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string"
    return docs.select("doc_id", F.col("text").cast("string").alias("text")).mapInArrow(
        _encode(shared, with_ids), schema + (", ids array<int>" if with_ids else ""))


def decode(encoded: DataFrame, ranks_path: str) -> DataFrame:
    """``doc_id`` and the ``text`` whose ``ids`` are given; null ids give null."""
    shared = encoded.sparkSession.sparkContext.broadcast(read_ranks(ranks_path))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranks = shared.value
        codec = _codec(hashlib.sha256(ranks).digest(), ranks)
        for batch in batches:
            for row in range(batch.num_rows):
                ids = batch.column("ids")[row].values
                text = None if ids is None else ""
                if ids is not None and len(ids):
                    tokens = pa.table({"piece": np.zeros(len(ids), dtype=np.int32), "place": np.arange(len(ids)), "id": ids})
                    text = codec.decode(tokens)[0].decode("utf-8", "replace")
                yield pa.RecordBatch.from_pydict(
                    {"doc_id": batch.column("doc_id").slice(row, 1), "text": pa.array([text], pa.string())})

    return encoded.select("doc_id", "ids").mapInArrow(run, "doc_id bigint, text string")
