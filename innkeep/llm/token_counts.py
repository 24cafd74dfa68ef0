"""Token counts of texts, by finite-state transducers compiled from a BPE file.

Two transducers share the work.  The first one reads characters and marks where
pieces start, which merges never cross.  It has few states, so a stretch of text
acts on it as a small table from entry state to exit state.  All stretches are run
at once from every state, a parallel prefix scan composes their tables, and a
second run from the now known states marks the starts.

The second one reads the bytes of a piece.  Its state knows, for every suffix that
could still grow into a token, which token ends before it and how many tokens
there are up to there.  Preceding tokens that any continuation treats alike make no
difference, which keeps the states few.  Each transition carries the change of the
token count, so the count of a piece is the sum along its path.  Transitions are
compiled when a text first needs them and kept by the worker, at most about
``STATES`` states at a time.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from innkeep.llm.batches import text_slices

STATES = 60_000
ROWS = 16_384
STRETCH = 64
FEW_PIECES = 12

#: Symbols of the first transducer.  White space is told apart by what follows: a
#: blank or other white space may be the last before text.  An apostrophe may head
#: a contraction with one letter or with two.
OTHER, SPACE, LETTER, NUMBER, LAST_BLANK, LAST_SPACE, SHORT, LONG = range(8)
_CLASSES = {SPACE: r"\s+", LETTER: r"\p{L}+", NUMBER: r"\p{N}+"}
_CONTRACTIONS = {SHORT: ("s", "t", "m", "d"), LONG: ("re", "ve", "ll")}

#: Its states: what the current piece consists of.  After ``FRESH`` any character
#: starts a piece, after ``BLANK`` any text joins it, and one or two letters
#: complete a contraction.
FRESH, IN_OTHER, IN_SPACE, IN_LETTERS, IN_NUMBERS, BLANK, ONE_MORE, TWO_MORE = range(8)
_GOES_TO = {OTHER: IN_OTHER, SPACE: IN_SPACE, LETTER: IN_LETTERS, NUMBER: IN_NUMBERS, LAST_BLANK: BLANK,
            LAST_SPACE: FRESH, SHORT: ONE_MORE, LONG: TWO_MORE}


def _piece_tables() -> tuple[np.ndarray, np.ndarray]:
    """Next state and start mark by symbol and state; 8 is added to the symbol at the head of a text."""
    goes, starts = np.zeros((16, 8), dtype=np.uint8), np.ones((16, 8), dtype=bool)
    for symbol, target in _GOES_TO.items():
        goes[symbol] = goes[symbol + 8] = target
        goes[symbol, [ONE_MORE, TWO_MORE]] = FRESH, ONE_MORE
        starts[symbol, [ONE_MORE, TWO_MORE]] = False
        if symbol in (OTHER, SHORT, LONG):
            goes[symbol, [IN_OTHER, BLANK]] = IN_OTHER
            starts[symbol, [IN_OTHER, BLANK]] = False
        elif symbol in (LETTER, NUMBER):
            starts[symbol, [target, BLANK]] = False
        elif symbol == SPACE:
            starts[symbol, IN_SPACE] = False
    return goes, starts


GOES, STARTS = _piece_tables()


@lru_cache(maxsize=1)
def _classes() -> np.ndarray:
    """Class of every code point."""
    classes = np.zeros(0x110000, dtype=np.uint8)
    everything = "".join(map(chr, range(len(classes))))
    for symbol, pattern in _CLASSES.items():
        for match in regex.finditer(pattern, everything):
            classes[match.start():match.end()] = symbol
    return classes


def symbols(points: np.ndarray, heads: np.ndarray) -> np.ndarray:
    """Symbols of the first transducer for code points of texts that begin at ``heads``."""
    n = len(points)
    found = _classes()[points]
    head = np.zeros(n + 3, dtype=bool)
    head[heads], head[n:] = True, True
    last = np.flatnonzero((found[:-1] == SPACE) & (found[1:] != SPACE) & ~head[1:n])
    found[last] = np.where(points[last] == ord(" "), LAST_BLANK, LAST_SPACE)
    quotes = np.flatnonzero(points == ord("'"))
    ahead = np.append(points, [0, 0])
    for symbol, endings in _CONTRACTIONS.items():
        for ending in endings:
            at = quotes
            for step, letter in enumerate(ending, 1):
                at = at[(ahead[at + step] == ord(letter)) & ~head[at + step]]
            found[at] = symbol
    found[head[:n]] += 8
    return found


def piece_starts(points: np.ndarray, heads: np.ndarray) -> np.ndarray:
    """Places where pieces start, found by composing the tables of stretches."""
    n = len(points)
    stretches = -(-n // STRETCH)
    tape = np.zeros(stretches * STRETCH, dtype=np.uint8)
    tape[:n] = symbols(points, heads)
    tape = np.ascontiguousarray(tape.reshape(stretches, STRETCH).T).astype(np.intp) * 8
    goes, starts = GOES.ravel(), STARTS.ravel()
    tables = np.tile(np.arange(8, dtype=np.uint8), (stretches, 1))
    for column in tape:
        tables = goes[column[:, None] + tables]
    reach = 1
    while reach < stretches:
        tables[reach:] = np.take_along_axis(tables[reach:], tables[:-reach].astype(np.intp), axis=1)
        reach *= 2
    state = np.concatenate([[FRESH], tables[:-1, FRESH]]).astype(np.intp)
    marks = np.empty((STRETCH, stretches), dtype=bool)
    for column, mark in zip(tape, marks):
        mark[:] = starts[column + state]
        state = goes[column + state]
    return np.flatnonzero(marks.T.ravel()[:n])


def _byte_letters() -> dict[str, int]:
    """Bytes by the character that stands for them in the vocabulary.

    Visible Latin-1 characters stand for themselves; the others follow from U+0100.
    """
    seen = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in seen]
    return {chr(b): b for b in seen} | {chr(0x100 + i): b for i, b in enumerate(rest)}


class CountingTransducer:
    """Counts the tokens of byte strings; see the head of this module."""

    def __init__(self, merges: list[tuple[bytes, bytes]]):
        tokens = [bytes([b]) for b in range(256)] + [a + b for a, b in merges]
        number = {token: i for i, token in enumerate(tokens)}
        self.parts = [(-1, -1)] * 256 + [(number[a], number[b]) for a, b in merges]
        self.merged = {pair: i for i, pair in enumerate(self.parts) if i > 255}
        self.number = number
        self.prefixes = {token[:n] for token in tokens for n in range(1, len(token) + 1)}
        self.seams: dict[tuple[int, int], list[tuple[int, bytes]]] = {}
        for (a, b), i in self.merged.items():
            self.seams.setdefault((a, tokens[b][0]), []).append((i, tokens[b]))
        self.reset()

    def reset(self) -> None:
        """Forget all compiled transitions."""
        self.alike: dict[tuple, int] = {}
        start = ((b"", -1, 0),)
        self.states = [start]
        self.index = {start: 0}
        self.table = np.full((ROWS, 256), -1, dtype=np.int32)

    def stay_apart(self, a: int, b: int) -> bool:
        """Whether tokens ``a`` and ``b`` remain two when their bytes are encoded together.

        Merges are undone from the latest on.  The tokens at the seam would have
        merged if their pair ranks before the merge that used one of them up; of
        equal ranks the left one goes first.
        """
        limit = len(self.parts)
        while True:
            if self.merged.get((a, b), limit) < limit:
                return False
            if a < 256 and b < 256:
                return True
            if a > b:
                a, limit = self.parts[a][1], a
            else:
                b, limit = self.parts[b][0], b + 1

    def stand_in(self, suffix: bytes, before: int) -> int:
        """A token that every token beginning with ``suffix`` treats as it treats ``before``.

        What counts are the merges open to ``before``, or to the part at its end
        while that part stood alone, with a token that such a beginning allows.
        """
        known = self.alike.get((suffix, before))
        if known is None:
            open_merges, part, limit = [], before, len(self.parts)
            while part >= 0:
                open_merges += [i for i, token in self.seams.get((part, suffix[0]), ())
                                if i < limit and (token.startswith(suffix) or suffix.startswith(token))]
                part, limit = self.parts[part][1], part
            known = self.alike.setdefault((suffix, *open_merges, -1), before)
            self.alike[suffix, before] = known
        return known

    def compile(self, state: int, byte: int) -> int:
        """Next state and change of the count, packed into one number and kept."""
        end = bytes([byte])
        grown = [(suffix + end, before, count) for suffix, before, count in self.states[state] if suffix + end in self.prefixes]
        for suffix, before, count in grown:
            token = self.number.get(suffix)
            if token is not None and (before < 0 or self.stay_apart(before, token)):
                break
        change = count + 1
        target = (*[(suffix, before if before < 0 else self.stand_in(suffix, before), count - change)
                    for suffix, before, count in grown], (b"", token, 0))
        found = self.index.setdefault(target, len(self.states))
        if found == len(self.states):
            self.states.append(target)
            if found == len(self.table):
                self.table = np.concatenate([self.table, np.full((ROWS, 256), -1, dtype=np.int32)])
        packed = found << 8 | change + 128
        self.table[state, byte] = packed
        return packed

    def counts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Token counts of the pieces of ``data`` that ``offsets`` part, none of them empty."""
        if len(self.states) > STATES:
            self.reset()
        lengths = np.diff(offsets)
        order = np.argsort(-lengths, kind="stable")
        place, sizes = offsets[:-1][order], lengths[order]
        active = np.searchsorted(-sizes, -np.arange(1, sizes[0] + 1), side="right")
        state, total = np.zeros(len(order), dtype=np.int64), np.zeros(len(order), dtype=np.int64)
        for step, n in enumerate(active):
            if n <= FEW_PIECES:
                for i in range(n):
                    state[i], more = self.walk(int(state[i]), data[place[i] + step:place[i] + sizes[i]].tobytes())
                    total[i] += more
                break
            read = data[place[:n] + step]
            packed = self.table[state[:n], read]
            missing = np.flatnonzero(packed < 0)
            if len(missing):
                fresh, back = np.unique(state[missing] << 8 | read[missing], return_inverse=True)
                packed[missing] = np.array([self.compile(x >> 8, x & 255) for x in fresh.tolist()])[back]
            state[:n] = packed >> 8
            total[:n] += (packed & 255) - 128
        result = np.empty_like(total)
        result[order] = total
        return result

    def walk(self, state: int, data: bytes) -> tuple[int, int]:
        """Final state and change of the count along ``data``."""
        total = 0
        for byte in data:
            packed = self.table.item(state, byte)
            if packed < 0:
                packed = self.compile(state, byte)
            state = packed >> 8
            total += (packed & 255) - 128
        return state, total


class TokenCounter:
    """Counts the tokens of texts as the tokenizer described by a JSON file does.

    The file must hold a byte-level BPE without normaliser; its added tokens count
    as one wherever their strings occur.
    """

    def __init__(self, description: bytes):
        described = json.loads(description)
        model, splitter = described["model"], described["pre_tokenizer"]
        if (model["type"], splitter["type"], splitter["use_regex"], splitter["add_prefix_space"], described["normalizer"]) != (
                "BPE", "ByteLevel", True, False, None):
            raise ValueError("the tokenizer must be a byte-level BPE without normaliser and added space")
        if any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in described["added_tokens"]):
            raise ValueError("added tokens must stand for their own string only")
        letters = _byte_letters()
        pairs = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        self.transducer = CountingTransducer([tuple(bytes(letters[c] for c in part) for part in pair) for pair in pairs])
        added = sorted((t["content"] for t in described["added_tokens"]), key=len, reverse=True)
        self.added = re.compile("|".join(map(re.escape, added))) if added else None

    def count(self, texts: list[str]) -> np.ndarray:
        """Number of tokens of each text."""
        totals = np.zeros(len(texts), dtype=np.int64)
        parts, owners = [], []
        for i, text in enumerate(texts):
            pieces = self.added.split(text) if self.added else [text]
            totals[i] = len(pieces) - 1
            parts += [p for p in pieces if p]
            owners += [i] * sum(map(bool, pieces))
        if not parts:
            return totals
        joined = "".join(parts)
        heads = np.cumsum([0, *map(len, parts[:-1])])
        points = np.frombuffer(joined.encode("utf-32-le"), dtype=np.uint32)
        starts = piece_starts(points, heads)
        width = np.ones(len(points), dtype=np.uint8)
        for limit in (0x80, 0x800, 0x10000):
            width += points >= limit
        offsets = np.append(np.cumsum(width, dtype=np.int64)[starts] - width[starts], int(width.sum(dtype=np.int64)))
        pieces = pa.Array.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(joined.encode())])
        coded = pieces.dictionary_encode()
        _, ends, data = coded.dictionary.buffers()
        counts = self.transducer.counts(np.frombuffer(data, dtype=np.uint8), np.frombuffer(ends, dtype=np.int64)[:len(coded.dictionary) + 1])
        owner = np.array(owners)[np.searchsorted(heads, starts, side="right") - 1]
        return totals + np.bincount(owner, counts[coded.indices.to_numpy()], minlength=len(texts)).astype(np.int64)


@lru_cache(maxsize=1)
def _counter(digest: bytes, description: bytes) -> TokenCounter:
    return TokenCounter(description)


def count_tokens(docs: DataFrame, tokenizer_path: str, limit: int = 1024) -> DataFrame:
    """Number of tokens of every whole text, and whether it exceeds ``limit``.

    ``docs`` needs ``doc_id`` and ``text``; ``tokenizer_path`` names a tokenizer
    file (JSON, byte-level BPE) that the driver can read.  Returns one row per input
    row: ``doc_id``, ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit``.  No
    begin or end tokens are counted.  A null text counts as empty and has none.
    Repeated rows stay, and other columns are ignored.
    """
    with open(tokenizer_path, "rb") as f:
        shared = docs.sparkSession.sparkContext.broadcast(f.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        description = shared.value
        counter = _counter(hashlib.sha256(description).digest(), description)
        for batch in text_slices(batches):
            texts = [text or "" for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(counter.count(texts))], ["doc_id", "n_tokens"])

    # The length travels along as a number, so that the text itself needn't come back.
    counted = docs.select(F.struct("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint").alias("n_bytes")).alias("doc_id"),
                          F.col("text").cast("string").alias("text"))
    kept = counted.schema["doc_id"].dataType.simpleString()
    return counted.mapInArrow(run, f"doc_id {kept}, n_tokens bigint").select(
        "doc_id.*", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))
