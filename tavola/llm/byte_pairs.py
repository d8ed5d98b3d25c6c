"""Byte-level byte-pair encoding of whole texts, and decoding, on numpy arrays.

Texts are split into pieces as by this pattern, but without a regular expression:

    's|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+| ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+

Each character is a symbol that maps one scanner state to the next. Such maps can be composed in
any grouping, so a scan that doubles its reach finds the state at every character at once. The
bytes of each piece are merged pair by pair, the lowest rank first. Pieces met before come from a
cache of bounded size.
"""

from __future__ import annotations

import base64
import heapq
import os
import unicodedata
from collections.abc import Iterator
from functools import cache, lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from tavola.llm.tables import packed_columns, quoted, read, unpacked_columns
from tavola.llm.words import BASE, INVERSE, Texts, mixed, powers, ranges, text_slices

RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
CACHED_PIECES = 400_000
LONG_PIECE = 200
NO_RANK = np.int64(1 << 31)

# Symbols. An apostrophe that could open a contraction is one of its own, by what it would take.
LETTER, NUMBER, OTHER, BLANK, WHITE, TAKES_1, TAKES_2 = range(7)
# States after a symbol: in a run of a kind, or inside a contraction, or at the start of a piece.
IN_LETTERS, IN_NUMBERS, IN_OTHERS, AFTER_BLANK, AFTER_WHITE, ONE_LEFT, TWO_LEFT, FRESH = range(8)

# The characters with the Unicode property White_Space.
WHITE_SPACE = [*range(9, 14), 32, 133, 160, 5760, *range(8192, 8203), 8232, 8233, 8239, 8287, 12288]
# Letters and numbers that came with Unicode 16.0, first and last of each range; Python may know only those before.
NEW_LETTERS = [
    (0x1C89, 0x1C8A), (0xA7CB, 0xA7CD), (0xA7DA, 0xA7DC), (0x105C0, 0x105F3), (0x10D4A, 0x10D65), (0x10D6F, 0x10D85),
    (0x10EC2, 0x10EC4), (0x11380, 0x11389), (0x1138B, 0x1138B), (0x1138E, 0x1138E), (0x11390, 0x113B5), (0x113B7, 0x113B7),
    (0x113D1, 0x113D1), (0x113D3, 0x113D3), (0x11BC0, 0x11BE0), (0x13460, 0x143FA), (0x16100, 0x1611D), (0x16D40, 0x16D6C),
    (0x18CFF, 0x18CFF), (0x1E5D0, 0x1E5ED), (0x1E5F0, 0x1E5F0)]
NEW_NUMBERS = [(0x10D40, 0x10D49), (0x116D0, 0x116E3), (0x11BF0, 0x11BF9), (0x16130, 0x16139), (0x16D70, 0x16D79),
               (0x1CCF0, 0x1CCF9), (0x1E5F1, 0x1E5FA)]
CONTRACTIONS_1, CONTRACTIONS_2 = "stmd", ("re", "ve", "ll")

BYTE_HASHES = np.random.default_rng(5).integers(1, 1 << 63, 256, np.uint64)


@cache
def character_symbols() -> np.ndarray:
    """The symbol of every code point."""
    kinds = {"L": LETTER, "N": NUMBER}
    symbols = np.array([kinds.get(unicodedata.category(chr(c))[0], OTHER) for c in range(0x110000)], np.uint8)
    for symbol, added in ((LETTER, NEW_LETTERS), (NUMBER, NEW_NUMBERS)):
        for first, last in added:
            symbols[first : last + 1] = symbol
    symbols[WHITE_SPACE] = WHITE
    symbols[32] = BLANK
    return symbols


def next_state(state: int, symbol: int) -> int:
    if state in (ONE_LEFT, TWO_LEFT):
        return FRESH if state == ONE_LEFT else ONE_LEFT
    if symbol in (TAKES_1, TAKES_2):
        if state in (IN_OTHERS, AFTER_BLANK):
            return IN_OTHERS
        return ONE_LEFT if symbol == TAKES_1 else TWO_LEFT
    return (IN_LETTERS, IN_NUMBERS, IN_OTHERS, AFTER_BLANK, AFTER_WHITE)[symbol]


@cache
def transition_maps() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All maps that the symbols generate: their states, their products, and which are constant."""
    maps = [tuple(next_state(state, symbol) for state in range(8)) for symbol in range(7)]
    maps += [(state,) * 8 for state in range(8) if (state,) * 8 not in maps]
    number = {m: k for k, m in enumerate(maps)}
    for first in maps:
        for second in maps:
            both = tuple(second[state] for state in first)
            if both not in number:
                number[both] = len(maps)
                maps.append(both)
        for second in maps[: number[first]]:
            both = tuple(first[state] for state in second)
            if both not in number:
                number[both] = len(maps)
                maps.append(both)
    products = np.array([[number[tuple(second[state] for state in first)] for second in maps] for first in maps], np.uint16)
    table = np.array(maps, np.uint8)
    return table, products, (table == table[:, :1]).all(1)


def piece_starts(codes: np.ndarray, firsts: np.ndarray) -> np.ndarray:
    """Whether a piece starts at each character; ``firsts`` are the first characters of texts."""
    n = len(codes)
    symbols = character_symbols()[codes]
    opens = np.zeros(n + 1, bool)
    opens[firsts] = True
    opens[n] = True

    at = np.flatnonzero(codes == 39)
    one, two = np.minimum(at + 1, n), np.minimum(at + 2, n)
    padded = np.append(codes, [0, 0])
    takes_1 = np.isin(padded[one], [ord(c) for c in CONTRACTIONS_1]) & ~opens[one]
    pairs = padded[one].astype(np.int64) << 32 | padded[two]
    takes_2 = np.isin(pairs, [ord(a) << 32 | ord(b) for a, b in CONTRACTIONS_2]) & ~opens[one] & ~opens[two]
    symbols[at[takes_1]] = TAKES_1
    symbols[at[takes_2]] = TAKES_2

    table, products, constant = transition_maps()
    fixed = np.array([int(np.flatnonzero((table == state).all(1))[0]) for state in range(8)])
    # Away from contractions and from apostrophes, what comes before a symbol makes no difference.
    scan = fixed[np.array([next_state(FRESH, symbol) for symbol in range(7)])][symbols]
    near = np.flatnonzero((symbols == TAKES_1) | (symbols == TAKES_2))
    near = np.unique(np.minimum(np.add.outer(near, np.arange(3)), n - 1))
    scan[near] = symbols[near]
    scan[firsts] = fixed[table[symbols[firsts], FRESH]]
    reach = 1
    while len(near := near[~constant[scan[near]]]):
        scan[near] = products[scan[near - reach], scan[near]]
        reach *= 2
    before = np.empty(n, np.uint8)
    before[1:] = table[scan[:-1], 0]
    before[firsts] = FRESH

    white = (symbols == BLANK) | (symbols == WHITE)
    last_white = white & ~opens[1:] & ~np.append(white[1:], False)
    return opens[:n] | starts_piece()[before, symbols] | last_white


@cache
def starts_piece() -> np.ndarray:
    """Whether a symbol opens a piece after a state, the last blank of several aside."""
    starts = np.ones((8, 7), bool)
    starts[[ONE_LEFT, TWO_LEFT]] = False
    starts[AFTER_BLANK] = starts[AFTER_WHITE, [BLANK]] = False
    starts[AFTER_WHITE, WHITE] = starts[IN_LETTERS, LETTER] = starts[IN_NUMBERS, NUMBER] = False
    starts[IN_OTHERS, [OTHER]] = starts[IN_OTHERS, [TAKES_1]] = starts[IN_OTHERS, [TAKES_2]] = False
    return starts


class Encoder:
    """Ranks of a vocabulary, and the ids of the pieces met so far."""

    def __init__(self, ranks: bytes):
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines()) if token}
        pairs = {}
        for token, rank in self.ranks.items():
            for cut in range(1, len(token)):
                left, right = self.ranks.get(token[:cut]), self.ranks.get(token[cut:])
                if left is not None and right is not None:
                    pairs[left << 32 | right] = rank
        self.pairs = pairs
        self.pair_keys = np.array(sorted(pairs), np.int64)
        self.pair_ranks = np.array([pairs[key] for key in self.pair_keys.tolist()], np.int64)
        self.byte_ids = np.array([self.ranks[bytes([byte])] for byte in range(256)], np.int64)
        tokens = sorted(self.ranks, key=self.ranks.get)
        self.token_bytes = np.frombuffer(b"".join(tokens), np.uint8)
        self.token_starts = np.zeros(max(self.ranks.values()) + 1, np.int64)
        self.token_starts[[self.ranks[token] for token in tokens]] = np.cumsum([0, *map(len, tokens)])[:-1]
        self.token_sizes = np.zeros(len(self.token_starts), np.int64)
        self.token_sizes[[self.ranks[token] for token in tokens]] = list(map(len, tokens))
        self.forget()

    def forget(self) -> None:
        self.known: dict[int, int] = {}
        self.ids, self.starts, self.counts = np.zeros(0, np.int32), np.zeros(0, np.int64), np.zeros(0, np.int64)

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair of neighbours, which is also the id of both merged."""
        keys = left << 32 | right
        at = np.minimum(np.searchsorted(self.pair_keys, keys), len(self.pair_keys) - 1)
        return np.where(self.pair_keys[at] == keys, self.pair_ranks[at], NO_RANK)

    def merge(self, data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all given pieces one after the other, and how many each has.

        In each pass every piece merges its first pair of the lowest rank; finished ones leave.
        """
        ids = self.byte_ids[data[ranges(starts, sizes)]]
        owner = np.repeat(np.arange(len(starts)), sizes)
        done_ids, done_owner = [], []
        ranks = np.full(len(ids), NO_RANK)
        ranks[:-1] = np.where(owner[1:] == owner[:-1], self.rank(ids[:-1], ids[1:]), NO_RANK)
        while len(ids):
            heads = np.flatnonzero(np.append(True, owner[1:] != owner[:-1]))
            best = np.minimum.reduceat(ranks << 31 | np.arange(len(ids)), heads)
            going = (best >> 31) < NO_RANK
            stays = np.repeat(going, np.diff(np.append(heads, len(ids))))
            done_ids.append(ids[~stays])
            done_owner.append(owner[~stays])
            at = best[going] & ((1 << 31) - 1)
            ids[at] = ranks[at]
            stays[at + 1] = False
            at = (np.cumsum(stays) - 1)[at]
            ids, owner, ranks = ids[stays], owner[stays], ranks[stays]
            for left in (at, at[at > 0] - 1):
                right = np.minimum(left + 1, len(ids) - 1)
                ranks[left] = np.where((left < right) & (owner[left] == owner[right]), self.rank(ids[left], ids[right]), NO_RANK)
        owner = np.concatenate([*done_owner, owner])
        order = np.argsort(owner, kind="stable")
        return np.concatenate([*done_ids, ids])[order].astype(np.int32), np.bincount(owner, minlength=len(starts))

    def merge_long(self, piece: bytes) -> list[int]:
        """Ids of one long piece, with a heap of pairs in place of passes."""
        ids = self.byte_ids[np.frombuffer(piece, np.uint8)].tolist()
        after, before = [*range(1, len(ids)), -1], [-1, *range(len(ids) - 1)]
        queue = [(rank, k, ids[k], ids[k + 1]) for k in range(len(ids) - 1) if (rank := self.pairs.get(ids[k] << 32 | ids[k + 1])) is not None]
        heapq.heapify(queue)
        while queue:
            rank, k, left, right = heapq.heappop(queue)
            other = after[k]
            if ids[k] != left or other < 0 or ids[other] != right:
                continue
            ids[k], ids[other], after[k] = rank, -1, after[other]
            if after[k] >= 0:
                before[after[k]] = k
            for a, b in ((before[k], k), (k, after[k])):
                if a >= 0 and b >= 0 and (found := self.pairs.get(ids[a] << 32 | ids[b])) is not None:
                    heapq.heappush(queue, (found, a, ids[a], ids[b]))
        return [x for x in ids if x >= 0]

    def learn(self, data: np.ndarray, hashes: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Add the ids of new pieces to the cache, and return the pieces' numbers in it."""
        short = sizes <= LONG_PIECE
        numbers = np.empty(len(starts), np.int64)
        numbers[np.argsort(~short, kind="stable")] = len(self.starts) + np.arange(len(starts))
        ids, counts = self.merge(data, starts[short], sizes[short])
        long_ids = [self.merge_long(data[start : start + size].tobytes()) for start, size in zip(starts[~short].tolist(), sizes[~short].tolist())]
        counts = np.concatenate([counts, np.array([len(x) for x in long_ids], np.int64)])
        self.known.update(zip(hashes.tolist(), numbers.tolist()))
        self.starts = np.concatenate([self.starts, len(self.ids) + np.cumsum(counts) - counts])
        self.counts = np.concatenate([self.counts, counts])
        self.ids = np.concatenate([self.ids, ids, *(np.array(x, np.int32) for x in long_ids)])
        return numbers

    def encode(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Ids of consecutive texts, and where those of each begin."""
        data, bounds = texts.data, np.zeros(len(texts.offsets), np.int64)
        if not len(data):
            return np.zeros(0, np.int32), bounds
        leads = np.flatnonzero((data & 0xC0) != 0x80)
        codes = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32)
        firsts = np.searchsorted(leads, texts.offsets[:-1][np.diff(texts.offsets) > 0])
        starts = leads[piece_starts(codes, firsts)]
        sizes = np.diff(np.append(starts, len(data)))
        hashes = mixed(np.add.reduceat(BYTE_HASHES[data] * powers(BASE, len(data)), starts) * powers(INVERSE, len(data))[starts])
        distinct, first, which = np.unique(hashes, return_index=True, return_inverse=True)
        if len(self.known) > CACHED_PIECES:
            self.forget()
        pieces = np.fromiter((self.known.get(key, -1) for key in distinct.tolist()), np.int64, len(distinct))
        new = np.flatnonzero(pieces < 0)
        if len(new):
            pieces[new] = self.learn(data, distinct[new], starts[first[new]], sizes[first[new]])
        pieces = pieces[which]
        counts = self.counts[pieces]
        ends = np.append(0, np.cumsum(counts))
        bounds = ends[np.searchsorted(starts, texts.offsets)]
        return self.ids[ranges(self.starts[pieces], counts)], bounds


@lru_cache(maxsize=1)
def encoder(ranks: bytes) -> Encoder:
    """The encoder of a vocabulary, kept between the tasks of one Python process."""
    return Encoder(ranks)


def packed(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """A binary column with the bytes of each range of values."""
    offsets = bounds * values.itemsize
    if not len(values):
        return pa.array([b""] * (len(bounds) - 1), pa.binary())
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(np.ascontiguousarray(values))])


def read_ranks(tokenizer: str | None = None) -> bytes:
    """The vocabulary file: its own path, or a folder that holds it (by default ``TOKENIZER_DIR``)."""
    path = tokenizer or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(path, RANKS_FILE) if os.path.isdir(path) else path, "rb") as file:
        return file.read()


def encode_texts(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", tokenizer: str | None = None) -> DataFrame:
    """Encode whole texts, without special tokens.

    Returns for every row ``id``, ``ids`` (token ids as little-endian 32-bit integers, one after
    the other) and ``ends`` (in the same form, the byte of the text at which each token ends).
    Null counts as an empty text. Other columns are not read. The vocabulary file is read once,
    where the job is started.
    """
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    return encoded(texts, tokenizer)


def encoded(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Encode ``text`` and carry ``id``, of any type, along."""
    ranks = docs.sparkSession.sparkContext.broadcast(read_ranks(tokenizer))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = encoder(ranks.value)
        for batch in batches:
            for texts in text_slices(batch.column(1)):
                ids, bounds = coder.encode(texts)
                ends = np.cumsum(coder.token_sizes[ids])
                ends = (ends - np.repeat(texts.offsets[:-1], np.diff(bounds))).astype(np.int32)
                rows = batch.column(0).slice(texts.first, len(bounds) - 1)
                yield pa.RecordBatch.from_arrays([rows, packed(ids, bounds), packed(ends, bounds)], ["id", "ids", "ends"])

    kind = docs.schema["id"].dataType.simpleString()
    return docs.select("id", "text").mapInArrow(encode, f"id {kind}, ids binary, ends binary")


def decode_texts(encoded: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Turn ``ids`` and ``ends``, as :func:`encode_texts` returns them, back into UTF-8 bytes.

    Returns the same rows with the bytes as ``data``.
    """
    ranks = encoded.sparkSession.sparkContext.broadcast(read_ranks(tokenizer))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = encoder(ranks.value)
        for batch in batches:
            for first in range(0, len(batch), 256):
                part = batch.slice(first, 256)
                ids = [np.frombuffer(x, "<i4") for x in part.column("ids").to_pylist()]
                ends = [np.frombuffer(x, "<i4") for x in part.column("ends").to_pylist()]
                flat = np.concatenate(ids)
                sizes = np.concatenate([np.diff(x, prepend=0) for x in ends])
                data = coder.token_bytes[ranges(coder.token_starts[flat], sizes)]
                bounds = np.cumsum([0, *(int(x[-1]) if len(x) else 0 for x in ends)])
                yield pa.RecordBatch.from_arrays([*part.columns, packed(data, bounds)], ["id", "ids", "ends", "data"])

    return encoded.select("id", "ids", "ends").mapInArrow(decode, "id long, ids binary, ends binary, data binary")


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Token count of every document, with digests of its ids and of the text decoded from them."""
    return decode_texts(encode_texts(read(spark, folder, "documents"))).select(
        F.col("id").alias("doc_id"), (F.length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("data", 256).alias("decoded_sha256"))


def tokenized(docs: DataFrame) -> DataFrame:
    """The documents with ``token_ids`` and their number, ``n_tokens``, in place of the text.

    All other columns stay as they are, whatever their names, and so do repeated rows and rows without an id.
    A null or empty text has no tokens.
    """
    kept = docs.drop("token_ids", "n_tokens")
    found = encoded(kept.select(packed_columns(kept, "text").alias("id"), "text"))
    names = kept.drop("text").columns
    return found.select(*unpacked_columns(kept, "id"), F.col("ids").alias("token_ids"),
                        (F.length("ids") / 4).cast("long").alias("n_tokens")).select(
        *map(quoted, names), "token_ids", "n_tokens")
