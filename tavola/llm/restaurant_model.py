"""How likely a text is under a hierarchical Pitman-Yor language model of words.

A word is predicted from the word before it. In the model's picture, every word is a restaurant whose
customers are the words that followed it; customers sit at tables that serve one word. Each table sends one
customer to the parent restaurant, which all share and which stands for words whatever came before. Seats are
drawn by Gibbs sampling: given all the others, the number of tables that serve a word is drawn anew, again and
again, and predictions are averaged over the last draws.

Common words make up a thousandth of all words each, so there are a thousand at most: their counts fit every task,
and their occurrences after each other stay with their documents. All other occurrences are dealt out by word, so
that all that is known of a rare word is in one shard, where its seats are drawn; a common word after a rare one goes
to the shard of the rare one. Only totals travel between sweeps.

The restaurants of common words have a discount, so new tables depend on all tables they have. Those of rare words
have discount zero and share one strength, which is fitted to their tables. Their predictions then are a part that
the shard of the next word knows, over their number of customers, which is how often their own word occurs and known
in its own shard.
"""

from __future__ import annotations

import functools
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tavola.llm.tables import read
from tavola.llm.words import find_words, mixed, text_slices
from tavola.session import checkpointed

COMMON_SHARE = 1000
SHARD_TOKENS = 3_000_000
SLICE_BYTES = 8 << 20
SLICE_ROWS = 1 << 15
END = np.uint64(1)
STRENGTH = 1.0
ROUNDS = 3
SWEEPS, AVERAGED = 6, 3
EXACT_SEATS = 64
NO_ID = -(1 << 63)
# Contexts are numbers of common words, except for these: a rare word before a rare one, and (plus the number of the
# common word that follows) a rare word before a common one.
RARE, NEXT = (1 << 16) - 1, 1 << 15
PARTNER_BYTES = 6
STRENGTHS = 2.0 ** np.arange(-4, 31)

SHARDS = ("words binary, spread binary, contexts binary, learned binary, uses binary, docs binary, keys binary, "
          "slices binary, heads binary")


class Pairs(NamedTuple):
    """Words with the contexts they occurred in: ``word`` (its place in ``words``), ``context`` and how often
    the learning texts have the pair. Each rare word before it has a pair of its own, with context ``RARE``. The
    context after the last common one stands for customers that tables elsewhere have sent to the parent."""

    words: np.ndarray
    word: np.ndarray
    context: np.ndarray
    count: np.ndarray


class Totals(NamedTuple):
    """What all shards need to know: customers and tables of each restaurant, customers and tables of the parent,
    distinct words, and the discounts of the restaurants and the parent; then the strength of the restaurants of rare
    words, and the chance of every common word in the parent, for shards where these are the last of all words."""

    customers: np.ndarray
    tables: np.ndarray
    parent: tuple[float, float]
    distinct: int
    discounts: tuple[float, float]
    strength: float = STRENGTH
    chances: np.ndarray = np.zeros(0)


def common_words(docs: DataFrame) -> tuple[np.ndarray, int]:
    """Words that make up a thousandth of all words, and the number of all words. A word counts where it
    reaches that share of a slice of texts, so rare words never leave their task."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in text_slices(batch.column(0), SLICE_BYTES):
                hashes, n = np.unique(find_words(texts, lower=True).hashes, return_counts=True)
                total = int(n.sum()) + len(texts.offsets) - 1
                often = n * COMMON_SHARE >= total
                yield pa.record_batch({"word": np.concatenate([[0], hashes[often].view(np.int64)]),
                                       "n": np.concatenate([[total], n[often]])})

    counts = docs.select("text").mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))
    counts = checkpointed(counts)
    total = counts.filter("word = 0").agg(F.sum("n")).first()[0] or 0
    common = [r.word for r in counts.filter((F.col("word") != 0) & (F.col("n") * COMMON_SHARE >= total)).collect()]
    return np.unique(np.append(np.array(common, np.int64).view(np.uint64), END)), total


def dealt_words(docs: DataFrame, common: np.ndarray, shards: int) -> DataFrame:
    """Every occurrence of a word with its context and document, dealt to the shard of the word, or of the word
    before it if only that is rare; if both are common, to a shard of their slice of texts. One row holds what a
    slice has for a shard."""
    schema = ("shard long, first long, words binary, sizes binary, contexts binary, partners binary, rows binary, "
              "heads binary")
    start = len(common)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin in range(0, batch.num_rows, SLICE_ROWS):
                part = batch.slice(begin, SLICE_ROWS)
                keys, ids, learn = (part.column(k).to_numpy(zero_copy_only=False) for k in range(3))
                for texts in text_slices(part.column(3), SLICE_BYTES):
                    words = find_words(texts, lower=True)
                    lengths = np.diff(words.bounds) + 1
                    chosen = slice(texts.first, texts.first + len(lengths))
                    hashes = np.insert(words.hashes, words.bounds[1:], END)
                    place = np.minimum(np.searchsorted(common, hashes), start - 1)
                    number = np.where(common[place] == hashes, place, RARE)
                    context, partner = np.roll(number, 1), np.roll(hashes, 1)
                    context[np.cumsum(lengths) - lengths] = start
                    follows = (context == RARE) & (number != RARE)
                    stays = (context != RARE) & (number != RARE)
                    context = np.where(follows, NEXT + number, context).astype(np.uint16)
                    hashes = np.where(follows, partner, hashes)
                    row = np.repeat(np.arange(len(lengths)) * 2 + learn[chosen], lengths).astype(np.uint16)
                    heads = np.stack([keys[chosen], ids[chosen], lengths, learn[chosen]], 1).astype(np.int64)
                    first = int(keys[texts.first])
                    yield pa.RecordBatch.from_pylist(
                        [packed(-1 - int(mixed(np.uint64(first)) % np.uint64(shards)), first, hashes, context, partner, row, stays, heads)]
                        + by_shard(first, hashes, context, partner, row, ~stays), rows_schema)

    def by_shard(first, hashes, context, partner, row, chosen) -> list[dict]:
        shard = (hashes >> np.uint64(32)) * np.uint64(shards) >> np.uint64(32)
        found = np.flatnonzero(chosen)
        found = found[np.argsort(hashes[found])]
        edges = np.flatnonzero(np.diff(shard[found])) + 1
        return [packed(int(shard[k[0]]), first, hashes, context, partner, row, k, np.zeros(0, np.int64))
                for k in np.split(found, edges) if len(k)]

    def packed(shard, first, hashes, context, partner, row, chosen, heads) -> dict:
        h, c, p, r = hashes[chosen], context[chosen], partner[chosen], row[chosen]
        order = np.argsort(h, kind="stable")
        partners = p[order][c[order] == RARE].view(np.uint8).reshape(-1, 8)[:, :PARTNER_BYTES]
        words, sizes = np.unique(h, return_counts=True)
        return {"shard": shard, "first": first, "words": words.tobytes(), "sizes": sizes.astype(np.uint32).tobytes(),
                "contexts": c[order].tobytes(), "partners": partners.tobytes(), "rows": r[order].tobytes(), "heads": heads.tobytes()}

    rows_schema = pa.schema([("shard", pa.int64()), ("first", pa.int64())] + [
        (name, pa.binary()) for name in ("words", "sizes", "contexts", "partners", "rows", "heads")])
    return docs.select("key", "id", F.col("learn").cast("int"), "text").mapInArrow(deal, schema)


def merged(rows: pa.Table) -> pa.Table:
    """All occurrences of one shard as one row: its pairs of word and context, how often each occurs in learning
    texts and in all, and the documents of all occurrences, in the order of the pairs."""
    def column(name: str, kind: type) -> list[np.ndarray]:
        return [np.frombuffer(cell.as_buffer(), kind) for cell in rows.column(name)]

    row, first = np.concatenate(column("rows", np.uint16)), rows.column("first").to_numpy()
    learn = (row & 1).astype(np.uint8)
    keys, docs = np.unique(np.repeat(first, [len(r) for r in column("rows", np.uint16)]) + (row >> 1), return_inverse=True)
    docs = docs.astype(np.uint32)
    context = np.concatenate(column("contexts", np.uint16)).astype(np.uint64)
    partners = np.concatenate(column("partners", np.uint8)).reshape(-1, PARTNER_BYTES)
    context[context == RARE] |= np.pad(partners, ((0, 0), (8 - PARTNER_BYTES, 0))).view(np.uint64)[:, 0]
    del row, partners
    words = np.repeat(np.concatenate(column("words", np.uint64)), np.concatenate(column("sizes", np.uint32)))
    order = np.lexsort((context, words))
    words, docs, learn = words[order], docs[order], learn[order]
    context = context[order]
    del order
    changes = (words[1:] != words[:-1]) | (context[1:] != context[:-1])
    new = np.flatnonzero(np.append(True, changes)[: len(words)])
    distinct, spread = np.unique(words[new], return_counts=True)
    uses = np.diff(np.append(new, len(words)))
    cells = {"words": distinct, "spread": spread.astype(np.uint32), "contexts": context[new].astype(np.uint16),
             "learned": np.add.reduceat(learn, new, dtype=np.uint32), "uses": uses.astype(np.uint32),
             "docs": docs, "keys": keys, "slices": np.unique(first), "heads": np.concatenate(column("heads", np.int64))}
    return pa.table({name: pa.array([value.tobytes()], pa.binary()) for name, value in cells.items()})


def pairs_of(cells: dict) -> Pairs:
    words, spread = np.frombuffer(cells["words"], np.uint64), np.frombuffer(cells["spread"], np.uint32)
    return Pairs(words, np.repeat(np.arange(len(words)), spread), np.frombuffer(cells["contexts"], np.uint16),
                 np.frombuffer(cells["learned"], np.uint32).astype(np.int64))


def shard_pairs(cells: dict, common: np.ndarray) -> Pairs:
    """Pairs of a shard's words, followed by those of common words after these."""
    pairs = pairs_of(cells)
    follows = (pairs.context >= NEXT) & (pairs.context != RARE)
    word = np.where(follows, len(pairs.words) + pairs.context.astype(np.int64) - NEXT, pairs.word)
    return Pairs(np.append(pairs.words, common), word, np.where(follows, RARE, pairs.context), pairs.count)


@functools.lru_cache(maxsize=4)
def seatings(discount: float) -> np.ndarray:
    """Logarithm of the weight of all ways to seat n customers at t tables (generalised Stirling numbers)."""
    ways = np.full((EXACT_SEATS + 1, EXACT_SEATS + 1), -np.inf)
    ways[1, 1] = 0
    tables = np.arange(1, EXACT_SEATS + 1)
    with np.errstate(divide="ignore"):
        for n in range(1, EXACT_SEATS):
            join = np.log(np.maximum(n - tables * discount, 0))
            ways[n + 1, 1:] = np.logaddexp(ways[n, :-1], np.where(tables <= n, ways[n, 1:] + join, -np.inf))
    return ways


def drawn_tables(customers: np.ndarray, new: np.ndarray, discount: float, rng: np.random.Generator) -> np.ndarray:
    """Draw at how many tables customers of one dish sit; ``new`` is the weight of opening a table.

    Up to ``EXACT_SEATS`` customers the draw is exact. Further ones are seated in groups of an eighth of those
    already there, within which the chance of a new table stays the same.
    """
    tables = np.minimum(customers, 1)
    ways, seated = seatings(discount), np.minimum(customers, EXACT_SEATS)
    for n in np.unique(seated[seated > 1]):
        same = np.flatnonzero(seated == n)
        weight = np.log(new[same])[:, None] * np.arange(1, n + 1) + ways[n, 1 : n + 1]
        sums = np.cumsum(np.exp(weight - weight.max(1, keepdims=True)), axis=1)
        tables[same] = 1 + (sums < rng.random(len(same))[:, None] * sums[:, -1:]).sum(1)
    waiting, n = np.flatnonzero(customers > EXACT_SEATS), EXACT_SEATS
    while len(waiting):
        group = np.minimum(n // 8, customers[waiting] - n)
        chance = new[waiting] / (new[waiting] + n - discount * tables[waiting])
        tables[waiting] += rng.binomial(group, chance)
        n += n // 8
        waiting = waiting[customers[waiting] > n]
    return tables


def sampled(pairs: Pairs, totals: Totals) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Mean tables per pair, and mean customers and tables per word in the parent restaurant, over the last
    sweeps. ``totals`` stand for all that sit in other shards. The same words get the same draws again."""
    seed = int(np.bitwise_xor.reduce(pairs.words))
    rng, (low, high) = np.random.default_rng(seed), totals.discounts
    own, rare = pairs.context < len(totals.customers), pairs.context == RARE
    base = (STRENGTH + high * totals.parent[1]) / (totals.distinct + 1)
    drawn = (own | rare) & (pairs.count > 1)
    straight = np.bincount(pairs.word, np.where(drawn, 0, pairs.count), len(pairs.words)).astype(np.int64)
    word, count, own = pairs.word[drawn], pairs.count[drawn], own[drawn]
    opening = np.full(len(word), totals.strength)
    opening[own] = STRENGTH + low * totals.tables[pairs.context[drawn][own]]
    known = len(pairs.words) - len(totals.chances)
    common = np.flatnonzero(word >= known)
    tables, sums = np.minimum(count, 1), [0.0, 0.0, 0.0]
    for sweep in range(SWEEPS):
        guests = straight + np.bincount(word, tables, len(pairs.words)).astype(np.int64)
        served = drawn_tables(guests, np.full(len(guests), base), high, rng)
        others = guests[word] - tables
        keep = 1 - high * served[word] / np.maximum(guests[word], 1)
        chance = (others * keep + base) / (totals.parent[0] + STRENGTH)
        chance[common] = totals.chances[word[common] - known]
        for part, less in ((own, low), (~own, 0.0)):
            tables[part] = drawn_tables(count[part], (opening * chance)[part], less, rng)
        if sweep >= SWEEPS - AVERAGED:
            guests = straight + np.bincount(word, tables, len(pairs.words)).astype(np.int64)
            served = np.minimum(served, guests)
            sums = [a + b / AVERAGED for a, b in zip(sums, (tables, guests, served))]
    mean = np.where((pairs.context < len(totals.customers)) | rare, np.minimum(pairs.count, 1), 0.0)
    mean[drawn] = sums[0]
    return mean, sums[1], sums[2]


def parent_chances(guests: np.ndarray, served: np.ndarray, before: Totals, after: Totals) -> np.ndarray:
    """Probability of words whatever came before."""
    high = before.discounts[1]
    base = (STRENGTH + high * after.parent[1]) / (after.distinct + 1)
    return (guests - high * served + base) / (after.parent[0] + STRENGTH)


def likelihoods(pairs: Pairs, before: Totals, after: Totals) -> np.ndarray:
    """Probability of every pair's word after its context; after rare words, times their customers and strength.
    Totals ``after`` the last sweeps make the probabilities of all words after a context add up to one."""
    tables, guests, served = sampled(pairs, before)
    low = before.discounts[0]
    parent = parent_chances(guests, served, before, after)
    parent[len(parent) - len(after.chances) :] = after.chances
    parent = parent[pairs.word]
    own = pairs.context < len(after.customers)
    context = np.where(own, pairs.context, 0)
    whole = after.customers[context] + STRENGTH
    mixed = (pairs.count - low * tables + (STRENGTH + low * after.tables[context]) * parent) / whole
    return np.where(own, mixed, np.where(pairs.context == RARE, pairs.count + after.strength * parent, parent))


def seat_sums(pairs: Pairs, totals: Totals) -> np.ndarray:
    """Tables per restaurant after drawing seats, then customers and tables of the parent."""
    tables, guests, served = sampled(pairs, totals)
    own, restaurants = pairs.context < len(totals.customers), len(totals.customers)
    return np.append(np.bincount(pairs.context[own], tables[own], restaurants), [guests.sum(), served.sum()])


def shard_seat_sums(pairs: Pairs, totals: Totals) -> np.ndarray:
    """``seat_sums`` of a shard's own words, then tables that serve each common word after rare ones, and all tables
    of rare words' restaurants."""
    tables, guests, served = sampled(pairs, totals)
    own, restaurants = pairs.context < len(totals.customers), len(totals.customers)
    known = len(pairs.words) - len(totals.chances)
    return np.concatenate([np.bincount(pairs.context[own], tables[own], restaurants),
                           [guests[:known].sum(), served[:known].sum()], guests[known:], [tables[~own].sum()]])


def summed(shards: DataFrame, common: np.ndarray, count: Callable, given: object) -> np.ndarray | int:
    """Sum of the vectors that ``count`` makes of every shard's pairs; their length doesn't grow with the data."""

    def vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            total = sum(count(shard_pairs(batch.slice(k, 1).to_pylist()[0], common), given)
                        for k in range(batch.num_rows))
            yield pa.record_batch({"place": np.arange(len(total)), "value": np.asarray(total, float)})

    columns = shards.select("words", "spread", "contexts", "learned")
    rows = columns.mapInArrow(vectors, "place long, value double").groupBy("place").agg(F.sum("value")).collect()
    return np.array([value for _, value in sorted(map(tuple, rows))]) if rows else 0


def once_and_twice(pairs: Pairs, restaurants: int) -> np.ndarray:
    """Counts that don't change: customers per restaurant and of none, distinct words, and how many pairs and how
    many words occur once and twice."""
    of_word = np.bincount(pairs.word, pairs.count, len(pairs.words))
    own = pairs.context < restaurants
    return np.concatenate([
        np.bincount(np.where(own, pairs.context, restaurants), pairs.count, restaurants + 1), [(of_word > 0).sum()],
        [(pairs.count[own] == n).sum() for n in (1, 2)], [(of_word == n).sum() for n in (1, 2)]])


def shard_counts(pairs: Pairs, restaurants: int) -> np.ndarray:
    """``once_and_twice`` of a shard's own words, then how often each common word follows rare ones, how many pairs have
    a rare word first, and how many tables the restaurants of rare words would have with each of ``STRENGTHS``."""
    known = len(pairs.words) - restaurants + 1
    mine = pairs.word < known
    of_word = np.bincount(pairs.word, pairs.count, len(pairs.words))
    own = Pairs(pairs.words[:known], *(column[mine] for column in pairs[1:]))
    sizes, n = np.unique(of_word[:known], return_counts=True)
    sizes, n = sizes[sizes > 0], n[sizes > 0]
    tables = [((1 + s * np.log1p((sizes - 1) / (s + 0.5))) * n).sum() for s in STRENGTHS]
    opened = ((pairs.context == RARE) & (pairs.count > 0)).sum()
    return np.concatenate([once_and_twice(own, restaurants), of_word[known:], [opened], tables])


def fitted_strength(opened: float, expected: np.ndarray) -> float:
    """The strength with which as many tables are expected as were opened. One more restaurant, with two customers at
    one and a half tables, decides where no other has a second customer."""
    return float(np.interp(opened + 1.5, expected + 1 + STRENGTHS / (STRENGTHS + 1), STRENGTHS))


def discount(once: float, twice: float) -> float:
    return float(np.clip(once / max(once + 2 * twice, 1), 0.1, 0.95))


def text_likelihoods(docs: DataFrame, learn: Column, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Logarithm (base 10) of the probability of every text under a model of the texts for which ``learn`` holds.

    Texts are words in lower case (A to Z), split at ASCII white space, and one end. Returns ``doc_id``,
    ``held_out`` (not learned from), ``n_tokens``, ``n_known`` (tokens that occur in learning texts),
    ``train_tokens``, ``base_score`` (each token by its smoothed share alone) and ``score``. Null and blank texts are
    an end only. Ids must be whole numbers; documents without one are learned from if ``learn`` holds, and left out
    of the result. Repeated rows count each. With no text to learn from, all words are equally unlikely.
    """
    docs = docs.select(F.monotonically_increasing_id().alias("key"), F.col(doc_id).cast("long").alias("id"),
                       F.coalesce(learn, F.lit(False)).alias("learn"), F.col(text).alias("text"))
    docs = docs.withColumn("learn", F.col("learn").cast("int")).withColumn("id", F.coalesce("id", F.lit(NO_ID)))
    common, total = common_words(docs)
    shards = max(1, -(-total // SHARD_TOKENS))
    table = checkpointed(dealt_words(docs, common, shards).groupBy("shard").applyInArrow(merged, SHARDS))
    often, seldom = table.filter(F.length("heads") > 0), table.filter(F.length("heads") == 0)
    restaurants = len(common) + 1

    sizes = np.cumsum([restaurants + 6, len(common), 1, len(STRENGTHS)])
    counts = np.zeros(sizes[-1]) + summed(seldom, common, shard_counts, restaurants)
    counts, after_rare, (opened,), expected = np.split(counts, sizes[:-1])
    top = with_guests(common_pairs(often, common), after_rare)
    of_common = np.bincount(top.word, top.count, len(common))
    fixed = once_and_twice(top, restaurants) + counts
    customers, (distinct, *n) = fixed[:restaurants], fixed[restaurants + 1 :]
    learned = int(fixed[: restaurants + 1].sum())
    after = Totals(customers, customers / 2, (learned / 2, distinct), int(distinct), (discount(*n[:2]), discount(*n[2:])),
                   fitted_strength(opened, expected), of_common / max(learned, 1))
    for _ in range(ROUNDS):
        before = after
        sums = np.zeros(restaurants + len(common) + 3) + summed(seldom, common, shard_seat_sums, before)
        sums, guests, (opened,) = np.split(sums, [restaurants + 2, restaurants + 2 + len(common)])
        top, alone = with_guests(top, guests), before._replace(chances=np.zeros(0))
        sums = sums + seat_sums(top, alone)
        after = before._replace(tables=sums[:-2], parent=(sums[-2], sums[-1]),
                                strength=fitted_strength(opened, expected))
        after = after._replace(chances=parent_chances(*sampled(top, alone)[1:], before, after))
    parts = slice_parts(table, top, of_common, before, after, learned)
    scores = parts.groupBy("slice").applyInArrow(
        document_sums, "doc_id long, held_out boolean, n_tokens long, n_known long, base_score double, score double")
    return scores.filter(F.col("doc_id") != NO_ID).select(
        "doc_id", "held_out", "n_tokens", "n_known", F.lit(learned).cast("long").alias("train_tokens"), "base_score", "score")


def common_pairs(often: DataFrame, common: np.ndarray) -> Pairs:
    """Every common word with every context, and how often learning texts have them: a million at most."""
    contexts = len(common) + 2

    def cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for pairs in map(pairs_of, batch.to_pylist()):
                place = np.searchsorted(common, pairs.words)[pairs.word] * contexts + pairs.context
                yield pa.record_batch({"cell": place, "n": pairs.count})

    rows = often.select("words", "spread", "contexts", "learned").mapInArrow(cells, "cell long, n long")
    found = np.array([tuple(r) for r in rows.groupBy("cell").agg(F.sum("n")).collect()], np.int64).reshape(-1, 2)
    count = np.zeros(len(common) * contexts, np.int64)
    count[found[:, 0]] = found[:, 1]
    return Pairs(common, np.repeat(np.arange(len(common)), contexts), np.tile(np.arange(contexts), len(common)), count)


def with_guests(top: Pairs, guests: np.ndarray) -> Pairs:
    """The pairs of common words, with the customers that rare words' restaurants send to the parent for each."""
    count = top.count.reshape(len(guests), -1).copy()
    count[:, -1] = np.rint(guests)
    return top._replace(count=count.ravel())


def slice_parts(table: DataFrame, top: Pairs, of_common: np.ndarray, before: Totals, after: Totals, learned: int) -> DataFrame:
    """What every shard adds to the scores of its documents, one row for each slice of texts it has words of."""
    contexts = len(top.words) + 2
    top_chance = likelihoods(top, before._replace(chances=np.zeros(0)), after._replace(chances=np.zeros(0)))

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for cells in (batch.slice(k, 1).to_pylist()[0] for batch in batches for k in range(batch.num_rows)):
            pairs, heads = pairs_of(cells), np.frombuffer(cells["heads"], np.int64).reshape(-1, 4)
            uses, docs, keys, slices = (np.frombuffer(cells[name], kind) for name, kind in (
                ("uses", np.uint32), ("docs", np.uint32), ("keys", np.int64), ("slices", np.int64)))
            if len(heads):
                word = np.searchsorted(top.words, pairs.words)
                of_word, chance = of_common[word], top_chance[word[pairs.word] * contexts + pairs.context]
            else:
                known, pairs = len(pairs.words), shard_pairs(cells, top.words)
                of_word = np.bincount(pairs.word, pairs.count, len(pairs.words))
                chance = likelihoods(pairs, before, after)
                # A rare word's restaurant has as many customers as the word has occurrences.
                chance /= np.where(pairs.word < known, of_word[pairs.word] + after.strength, 1)
                of_word[known:] = of_common
            base = np.log10((of_word + 0.1) / (learned + 0.1 * (after.distinct + 1)))[pairs.word]
            values = (of_word[pairs.word] > 0, base, np.log10(chance))
            sums = np.stack([np.bincount(docs, np.repeat(value, uses), len(keys)) for value in values])
            heads = heads[np.argsort(heads[:, 0])]
            edges, head_edges = (np.append(np.searchsorted(k, slices), len(k)) for k in (keys, heads[:, 0]))
            yield pa.record_batch({
                "slice": slices, "keys": [keys[a:b].tobytes() for a, b in zip(edges, edges[1:])],
                "sums": [sums[:, a:b].tobytes() for a, b in zip(edges, edges[1:])],
                "heads": [heads[a:b].tobytes() for a, b in zip(head_edges, head_edges[1:])]})

    return table.mapInArrow(add_up, "slice long, keys binary, sums binary, heads binary")


def document_sums(parts: pa.Table) -> pa.Table:
    """Scores of the documents in one slice of texts."""
    heads = np.concatenate([np.frombuffer(x.as_buffer(), np.int64) for x in parts.column("heads")]).reshape(-1, 4)
    heads = heads[np.argsort(heads[:, 0])]
    sums = np.zeros((3, len(heads)))
    for keys, values in zip(parts.column("keys"), parts.column("sums")):
        keys = np.frombuffer(keys.as_buffer(), np.int64)
        sums[:, np.searchsorted(heads[:, 0], keys)] += np.frombuffer(values.as_buffer()).reshape(3, -1)
    return pa.table({"doc_id": heads[:, 1], "held_out": heads[:, 3] == 0, "n_tokens": heads[:, 2],
                     "n_known": sums[0].astype(np.int64), "base_score": sums[1], "score": sums[2]})


def document_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """Likelihood of every document under a model learned from nine tenths of them."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 10 == 0
    return text_likelihoods(read(spark, folder, "documents"), ~held_out)
