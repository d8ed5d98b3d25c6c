"""Search, source comparison and language-model scores against plain versions; all texts are invented."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tavola.llm import lexical_search, restaurant_model, source_divergence

LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
ODD = [None, "", " \n\t", "...", "Ünder Über 東京 x", "a" * 5000, "The the THE", "\x00 nul 7"]


def texts(seed, n, longest=60):
    rng = random.Random(seed)
    words = [f"{a}{b}" for a in ("the", "Ra", "so", "qué", "x9") for b in ("", "ti", "on", "'s", "-", "Ω")]
    weights = [1 / (k + 1) for k in range(len(words))]
    return [" ".join(rng.choices(words, weights, k=rng.randrange(longest))) for _ in range(n)]


def terms(pattern, text):
    return re.findall(pattern, (text or "").translate(LOWER))


def best_documents(items, docs, k):
    pattern = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
    counts = [(i, Counter(terms(pattern, t))) for i, t in docs]
    filled, total = sum(bool(c) for _, c in counts), sum(sum(c.values()) for _, c in counts)
    holding = Counter(t for _, c in counts for t in c)
    for item, text in items:
        scores = []
        for i, c in counts:
            m = 10 + 90 * sum(c.values()) * filled // max(total, 1)
            score = sum(math.floor(1000 * math.log((2 * filled + 2) / (2 * holding[t] + 1)))
                        * (10**9 * c[t] // (1000 * c[t] + 8 * m)) for t in set(terms(pattern, text)) if c[t])
            if score > 0 and i is not None:
                scores.append((-score, i))
        yield from ((item, rank + 1, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:k]))


@pytest.mark.parametrize("at_once", [1000, 5])
def test_search_against_brute_force(spark, monkeypatch, at_once):
    monkeypatch.setattr(lexical_search, "ITEMS_AT_ONCE", at_once)
    monkeypatch.setattr(lexical_search, "CELLS_AT_ONCE", 2000)
    docs = list(enumerate(texts(1, 150) + ODD + texts(1, 30))) + [(None, "the so")]
    items = list(enumerate(texts(2, 12, 20) + [None, "", "zebra", "Über"]))
    found = lexical_search.ranked_documents(
        spark.createDataFrame(items, "item_id long, text string"),
        spark.createDataFrame(docs, "doc_id long, text string").repartition(5), best=4)
    assert sorted(map(tuple, found.collect())) == sorted(best_documents(items, docs, 4))


def test_search_of_empty_tables(spark):
    docs, items = spark.createDataFrame([(1, "x")], "doc_id long, text string"), spark.createDataFrame([("i", "x")], "item_id string, text string")
    assert lexical_search.ranked_documents(items.limit(0), docs).count() == 0
    assert lexical_search.ranked_documents(items, docs.limit(0)).count() == 0


def test_shared_sums_are_whole():
    rng = np.random.default_rng(3)
    items = [rng.choice(40, rng.integers(1, 25), replace=False) for _ in range(30)]
    sums = lexical_search.share_sums(items, 40)
    values = rng.integers(0, 1000, (40, 7))
    assert (lexical_search.item_scores(values, sums) == np.array([values[i].sum(0) for i in items])).all()
    assert sums.levels and len(sums.parts_of) < sum(map(len, items))


def differences(docs, least, best):
    counts, holding = {}, {}
    for text, lang, source in docs:
        c = Counter(terms(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text))
        counts.setdefault((lang or "", source or ""), Counter()).update(c)
        holding.setdefault(lang or "", Counter()).update(c.keys())

    def differ(p, q):
        return (p - q) ** 2 // (p + q)

    for lang, n in holding.items():
        kept = [t for t in n if n[t] >= least]
        groups = {s: c for (l, s), c in counts.items() if l == lang}

        def shares(c):
            return [1 + 10**9 * (c[t] + 2) // (sum(c[u] for u in kept) + 2 * len(kept)) for t in kept]

        whole, p = shares(sum(groups.values(), Counter())), {s: shares(c) for s, c in groups.items()}
        for s in groups:
            pairs = [(-sum(map(differ, p[s], p[o])), o) for o in groups if o != s]
            used = [(-differ(a, b), t) for t, a, b in zip(kept, p[s], whole) if groups[s][t] and a > b]
            for part, rows in (("pair", sorted(pairs)), ("term", sorted(used)[:best])):
                yield from ((lang, s, part, item, -v, k + 1) for k, (v, item) in enumerate(rows))


def test_source_differences_against_brute_force(spark, monkeypatch):
    monkeypatch.setattr(source_divergence, "RUN_TERMS", 100)
    monkeypatch.setattr(source_divergence, "PAIRS_AT_ONCE", 10)
    rng = random.Random(5)
    docs = [(t, rng.choice(["en", "fr", None]), rng.choice(["a", "b", "ç", "", None])) for t in texts(4, 200) + ODD * 2]
    docs += [("rare words only", "xx", "a"), ("others here", "xx", "b"), (None, "yy", "z")]
    rows = spark.createDataFrame(docs, "text string, lang string, source string").repartition(4)
    found = source_divergence.source_differences(rows, least=6, best=3).collect()
    assert sorted(map(tuple, found)) == sorted(differences(docs, 6, 3))
    assert source_divergence.source_differences(rows.limit(0)).count() == 0


def test_likelihoods_of_texts(spark):
    train = texts(6, 400) + ODD
    docs = [(k, t, k % 5 > 0) for k, t in enumerate(train)] + [(None, "the so", True), (3, train[3], True)]
    rows = spark.createDataFrame(docs, "doc_id long, text string, learn boolean").repartition(4)
    found = restaurant_model.text_likelihoods(rows, F.col("learn")).collect()
    split = {k: terms(r"[^\x20\x09-\x0D]+", t) + [0] for k, t, _ in docs if k is not None}
    learned = Counter(w for k, t, learn in docs if learn for w in terms(r"[^\x20\x09-\x0D]+", t) + [0])
    total = sum(learned.values())
    assert sorted(r.doc_id for r in found) == sorted(k for k, _, _ in docs if k is not None)
    for r in found:
        base = sum(math.log10((learned[w] + 0.1) / (total + 0.1 * (len(learned) + 1))) for w in split[r.doc_id])
        assert (r.held_out, r.n_tokens, r.train_tokens) == (r.doc_id % 5 == 0, len(split[r.doc_id]), total)
        assert r.n_known == sum(learned[w] > 0 for w in split[r.doc_id]) and r.base_score == pytest.approx(base)
        assert r.score < 0
    assert restaurant_model.text_likelihoods(rows.limit(0), F.lit(True)).count() == 0


def test_word_order_is_learned(spark):
    rng, text = random.Random(7), []
    following = {w: rng.sample("abcdefghij", 2) for w in "abcdefghij"}
    for _ in range(300):
        words = ["a"]
        while len(words) < 40:
            words.append(rng.choice(following[words[-1]]))
        text.append(" ".join(words))
    docs = spark.createDataFrame(list(enumerate(text)), "doc_id long, text string")
    scores = restaurant_model.text_likelihoods(docs, F.col("doc_id") % 10 > 0).where("held_out").agg(
        F.sum("score") / F.sum("n_tokens"), F.sum("base_score") / F.sum("n_tokens")).first()
    # The first of 41 tokens is certain; after each of 40 words, the text ends once and else goes on with one of two.
    known = (39 * math.log10(39 / 40 / 2) + math.log10(1 / 40)) / 41
    assert scores[0] == pytest.approx(known, abs=0.01) and scores[1] < 2 * known


def test_chances_after_a_word_add_up_to_one():
    rng = np.random.default_rng(2)
    contexts, words = 4, 30
    pairs = restaurant_model.Pairs(np.arange(1, words + 1).astype(np.uint64), np.repeat(np.arange(words), contexts),
                                   np.tile(np.arange(contexts), words), rng.poisson(0.8, words * contexts) ** 3)
    fixed = restaurant_model.once_and_twice(pairs, contexts - 1)
    before = restaurant_model.Totals(fixed[: contexts - 1], fixed[: contexts - 1] / 2, (50.0, 20.0), int(fixed[contexts]), (0.7, 0.5))
    sums = restaurant_model.seat_sums(pairs, before)
    after = before._replace(tables=sums[:-2], parent=(sums[-2], sums[-1]))
    chance = restaurant_model.likelihoods(pairs, before, after)
    unseen = words - int(fixed[contexts])
    base = (1 + 0.5 * after.parent[1]) / (after.distinct + 1) / (after.parent[0] + 1)
    for c in range(contexts):
        # One unknown word stands for all; words without an occurrence count as such.
        share = base if c == contexts - 1 else (1 + 0.7 * after.tables[c]) / (after.customers[c] + 1) * base
        assert chance[pairs.context == c].sum() + (1 - unseen) * share == pytest.approx(1)


def test_word_order_is_learned_after_rare_words_too(spark):
    # Each of 2,000 words is too rare to be a common one, and is always followed by the same word.
    text = [" ".join(f"w{(53 * k + i) % 2000}" for i in range(40)) for k in range(1000)]
    docs = spark.createDataFrame(list(enumerate(text)), "doc_id long, text string")
    found = restaurant_model.text_likelihoods(docs, F.col("doc_id") % 10 > 0).where("held_out").agg(
        F.sum("score") / F.sum("n_tokens"), F.sum("base_score") / F.sum("n_tokens")).first()
    # The first of 41 tokens is one of 1,000; the others are one of two at most, as any word may also be the last.
    assert found[1] < -3 and found[0] > (-math.log10(2000) - 39 * 0.1 - 2) / 41


def test_chances_after_a_rare_word_add_up_to_one():
    rng, words, contexts = np.random.default_rng(3), 30, 3
    after_common, after_rare = rng.poisson(0.8, words * contexts) ** 3, rng.poisson(1, words) ** 2
    pairs = restaurant_model.Pairs(
        np.arange(1, words + 1).astype(np.uint64), np.append(np.repeat(np.arange(words), contexts), np.arange(words)),
        np.append(np.tile(np.arange(contexts), words), np.full(words, restaurant_model.RARE)), np.append(after_common, after_rare))
    fixed = restaurant_model.once_and_twice(pairs, contexts)
    before = restaurant_model.Totals(fixed[:contexts], fixed[:contexts] / 2, (50.0, 20.0), int(fixed[contexts + 1]), (0.7, 0.5), 4.0)
    sums = restaurant_model.seat_sums(pairs, before)
    after = before._replace(tables=sums[:-2], parent=(sums[-2], sums[-1]))
    chance = restaurant_model.likelihoods(pairs, before, after)[-words:] / (after_rare.sum() + 4)
    # One unknown word stands for all; words without an occurrence count as such.
    unknown = 4 / (after_rare.sum() + 4) * (1 + 0.5 * after.parent[1]) / (after.distinct + 1) / (after.parent[0] + 1)
    assert chance.sum() + (1 - words + after.distinct) * unknown == pytest.approx(1)


def test_tables_are_drawn_from_the_exact_distribution():
    rng, new, d = np.random.default_rng(1), 0.8, 0.6
    drawn = restaurant_model.drawn_tables(np.full(60000, 3), np.full(60000, new), d, rng)
    weights = np.array([new * (1 - d) * (2 - d), new**2 * 3 * (1 - d), new**3])
    assert np.bincount(drawn, minlength=4)[1:] / 60000 == pytest.approx(weights / weights.sum(), abs=0.01)
    many = restaurant_model.drawn_tables(np.array([0, 1, 10**9]), np.full(3, new), d, rng)
    assert many[0] == 0 and many[1] == 1 and 1 <= many[2] < 10**7
