"""Search for benchmark items that share openings or are very short; all texts are invented."""

import random
import time

import pyarrow as pa

from tavola.llm.decontamination import Items, find_benchmark_items
from tavola.llm.words import text_slices

OPENING = "which of the following statements is true about"


def found(items, texts):
    index = Items(list(range(len(items))), items)
    part = next(text_slices(pa.array(texts, pa.string()), 1 << 30))
    return {(int(r), int(i), int(e)) for rows in index.search(part) for r, i, e, _ in zip(*rows)}


def sentence(rng, n):
    return " ".join("".join(rng.choices("abcdefghij", k=rng.randint(3, 8))) for _ in range(n))


def test_thousands_of_items_with_one_opening():
    rng = random.Random(1)
    items = [f"{OPENING} {sentence(rng, 20)}" for _ in range(5000)]
    edited = items[7].replace("which", "Which").replace("true", "untrue")
    text = " ".join([f"{OPENING} {sentence(rng, 4)}" for _ in range(13_000)])
    begin = time.monotonic()
    assert {(r, i) for r, i, _ in found(items, [text, f"{text} {items[4]}", f"so {edited} end"])} == {(1, 4), (2, 7)}
    assert time.monotonic() - begin < 60


def edits(item, text):
    """Fewest edits that turn ``item`` into a part of ``text``."""
    row = [0] * (len(text) + 1)
    for k, a in enumerate(item):
        new = [k + 1]
        for j, b in enumerate(text):
            new.append(min(row[j] + (a != b), row[j + 1] + 1, new[j] + 1))
        row = new
    return min(row)


def test_edited_items_against_plain_alignment():
    rng = random.Random(2)
    items = [f"{OPENING} {sentence(rng, 8)}" for _ in range(40)]
    texts = []
    for item in items:
        text = list(item)
        for _ in range(rng.randrange(14)):
            at = rng.randrange(len(text))
            text[at : at + 1] = rng.choice([[], ["x"], [text[at], "y"]])
        texts.append(f"{sentence(rng, 3)} {''.join(text)} {sentence(rng, 3)}")
    budgets = [min(len(i) * 8 // 100, (len(i) - 10) // 10) for i in items]
    plain = {(t, i, n) for t, text in enumerate(texts) for i, item in enumerate(items)
             if (n := edits(item, " ".join(text.split()))) <= budgets[i]}
    assert found(items, texts) == plain and 10 < len(plain) < 40


def test_short_items_are_found_as_whole_words(spark):
    items = spark.createDataFrame([(1, "Yes"), (2, "42 cm"), (3, ""), (4, None), (5, "ñ")], "item_id long, text string")
    docs = spark.createDataFrame([(1, "yesterday"), (2, "oh YES"), (3, "it is 42\n cm"), (4, "142 cm"), (5, "ye"),
                                  (6, "s"), (7, None), (8, "yes yes 42 cm"), (9, "ñ"), (10, "")], "doc_id long, text string")
    rows = find_benchmark_items(docs.coalesce(1), items).collect()
    assert {(r.id, r.item_id, r.edits) for r in rows} == {(2, 1, 0), (3, 2, 0), (8, 1, 0), (8, 2, 0), (9, 5, 0)}
    assert find_benchmark_items(docs.limit(0), items).count() == 0
