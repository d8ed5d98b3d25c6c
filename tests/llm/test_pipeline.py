"""The whole corpus pipeline on a small folder with odd rows; all texts are invented for the tests."""

import random

import pyarrow as pa
import pyarrow.parquet as pq

import corpus_pipeline

WORDS = {"en": "the of and river stone morning walked under bright quiet market seven".split(),
         "de": "der die und wasser straße morgen ging unter hell ruhig markt sieben".split()}


def prose(rng, lang, n):
    return " ".join(rng.choice(WORDS[lang]) + rng.choice(["", "", "s", "er", "ing"]) for _ in range(n))


def corpus():
    rng = random.Random(8)
    rows = [(k, prose(rng, lang, 90), lang, f"s{k % 3}") for k, lang in enumerate(["en", "de"] * 30)]
    passage = prose(rng, "en", 60)
    item = prose(rng, "en", 30)
    rows += [(100, rows[0][1], "en", "s1"),                                     # a copy of document 0
             (101, prose(rng, "en", 80) + " " + passage, "en", "s1"),
             (102, passage + " " + prose(rng, "en", 80), "en", "s2"),           # shares a passage with 101
             (103, prose(rng, "en", 60) + " " + item + " " + prose(rng, "en", 60), "en", "s2"),
             (104, None, "en", "s2"), (105, "", None, None), (106, "12 34 56", "en", "s0"),
             (None, prose(rng, "en", 50), "en", "s0")]
    rows += [rows[2], rows[2], rows[4]]                                         # repeated rows
    return rows, item


def write_tables(folder, rows, item, extra):
    columns = list(zip(*rows)) or [[]] * 4
    table = {"doc_id": pa.array(columns[0], pa.int64()), "text": pa.array(columns[1], pa.string()),
             "lang": pa.array(columns[2], pa.string()), "source": pa.array(columns[3], pa.string()),
             "n_chars": pa.array([len(t or "") for t in columns[1]], pa.int64())}
    table |= {name: pa.array([f"{name}{k}" for k in columns[0]], pa.string()) for name in extra}
    pq.write_table(pa.table(table), f"{folder}/documents.parquet")
    pq.write_table(pa.table({"item_id": pa.array([1], pa.int64()), "text": [item]}), f"{folder}/benchmark.parquet")


def test_pipeline_from_end_to_end(spark, tmp_path):
    rows, item = corpus()
    extra = ["content", "_", "rest", "c0", "ids", "component", "a.b", "key", "hash", "word", "first", "size"]
    write_tables(tmp_path, rows, item, extra)
    result = corpus_pipeline.run(spark, str(tmp_path))
    found = {r.doc_id: r for r in result.collect()}
    assert result.count() == len(found)
    assert set(found) == set(range(60)) | {101, 102}
    assert set(result.columns) == {"doc_id", "lang", "source", "n_chars", "token_ids", "n_tokens", *extra}
    assert all(r[name] == f"{name}{k}" for k, r in found.items() for name in extra)
    assert found[102].n_chars < found[101].n_chars
    assert all(len(r.token_ids) == 4 * r.n_tokens > 0 for r in found.values())


def test_pipeline_on_an_empty_table(spark, tmp_path):
    write_tables(tmp_path, [], "an item of the benchmark that is long enough", [])
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
