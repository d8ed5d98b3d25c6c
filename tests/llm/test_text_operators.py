"""The text operators on small invented tables with nulls, blanks, ties, copies and clashing names."""

import os
import random
import re
from pathlib import Path

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from tavola.llm import (
    byte_pairs, curve_shards, decontamination, languages, licenses, quality_votes,
    repeated_passages, shingle_join, url_filter, vector_links,
)
from tavola.llm.components import components

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def words(seed, n, size=400):
    chosen = random.Random(seed)
    return [f"w{chosen.randrange(size)}" for _ in range(n)]


@pytest.fixture(scope="module")
def texts():
    """Invented texts: copies, near copies, a shared passage, and odd ones."""
    base, passage = words(1, 120), words(2, 60)
    near = base[:60] + ["changed"] + base[61:]
    return [
        None, "", " \n\t ", "one", "ONE", "one two three", " ".join(base), "\n".join(base), " ".join(near), " ".join(near).upper(),
        " ".join(words(3, 40) + passage + words(4, 30)), " ".join(words(5, 200) + passage), " ".join(passage), "é ñ 中文\x0bb c d e f'll 12's!!",
        "same " * 300, "a" * 5000, " ".join(words(6, 3000)),
    ]


@pytest.fixture(scope="module")
def docs(spark, texts):
    """The texts with columns whose names the operators use for themselves."""
    rows = [(k * 3, text, ["en", None][k % 2], [None, "a", "b"][k % 3], None if text is None else len(text), k, "x") for k, text in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, id int, component string").repartition(5)


def test_components_of_chains_and_repeated_links(spark):
    links = [(k, k + 1) for k in range(20)] + [(40, 30), (30, 40), (7, 7), (50, None)]
    found = {r["id"]: r["component"] for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**dict.fromkeys(range(21), 0), 30: 30, 40: 30}


def test_shards_are_even_and_slots_have_no_gaps(docs, texts):
    rows = curve_shards.shard_by_curve(docs, shards=4).collect()
    slots = {}
    for row in rows:
        slots.setdefault(row["shard"], []).append(row["slot"])
        assert row["size"] == len((texts[row["id"] // 3] or "").encode()) + 16
    assert sorted(map(len, slots.values())) == [4, 4, 4, 5]
    assert all(sorted(x) == list(range(len(x))) for x in slots.values())
    assert curve_shards.shard_by_curve(docs.limit(0)).count() == 0


def test_neighbours_on_the_curve_are_neighbours_in_space():
    steps, places = curve_shards.curve_steps(), {}
    for point in np.ndindex(8, 8, 8):
        place = turn = 0
        for bit in (2, 1, 0):
            step = steps[turn * 8 + sum((x >> bit & 1) << k for k, x in enumerate(point))]
            place, turn = place * 8 + step % 8, step // 8
        places[place] = np.array(point)
    assert all(np.abs(places[k] - places[k + 1]).sum() == 1 for k in range(511))


def similar_by_all_pairs(texts):
    """Set size, smallest row of the group and number of links of each text."""
    sets = []
    for text in texts:
        found = [w.translate({c: c + 32 for c in range(65, 91)}) for w in WORD.findall(text or "")]
        sets.append({tuple(found[k : k + 5]) for k in range(max(1, len(found) - 4))} if found else set())
    group, links = list(range(len(sets))), [0] * len(sets)
    for a in range(len(sets)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                links[a], links[b] = links[a] + 1, links[b] + 1
                low, high = sorted((group[a], group[b]))
                group = [low if x == high else x for x in group]
    return {k: (len(sets[k]), group[k], links[k]) for k in range(len(sets))}


def similar_by_join(docs, step=1):
    return {r["id"] // step: (r["n_shingles"], r["component_id"] // step, r["n_links"]) for r in shingle_join.similar_documents(docs).collect()}


def test_similar_documents_equal_a_comparison_of_all_pairs(docs, texts):
    expected = similar_by_all_pairs(texts)
    assert similar_by_join(docs, 3) == expected
    assert shingle_join.one_of_each_group(docs).count() == len({group for _, group, _ in expected.values()})
    assert shingle_join.similar_documents(docs.limit(0)).count() == 0


@pytest.mark.parametrize("tile", [2000, 7])
def test_drifting_copies_equal_a_comparison_of_all_pairs_in_tiles_of_any_size(spark, monkeypatch, tile):
    monkeypatch.setattr(shingle_join, "TILE_SETS", tile)
    rng, texts = random.Random(5), []
    for start in range(4):
        text = words(start, 150)
        for _ in range(25):                       # each differs a little from the one before it, and a few are equal
            texts.append(" ".join(text))
            if rng.random() < 0.8:
                text = text[:]
                text[rng.randrange(len(text))] = f"n{rng.random()}"
    assert similar_by_join(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")) == similar_by_all_pairs(texts)


def test_texts_that_share_only_a_page_header_are_not_compared_with_all_others(spark, monkeypatch):
    compared = []
    monkeypatch.setattr(shingle_join, "in_tiles", lambda rows, plain=shingle_join.in_tiles: compared.append(rows) or plain(rows))
    header = words(1, 60)
    rows = [(k, " ".join(header + words(k + 10, 180, 10**6))) for k in range(3000)] + [(3000, " ".join(header + words(10, 180, 10**6)[:-1]))]
    found = similar_by_join(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {k: r for k, r in found.items() if r[2]} == {0: (236, 0, 1), 3000: (235, 0, 1)}
    assert compared[1].count() == 2


def test_repeated_passages_equal_a_plain_search(docs, texts):
    first, expected = {}, {}
    for k, text in enumerate(texts):
        found = WORD.findall(text or "")
        gone = set()
        for at in range(len(found) - 49):
            if first.setdefault(tuple(found[at : at + 50]), k) < k:
                gone.update(range(at, at + 50))
        expected[k * 3] = (len(found), len(gone), [w for j, w in enumerate(found) if j not in gone])
    rows = repeated_passages.remove_repeated_passages(docs, other_columns=["component"]).collect()
    assert {r["id"]: (r["n_words"], r["n_removed"], WORD.findall(r["text"])) for r in rows} == expected
    assert {r["rest"]["component"] for r in rows} == {"x"}
    assert repeated_passages.without_repeated_passages(docs).columns == docs.columns
    assert repeated_passages.remove_repeated_passages(docs.limit(0)).count() == 0


def test_token_ids_are_those_of_the_public_library_and_decode_to_the_text(docs, texts):
    ranks = byte_pairs.Encoder(byte_pairs.read_ranks()).ranks
    public = tiktoken.Encoding("public", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    for row in byte_pairs.decode_texts(byte_pairs.encode_texts(docs)).collect():
        text = texts[row["id"] // 3] or ""
        assert np.frombuffer(row["ids"], "<u4").tolist() == public.encode_ordinary(text)
        assert bytes(row["data"]) == text.encode()


@pytest.mark.parametrize("first,kind", [("a", byte_pairs.LETTER), ("1", byte_pairs.NUMBER)])
def test_every_code_point_is_of_the_kind_the_public_library_gives_it(first, kind):
    # In this vocabulary, made up for the test, a character joins "a" or "1" only within one piece of the split.
    ranks = {bytes([b]): b for b in range(256)}
    ranks |= {first.encode() + bytes([b]): 256 + k for k, b in enumerate(range(0xC2, 0xF5))}
    public = tiktoken.Encoding("kinds", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    symbols = byte_pairs.character_symbols()
    points = [c for c in range(128, 0x110000) if not 0xD800 <= c < 0xE000]
    for k in range(0, len(points), 2000):
        ids = np.array(public.encode_ordinary("".join(f"\n{first}{chr(c)}" for c in points[k : k + 2000])))
        joined = ids[np.flatnonzero(ids == 10) + 1] >= 256
        assert (joined == (symbols[points[k : k + 2000]] == kind)).all()


def test_benchmark_items_are_found_with_edits_and_nowhere_else(spark):
    item = " ".join(words(9, 40))
    edited = item.replace("w1", "v1", 3).upper().replace(" ", "  \n", 5)
    docs = spark.createDataFrame([(1, f"before {item} after"), (2, edited), (3, " ".join(words(10, 500))), (4, None), (5, ""), (6, item[: len(item) // 2])], "doc_id long, text string")
    benchmark = spark.createDataFrame([(7, item), (8, None), (9, ""), (10, "tiny")], "item_id long, text string")
    found = {(r["id"], r["item_id"]): r["edits"] for r in decontamination.find_benchmark_items(docs, benchmark).collect()}
    assert set(found) == {(1, 7), (2, 7)} and found[1, 7] == 0 < found[2, 7]
    assert decontamination.find_benchmark_items(docs, benchmark.limit(0)).count() == 0
    assert {r["doc_id"] for r in decontamination.without_benchmark_items(docs, benchmark).collect()} == {3, 4, 5, 6}


def test_vector_links_equal_a_comparison_of_all_pairs(spark):
    chosen = np.random.default_rng(3)
    centres = chosen.normal(size=(40, 16))
    vectors = (centres[chosen.integers(0, 40, 300)] + 0.3 * chosen.normal(size=(300, 16))).tolist()
    vectors += [vectors[0], vectors[0], None, [], [0.0] * 16, [float("nan")] * 16, [None] * 16, [1.0]]
    rows = vector_links.link_near_vectors(spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<double>")).collect()
    unit = np.array(vectors[:302])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    linked = (unit @ unit.T >= 0.9).sum(1) - 1
    found = {r["id"]: r["n_links"] for r in rows}
    assert len(found) == len(vectors) and not any(found[k] for k in range(302, len(vectors)))
    assert all(found[k] <= linked[k] for k in range(302)) and sum(found.values()) >= 0.9 * linked.sum()


def test_rare_vector_links_are_found(spark, monkeypatch):
    chosen = np.random.default_rng(8)
    vectors = chosen.normal(size=(3000, 32))
    vectors[:12] = vectors[12:24] + 0.4 * chosen.normal(size=(12, 32))
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    linked = {(a, b) for a, b in np.argwhere(unit @ unit.T >= 0.9).tolist() if a < b}
    table = spark.createDataFrame(list(enumerate(unit.tolist())), "id long, vector array<double>")
    table = table.mapInArrow(vector_links.unit_vectors, "id long, dimensions int, vector binary").checkpoint()
    # Small shards and one pivot for each vector lose links that a small sample does not show.
    for name, value in {"SHARD_VECTORS": 20, "OVERLAPS": (1,), "AUDITED": 16}.items():
        monkeypatch.setattr(vector_links, name, value)
    assert len(linked) > 5 and {tuple(r) for r in vector_links.find_links(table).collect()} == linked
    monkeypatch.setattr(vector_links, "MOST_AUDITED", 2500)
    assert {tuple(r) for r in vector_links.find_links(table).collect()} == linked


def test_vectors_of_every_length_link_within_it(spark):
    chosen = np.random.default_rng(9)
    vectors = [x for size, n in ((8, 400), (12, 300), (5, 6)) for x in np.repeat(chosen.normal(size=(n // 2, size)), 2, axis=0).tolist()]
    vectors[1::2] = [[1.01 * x + 0.001 for x in vector] for vector in vectors[1::2]]
    rows = vector_links.link_near_vectors(spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<double>")).collect()
    assert len(rows) == 706 and all(r["n_links"] >= 1 for r in rows)


def test_rules_decide_urls_by_the_longest_fit(spark):
    urls = [None, "", "no scheme", "http://A.Example.org/es/1?x", "https://example.org/en/12", "https://example.org/en/2#y", "http://x.com/fr/a", "http://x.com/de/a", "ftp://x.net", "http://org", "http://b.net?u=://z.org/"]
    rows = {r["id"]: r for r in url_filter.filter_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")).collect()}
    assert [rows[k]["rule"] for k in range(11)] == [None, None, None, "example.org/es/", "example.org/en/1", "org/", "com/fr/", "com/de/", None, None, None]
    assert [rows[k]["host"] for k in (0, 2, 3, 8, 10)] == ["", "", "a.example.org", "x.net", "b.net"]
    assert rows[3]["path"] == "/es/1" and {r["verdict"] for r in rows.values()} <= {"allow", "block"}


def test_urls_without_a_rule_are_told_apart_by_many_words(spark):
    chosen = np.random.default_rng(5)
    letters = chosen.integers(97, 123, (2, 20000, 8), np.uint8)
    vocabulary = [[bytes(word).decode() for word in side] for side in letters]
    starts = [("http://a.org/", "http://a.com/de/"), ("http://a.net/", "http://a.net/")]
    urls = [(k, start[side] + "/".join(vocabulary[side][x] for x in chosen.integers(0, 20000, 3)), side)
            for k, (start, side) in enumerate((start, side) for start, n in zip(starts, (20000, 500)) for side in (0, 1) for _ in range(n))]
    rows = url_filter.filter_urls(spark.createDataFrame(urls, "page_id long, url string, side int")).where("rule is null").collect()
    scores = [np.array([r["score"] for r in rows if urls[r["id"]][2] == side]) for side in (0, 1)]
    assert [len(x) for x in scores] == [500, 500] and (scores[0][:, None] > scores[1]).mean() > 0.98


def test_licences_are_stated_or_inherited_from_the_nearest_folder(spark):
    files = [("a/LICENSE", "Released under the MIT License."), ("a/x.txt", "text"), ("a/b/LICENSE", "intro\nLicensed under CC BY-NC 4.0.\n"), ("a/b/c/y", None),
             ("z", "This work is licensed under the GNU General Public License, version 3."), ("q/r", "a license to park"), (None, "")]
    found = {r["path"]: (r["licence"], r["source"]) for r in licenses.find_licences(spark.createDataFrame(files, "path string, text string")).collect()}
    assert found == {"a/LICENSE": ("MIT", "a/LICENSE"), "a/x.txt": ("MIT", "a/LICENSE"), "a/b/LICENSE": ("CC-BY-NC-4.0", "a/b/LICENSE"), "a/b/c/y": ("CC-BY-NC-4.0", "a/b/LICENSE"),
                     "z": ("GPL-3.0", "z"), "q/r": (None, None), None: (None, None)}


def test_wrapped_headers_and_licence_files_are_recognised_however_common(spark):
    full = {name: (Path(licenses.__file__).with_name("licence_texts") / f"{name}.txt").read_text() for name in ("MIT", "GPL-3.0", "BSD-2-Clause")}
    header = """Frobnicate widgets. Copyright (C) 2021 A. Writer

This program is free software: you can redistribute it and/or modify
it under the terms of the GNU General Public License as published by
the Free Software Foundation, either version 3 of the License, or
(at your option) any later version.

This program is distributed in the hope that it will be useful,
but WITHOUT ANY WARRANTY; without even the implied warranty of
MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.  See the
GNU General Public License for more details."""
    code = "import os\nimport sys\nlicense = sys.argv[1]\nprint(os.stat(license))\n" * 5
    files = {f"{mark}.x": "\n".join(f"{mark} {line}" for line in header.split("\n")) + "\n" + code for mark in ("#", "//", "--")}
    files |= {"c.x": f"/*\n{header}\n*/\n{code}", "old.x": f"/*\n{header.replace('version 3', 'version 2')}\n*/\n{code}"}
    files |= {"wrapped.x": "# Redistribution and use in source and binary forms, with or without\n# modification, are permitted provided that the following\n# conditions are met:\n" + code}
    files |= {f"{name}/LICENSE": text for name, text in full.items()} | {"none.x": code, "other.x": "Released under the Frobnicate License."}
    wanted = dict.fromkeys(files, "GPL-3.0") | {name + "/LICENSE": name for name in full} | {"old.x": "GPL-2.0", "wrapped.x": "BSD-3-Clause", "none.x": None, "other.x": None}
    many = [(f"{k}/LICENSE", full["MIT"].replace("<copyright holders>", f"writer {k}")) for k in range(300)]
    found = {r["path"]: r for r in licenses.find_licences(spark.createDataFrame([*files.items(), *many], "path string, text string")).collect()}
    assert {path: found[path]["licence"] for path in files} == wanted
    assert all(found[path]["licence"] == "MIT" and found[path]["cosine"] > 0.9 for path, _ in many)


def test_words_of_notices_stay_where_the_notices_are(spark):
    texts = ["Released under the MIT License.", "a license to park", "Licence: ...", "Released under the MIT License."]
    pieces = spark.createDataFrame([(text.encode(), text) for text in texts], "key binary, piece string")
    best = licenses.matched_notices(pieces)
    assert {bytes(r["key"]).decode(): r["licence"] for r in best.collect()} == {texts[0]: "MIT"}
    moved = re.findall(r"Exchange hashpartitioning\((.*?), \d+\)", best._jdf.queryExecution().executedPlan().toString())
    assert moved and all(re.fullmatch(r"key#\d+", columns) for columns in moved)


def test_related_licences_are_told_apart(spark):
    gnu = "This program is free software: you can redistribute it and/or modify it under the terms of the GNU {}General Public License as published by the Free Software Foundation, either version {} of the License, or (at your option) any later version."
    wanted = {
        gnu.format("Affero ", 3): "AGPL-3.0", gnu.format("Lesser ", 3): "LGPL-3.0", gnu.format("", 3): "GPL-3.0", gnu.format("", 1): None,
        "Licensed under CC BY-SA 4.0": "CC-BY-SA-4.0", "Licensed under CC BY-ND 4.0": "CC-BY-ND-4.0", "Licensed under CC BY 4.0": "CC-BY-4.0", "Licensed under CC BY 3.0": None,
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.": "CC-BY-SA-4.0",
        "// SPDX-License-Identifier: EPL-2.0": "EPL-2.0", "# SPDX-License-Identifier: Apache-2.0": "Apache-2.0", "# SPDX-License-Identifier: GPL-3.0-or-later": "GPL-3.0",
        "# SPDX-License-Identifier: Zlib": None, "Released under the ISC License": "ISC", "Licensed under the Apache License, Version 1.1": None,
        "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.": "ISC",
        "This file is not released under the MIT License.": None, "# This file isn't\n# released under the\n# MIT License.": None,
        "Not under the GPL v3 license. Released under the MIT License.": "MIT",
    }
    wanted |= {text: name for name, text, whole in licenses.known_texts() if whole}
    files = spark.createDataFrame([(f"{k}/{'LICENSE' if len(text) > 900 else 'x'}", text) for k, text in enumerate(wanted)], "path string, text string")
    found = {int(r["path"].split("/")[0]): r["licence"] for r in licenses.find_licences(files).collect()}
    assert {text[:90]: found[k] for k, text in enumerate(wanted)} == {text[:90]: name for text, name in wanted.items()}
    assert licenses.find_licences(files.limit(0)).count() == 0


def test_languages_of_held_out_texts(spark, data_dir):
    docs = spark.read.parquet(os.path.join(data_dir, "sf0.01", "documents.parquet"))
    learned, held_out = docs.where("doc_id % 2 = 0").withColumnRenamed("doc_id", "id"), docs.where("doc_id % 2 = 1")
    evidence = languages.document_evidence(held_out.withColumn("lang", held_out["lang"].substr(9, 1))).withColumnRenamed("doc_id", "id")
    truth = {r["doc_id"]: r["lang"] for r in held_out.collect()}
    rows = languages.identify_languages(evidence, learned).collect()
    assert len(rows) == len(truth) and np.mean([truth[r["id"]] == r["lang"] for r in rows]) > 0.95


def test_a_rare_language_is_known_too(spark):
    common, rare = ["the cat sat on the mat and looked", "all of them went home in the rain"], "der kleine Hund schläft gern im Garten"
    rows = [(k, common[k % 2], "en") for k in range(4000)] + [(k, rare, "de") for k in range(4000, 4003)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string").withColumn("source", F.lit("a"))
    assert {r["doc_id"] for r in languages.in_known_language(docs).collect()} == set(range(4003))
    evidence = languages.document_evidence(docs).withColumnRenamed("doc_id", "id")
    found = languages.identify_languages(evidence, languages.labelled_texts(docs), 20).where("lang = 'de'")
    assert {r["id"] for r in found.collect()} == {4000, 4001, 4002}


def test_stated_languages_count_in_codes_of_any_length(spark):
    rows = spark.createDataFrame([("deu",), ("DEU-at",), ("fra",), ("xx",), ("",), (None,)], "declared string")
    found = [r[0] for r in rows.select(languages.told("declared", "deu", ["deu", "fra", "other"], 0.9)).collect()]
    assert found == pytest.approx([np.log(0.9), np.log(0.9), np.log(0.05), 0, 0, 0])


def test_documents_without_an_id_are_rejected(spark):
    rows = [(k, f"{' '.join(words(k or 9, 30))} the cat sat on the mat", "en", "a") for k in (1, 2, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    for keep in (languages.in_known_language, shingle_join.one_of_each_group):
        assert {r["doc_id"] for r in keep(docs).collect()} == {1, 2}


def test_texts_without_letters_have_no_known_language(docs):
    kept = {r["doc_id"] for r in languages.in_known_language(docs).collect()}
    assert not kept & {0, 3, 6}


def test_quality_of_held_out_texts(spark, data_dir):
    rows = quality_votes.document_quality(spark, os.path.join(data_dir, "sf0.01")).collect()
    labels = {r["doc_id"]: r["quality"] for r in spark.read.parquet(os.path.join(data_dir, "sf0.01", "labels.parquet")).collect()}
    judged = [r for r in rows if r["held_out"] and r["doc_id"] in labels]
    assert np.mean([r["predicted"] == labels[r["doc_id"]] for r in judged]) > 0.9


def test_quality_without_labels_or_words(docs, spark):
    none = spark.createDataFrame([], "doc_id long, quality int")
    assert {r["score"] for r in quality_votes.score_quality(docs, none).collect()} == {0.5}
    some = spark.createDataFrame([(18, 1), (45, 0), (3, None)], "doc_id long, quality int")
    scores = {r["id"]: r["score"] for r in quality_votes.score_quality(docs, some).collect()}
    assert scores[0] == scores[3] == 0.5 and all(0 <= x <= 1 for x in scores.values())
