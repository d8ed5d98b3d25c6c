"""Licence of every file of a source tree, from notices in the files and from licence files above.

Lines, paragraphs and comment blocks that could be licence notices, and licence files as a whole,
are compared with known notices and full licence texts by the cosine of their words' TF-IDF
weights. How rare a word is follows from the known texts alone, so a file's result does not depend
on the other files. Notices of two licences can differ in one word, so a match also needs the words
that name the licence, and none that name a relative of it. A file without a notice of its own takes the licence of the nearest directory
above it that has a licence file.
"""

from __future__ import annotations

import re
from collections import Counter
from math import log
from pathlib import Path

from pyspark.sql import Column, DataFrame, functions as F

from tavola.session import checkpointed

LEAST_COSINE = 0.6
NOTICE_WORDS = "(?i)licen[cs]e|permission\\W+is\\W+hereby|permission\\W+to\\W+use|redistribution\\W+and\\W+use|redistribute\\W+it|public\\W+domain"
LICENCE_FILE = "(?i)^(licen[cs]e|copying|notice)(\\.[a-z]+)?$"
# Comments between marks, and runs of lines that begin with one; then the marks themselves.
COMMENTS = "(?m)/\\*[\\s\\S]*?\\*/|<!--[\\s\\S]*?-->|(?:^[ \\t]*+(?:#|//|--|;|%|\\*|dnl\\b|rem\\b|REM\\b)[^\\n]*+(?:\\n|\\z))++"
COMMENT_MARKS = "(?m)^[ \\t]*+(?:/\\*+|<!--|#+|//+|--+|;+|%+|\\*+/?|dnl\\b|rem\\b|REM\\b)"
# A denial, such as "not released under the ...", up to the end of its sentence; it can be wrapped over lines of a comment.
DENIAL = "(?i)(?:\\bnot|\\bnever|\\bno longer|n't)[\\s#*/;-]+(?:\\w+[\\s#*/;-]+){0,2}?under\\b[^.;]{0,200}"
BLANK_LINE = "\\n[ \\t\\r]*+\\n"

GNU_HEADER = (
    "This {work} is free software: you can redistribute it and/or modify it under the terms of the GNU {kind}General Public License as published by "
    "the Free Software Foundation; either version {version} of the License, or (at your option) any later version.")
GNU_WARRANTY = (
    " This {work} is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of MERCHANTABILITY or "
    "FITNESS FOR A PARTICULAR PURPOSE. See the GNU {kind}General Public License for more details. You should have received a copy of the GNU {kind}General "
    "Public License along with this {work}")
GNU_ENDS = (
    ". If not, see <https://www.gnu.org/licenses/>.",
    "; if not, write to the Free Software Foundation, Inc., 51 Franklin Street, Fifth Floor, Boston, MA 02110-1301 USA.")
GNU_LICENCES = [("GPL-2.0", "program", "", "2"), ("GPL-3.0", "program", "", "3"), ("LGPL-2.1", "library", "Lesser ", "2.1"), ("LGPL-3.0", "library", "Lesser ", "3"),
                ("AGPL-3.0", "program", "Affero ", "3")]
SHORT_NAMES = [
    ("Apache-2.0", "Apache License 2.0"), ("BSD-2-Clause", "BSD 2-Clause License"), ("BSD-3-Clause", "BSD 3-Clause License"), ("GPL-2.0", "GPL v2 license"),
    ("GPL-3.0", "GPL v3 license"), ("LGPL-2.1", "LGPL v2.1 license"), ("LGPL-3.0", "LGPL v3 license"), ("MIT", "MIT License"), ("MPL-2.0", "MPL 2.0 license"),
    ("AGPL-3.0", "AGPL v3 license"), ("AGPL-3.0", "GNU Affero General Public License, version 3"), ("EPL-2.0", "Eclipse Public License 2.0"), ("ISC", "ISC License")]
COMMONS_TERMS = [
    ("BY", "Attribution"), ("BY-SA", "Attribution-ShareAlike"), ("BY-ND", "Attribution-NoDerivatives"), ("BY-NC", "Attribution-NonCommercial"),
    ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"), ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives")]
# Words that tell the licences of one family apart.
GNU_WORDS = ["affero", "agpl", "lesser", "lgpl"]
COMMONS_WORDS = ["attribution", "nc", "nd", "noderivatives", "noncommercial", "sa", "sharealike"]

# Names of licences and their usual notices; full texts are in the folder licence_texts.
NOTICES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License."),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:"),
    ("CC0-1.0", "This work is dedicated to the public domain."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License. "
                   "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in writing, "
                   "software distributed under the License is distributed on an \"AS IS\" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or "
                   "implied. See the License for the specific language governing permissions and limitations under the License."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with this file, "
                "You can obtain one at https://mozilla.org/MPL/2.0/."),
    ("EPL-2.0", "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0 which is available at "
                "https://www.eclipse.org/legal/epl-2.0/"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above "
            "copyright notice and this permission notice appear in all copies."),
    *((f"CC-{short}-4.0", notice) for short, terms in COMMONS_TERMS for notice in (
        f"Licensed under CC {short} 4.0.", f"This work is licensed under a Creative Commons {terms} 4.0 International License.")),
    *((name, f"SPDX-License-Identifier: {name}") for name in sorted({name for name, _ in SHORT_NAMES} | {f"CC-{short}-4.0" for short, _ in COMMONS_TERMS})),
    *((name, f"SPDX-License-Identifier: {name}-{end}") for name, *_ in GNU_LICENCES for end in ("only", "or-later")),
    *((name, f"{verb} under the {short}.") for name, short in SHORT_NAMES for verb in ("Released", "Licensed", "Distributed")),
    *((name, (GNU_HEADER + rest).format(work=work, kind=kind, version=version))
      for name, work, kind, version in GNU_LICENCES for rest in ("", *(GNU_WARRANTY + end for end in GNU_ENDS))),
]


def known_texts() -> list[tuple[str, str, bool]]:
    """(licence, text, whether it is the whole licence) of all known notices and texts."""
    texts = {path.stem: path.read_text("utf-8") for path in sorted(Path(__file__).with_name("licence_texts").glob("*.txt"))}
    # The Affero licence has the words of the GNU GPL 3 but for its name and one section.
    texts["AGPL-3.0"] = re.sub("(?i)gnu general", "GNU Affero General", texts["GPL-3.0"])
    return [(name, text, False) for name, text in NOTICES] + [(name, text, True) for name, text in texts.items()]


def telling_words(licence: str, terms: set[str], whole: bool) -> tuple[list[str], list[str]]:
    """Words that a notice must have to match a known one with these terms, and words it must not have.

    A whole licence is long enough to be told by its cosine, and may name its relatives.
    """
    family = GNU_WORDS if "GPL" in licence else COMMONS_WORDS if licence.startswith("CC") else []
    if whole:
        return [], [] if "GPL" in licence else [word for word in family if word not in terms]
    named = set(re.findall("[a-z0-9]+", licence.lower())) - {"0"} | set(family)
    plain = {re.sub("^v(?=[0-9])", "", term) for term in terms}
    return sorted(plain & named), [word for word in family if word not in terms]


def known_terms() -> tuple[list[tuple[int, str, float]], dict[str, float], list[tuple[int, str, list[str], list[str]]]]:
    """(number, term, weight) of all known notices and texts, each of length 1; how rare every term is in them; and
    (number, licence, words needed, words not allowed)."""
    counts = [(name, Counter(re.findall("[a-z0-9]+", text.lower())), whole) for name, text, whole in known_texts()]
    having = Counter(term for _, terms, _ in counts for term in terms)
    rarity = {term: log(2 + len(counts) / n) for term, n in having.items()}
    rows = []
    for k, (_, terms, _) in enumerate(counts):
        weights = {term: (1 + log(n)) * rarity[term] for term, n in terms.items()}
        length = sum(w * w for w in weights.values()) ** 0.5
        rows += [(k, term, w / length) for term, w in weights.items()]
    return rows, rarity, [(k, name, *telling_words(name, set(terms), whole)) for k, (name, terms, whole) in enumerate(counts)]


def matched_notices(pieces: DataFrame) -> DataFrame:
    """The best licence for each distinct ``piece``, by its ``key``, with its cosine; pieces like none are left out.

    A word that no known text has weighs as much as one that a single known text has. Pieces are dealt out by key
    once, and all that is made of them stays there: their words take much more room than they do.
    """
    spark = pieces.sparkSession
    rows, rarity, notices = known_terms()
    known = F.broadcast(spark.createDataFrame(rows, "notice int, term string, v double"))
    notices = F.broadcast(spark.createDataFrame(notices, "notice int, licence string, needed array<string>, barred array<string>"))
    rare = F.broadcast(spark.createDataFrame(list(rarity.items()), "term string, rarity double"))
    pieces = pieces.select("key", "piece").dropDuplicates(["key"])
    words = F.regexp_extract_all(F.lower("piece"), F.lit("[a-z0-9]+"), 0)
    terms = pieces.select("key", F.explode(words).alias("term")).groupBy("key", "term").agg(F.count("*").alias("n"))
    weight = (1 + F.log("n")) * F.coalesce("rarity", F.lit(max(rarity.values())))
    terms = terms.join(rare, "term", "left").select("key", "term", weight.alias("w"))
    lengths = terms.groupBy("key").agg(F.sqrt(F.sum(F.col("w") * F.col("w"))).alias("length"))
    products = terms.join(known, "term").groupBy("key", "notice").agg(F.sum(F.col("w") * F.col("v")).alias("product"))
    cosines = products.join(lengths, "key").select("key", "notice", (F.col("product") / F.col("length")).alias("cosine"))
    likely = cosines.where(F.col("cosine") >= LEAST_COSINE).join(notices, "notice").join(pieces, "key")
    plain = F.transform(words, lambda word: F.regexp_replace(word, "^v(?=[0-9])", ""))
    right = likely.where((F.size(F.array_except("needed", plain)) == 0) & ~F.arrays_overlap("barred", plain))
    return right.groupBy("key").agg(F.max(F.struct("cosine", "licence")).alias("best")).select("key", "best.cosine", "best.licence")


def possible_notices(path: Column, text: Column) -> Column:
    """The lines, paragraphs and comment blocks of a text that have words of a notice, and all of a licence file."""
    text = F.regexp_replace(text, DENIAL, " ")
    comments = F.regexp_extract_all(text, F.lit(COMMENTS), F.lit(0))
    bare = F.transform(F.concat(comments, F.array(text)), lambda part: F.regexp_replace(part, COMMENT_MARKS, ""))
    paragraphs = F.flatten(F.transform(bare, lambda part: F.split(part, BLANK_LINE)))
    whole = F.when(F.regexp_extract(path, "(?s)([^/]*)$", 1).rlike(LICENCE_FILE), F.array(text)).otherwise(F.array().cast("array<string>"))
    pieces = F.concat(F.split(text, "[\\r\\n]+"), paragraphs, F.slice(bare, 1, F.size(comments)), whole)
    stated = F.filter(pieces, lambda piece: piece.rlike(NOTICE_WORDS))
    return F.array_distinct(F.transform(stated, lambda piece: F.trim(F.regexp_replace(piece, "\\s+", " "))))


def directory(path: Column) -> Column:
    """What comes before the last slash; the root is empty."""
    return F.regexp_extract(path, "(?s)^(.*)/[^/]*$", 1)


def find_licences(files: DataFrame, path_column: str = "path", text_column: str = "text") -> DataFrame:
    """Give every file its licence.

    Returns ``path``, ``licence``, ``cosine`` (of the notice to a known one, at least 0.6) and
    ``source`` (path of the file that states it: the file itself, or a licence file above) for
    every row; where nothing applies, the last three are null. Of several notices the most similar
    counts, of equal ones the last by name. Null texts state nothing, and a null path inherits
    nothing. Repeated paths count as one file that holds all of their texts. Other columns are not
    read.
    """
    files = files.select(F.col(path_column).alias("path"), F.col(text_column).alias("text"))
    stated = files.where(F.col("text").rlike(NOTICE_WORDS)).select("path", F.explode(possible_notices(F.col("path"), F.col("text"))).alias("piece"))
    stated = checkpointed(stated.withColumn("key", F.unhex(F.sha2("piece", 256))))  # used several times below, while the texts are read once
    own = stated.select("path", "key").join(matched_notices(stated), "key").groupBy("path").agg(F.max(F.struct("cosine", "licence")).alias("own"))

    name = F.regexp_extract("path", "(?s)([^/]*)$", 1)
    above = own.where(name.rlike(LICENCE_FILE)).groupBy(directory(F.col("path")).alias("above")).agg(F.max(F.struct("own.cosine", "own.licence", F.col("path").alias("source"))).alias("found"))
    paths = files.select("path")
    parts = F.split("path", "/")
    folders = F.transform(F.sequence(F.lit(0), F.size(parts) - 1), lambda n: F.array_join(F.slice(parts, 1, n), "/"))
    inherited = paths.distinct().select("path", F.explode(folders).alias("above")).join(above, "above")
    inherited = inherited.groupBy("path").agg(F.max(F.struct(F.length("above").alias("depth"), "found")).alias("near"))

    own = own.select("path", F.struct("own.cosine", "own.licence", F.col("path").alias("source")).alias("own"))
    result = paths.join(own, "path", "left").join(inherited, "path", "left").withColumn("found", F.coalesce("own", "near.found"))
    return result.select("path", "found.licence", "found.cosine", "found.source")
