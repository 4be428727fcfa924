"""Licences of files, by similarity to known statements and texts and by folder.

Texts are compared as TF-IDF vectors of words; the similarity is the cosine.
Statements, source headers and licence texts are looked for anywhere in a file,
also across line breaks; of a long licence text, its beginning.  A template is
compared only where it lines up with one of its few rarest telling words, and there
with the run that has most of its words.  Licence files are also compared as a whole with
the licence texts.  A file without a licence of its own takes that of
the nearest folder above it that holds a licence file.
"""

import math
import re
from collections import Counter
from importlib.resources import files as resources

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roomflow.llm.shared import stored
from roomflow.llm.text import ascii_lower

_FREE_SOFTWARE = ("This {0} is free software; you can redistribute it and/or modify it under the terms of the GNU {1} Public License "
                  "as published by the Free Software Foundation; either version {2} of the License, or (at your option) any later version.")
# Statements and source headers by which files declare their licence, by SPDX identifier.
STATEMENTS = [
    ("AGPL-3.0", _FREE_SOFTWARE.format("program", "Affero General", "3")),
    ("AGPL-3.0", "GNU Affero General Public License Version 3, 19 November 2007"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with "
                   "the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"),
    ("BSD-3-Clause", "Use of this source code is governed by a BSD-style license"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0"),
    ("CC-BY-4.0", "Creative Commons Attribution 4.0 International Public License"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0"),
    ("CC-BY-NC-4.0", "Creative Commons Attribution-NonCommercial 4.0 International Public License"),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0"),
    ("CC-BY-SA-4.0", "Creative Commons Attribution-ShareAlike 4.0 International Public License"),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2"),
    ("GPL-2.0", _FREE_SOFTWARE.format("program", "General", "2")),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3"),
    ("GPL-3.0", _FREE_SOFTWARE.format("program", "General", "3")),
    ("LGPL-2.1", _FREE_SOFTWARE.format("library", "Lesser General", "2.1")),
    ("LGPL-3.0", _FREE_SOFTWARE.format("library", "Lesser General", "3")),
    ("MIT", "Released under the MIT License"),
    ("MIT", "Use of this source code is governed by an MIT-style license"),
    ("MPL-2.0", "This file is subject to the terms of the Mozilla Public License, version 2.0"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not "
                "distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."),
]
# Licence files may hold no more than a title.
TITLES = [
    ("Apache-2.0", "Apache License"), ("Apache-2.0", "Apache License Version 2.0"), ("BSD-2-Clause", "BSD 2-Clause License"),
    ("BSD-3-Clause", "BSD 3-Clause License"), ("GPL-2.0", "GNU General Public License version 2"),
    ("GPL-3.0", "GNU General Public License version 3"), ("ISC", "ISC License"), ("MIT", "MIT License"),
    ("MPL-2.0", "Mozilla Public License Version 2.0"),
]
# So many words of each licence text are looked for inside files.
OPENING_WORDS = 250
# Each template is lined up by so many of its words.
ANCHORS = 3
# Files are searched in blocks with so many starts of runs.
BLOCK = 512
MIN_COSINE = 0.8
LICENCE_FILE = r"(?i)(^|/)(licen[cs]e|copying)[^/]*$"
_WORD_BREAK = r"[^0-9a-z\x{80}-\x{10FFFF}]+"


def statement_words(text: str) -> list[str]:
    """The same words that ``_words`` finds, for the short statements."""
    return re.findall(r"[0-9a-z]+", text.lower())


def _words(line: Column) -> Column:
    return F.filter(F.split(ascii_lower(line), _WORD_BREAK), lambda w: w != "")


def licence_texts() -> list[tuple[str, str]]:
    """The full texts that come with the package, by SPDX identifier."""
    found = [x for x in resources("roomflow.llm").joinpath("licences").iterdir() if x.name.endswith(".txt")]
    return sorted((x.name.removesuffix(".txt"), x.read_text(encoding="utf-8")) for x in found)


def word_weights(texts: DataFrame, vocabulary: list[str]) -> dict[str, float]:
    """Inverse document frequency of the templates' words over ``texts
    (words)``.  All other words weigh as much as one that occurs nowhere."""
    counts = {r["word"]: r["n"] for r in texts.select(F.explode(F.array_distinct("words")).alias("word"))
              .where(F.col("word").isin(vocabulary)).groupBy("word").agg(F.count("*").alias("n")).collect()}
    total = texts.count()
    return {w: math.log((total + 1) / (counts.get(w, 0) + 1)) + 1 for w in ["", *vocabulary]}


def telling_words(vector: dict[str, float], min_cosine: float) -> list[str]:
    """The heaviest words of a unit vector that no similar text can lack: the
    others alone cannot reach ``min_cosine``."""
    found, rest = [], 1.0
    for word, weight in sorted(vector.items(), key=lambda x: -x[1]):
        if math.sqrt(max(rest, 0.0)) < min_cosine:
            break
        found.append(word)
        rest -= weight ** 2
    return found


def anchors(words: list[str], vector: dict[str, float], min_cosine: float) -> list[tuple[str, int]]:
    """The telling words that the template repeats least, the heaviest first, with
    their first place in it."""
    telling = telling_words(vector, min_cosine)
    return [(w, words.index(w)) for w in sorted(telling, key=lambda w: (words.count(w), -vector[w]))[:ANCHORS]]


def find_statements(files: DataFrame, min_cosine: float = MIN_COSINE) -> DataFrame:
    """The most similar statement or licence text of each file of ``files
    (path, text)`` that has one: ``path, licence, similarity``.

    Of equally similar licences the one that sorts first is taken.  Null and
    empty texts have none.
    """
    texts = licence_texts()
    templates = [(k, statement_words(t)[:OPENING_WORDS], False) for k, t in STATEMENTS + texts]
    templates += [(k, statement_words(t), True) for k, t in TITLES + texts]
    longest = max(len(words) for _, words, whole in templates if not whole)

    files = files.select("path", _words(F.col("text")).alias("words"))
    weights = word_weights(files, sorted({w for _, words, _ in templates for w in words}))
    vectors = []
    for _, words, _ in templates:
        raw = {w: n * weights[w] for w, n in Counter(words).items()}
        norm = math.sqrt(sum(x * x for x in raw.values()))
        vectors.append({w: x / norm for w, x in raw.items()})

    def with_telling_words(rows: DataFrame, whole: bool) -> DataFrame:
        needed = {w for v, t in zip(vectors, templates) if t[2] == whole for w in telling_words(v, min_cosine)}
        return rows.where(F.arrays_overlap("words", F.array(*[F.lit(w) for w in sorted(needed)])))

    starts = F.sequence(F.lit(0), F.size("words") - 1, F.lit(BLOCK))
    blocks = with_telling_words(files, False).select("path", F.explode(F.transform(
        starts, lambda at: F.slice("words", at + 1, BLOCK + longest - 1))).alias("words"))
    whole = with_telling_words(files.where(F.col("path").rlike(LICENCE_FILE)), True)
    pieces = with_telling_words(blocks, False).withColumn("whole", F.lit(False)).unionByName(whole.withColumn("whole", F.lit(True)))
    pieces = stored(pieces.withColumn("piece", F.monotonically_increasing_id()), "licence-pieces")

    # A piece can only be similar to a template if it has enough of its words.
    spark = files.sparkSession
    parts = F.broadcast(spark.createDataFrame(
        [(i, templates[i][2], w, x) for i, v in enumerate(vectors) for w, x in v.items()], "template int, whole boolean, word string, part double"))
    pairs = (pieces.select("piece", "whole", F.explode(F.array_distinct("words")).alias("word")).join(parts, ["whole", "word"])
             .groupBy("piece", "template").agg(F.sum(F.col("part") * F.col("part")).alias("share"))
             .where(F.col("share") >= min_cosine ** 2 - 1e-9).select("piece", "template"))
    known = F.broadcast(spark.createDataFrame(
        [(i, k, len(words), [] if whole else anchors(words, v, min_cosine), sorted(v)) for i, ((k, words, whole), v) in enumerate(zip(templates, vectors))],
        "template int, licence string, length int, anchors array<struct<word:string,place:int>>, vocabulary array<string>"))
    places = F.filter(F.transform("words", lambda w, at: F.when(F.array_contains("anchors.word", w), at)), lambda at: F.isnotnull(at))
    lined_up = F.transform(places, lambda at: at + 1 - F.element_at(F.filter(
        "anchors", lambda a: a["word"] == F.get("words", at)), 1)["place"])
    starts = F.array_distinct(F.transform(F.filter(lined_up, lambda at: at <= BLOCK), lambda at: F.greatest(at, F.lit(1))))
    fullest = F.array_max(F.transform(starts, lambda at: F.struct(
        F.size(F.array_intersect(F.slice("words", at, F.col("length")), "vocabulary")).alias("n"), (-at).alias("before"))))
    compared = F.when(F.col("whole"), F.col("words")).otherwise(F.slice("words", -fullest["before"], F.col("length")))
    run = ["path", "piece", "template", "licence"]
    runs = pieces.join(pairs, "piece").join(known, "template").select(*run, F.explode(compared).alias("word"))
    idf = F.broadcast(spark.createDataFrame([(w, x) for w, x in weights.items() if w], "word string, idf double"))
    weight = F.col("n") * F.coalesce("idf", F.lit(weights[""]))
    cosines = (runs.groupBy(*run, "word").agg(F.count("*").alias("n")).join(idf, "word", "left")
               .join(parts.drop("whole"), ["template", "word"], "left").withColumn("weight", weight)
               .groupBy(*run).agg((F.sum(F.col("weight") * F.coalesce("part", F.lit(0.0))) / F.sqrt(F.sum(F.col("weight") * F.col("weight")))).alias("similarity"))
               .where(F.col("similarity") >= min_cosine))
    best = F.min(F.struct((-F.round("similarity", 9)).alias("less"), F.col("licence")))
    return cosines.groupBy("path").agg(best.alias("best")).select("path", F.col("best.licence").alias("licence"), (-F.col("best.less")).alias("similarity"))


def _folder(path: Column) -> Column:
    """The folder above a path; the topmost is the empty string."""
    return F.regexp_extract(path, r"^(.*)/[^/]*$", 1)


def scan_licences(files: DataFrame, min_cosine: float = MIN_COSINE) -> DataFrame:
    """``path, licence, similarity, inherited_from`` for every row of ``files
    (path, text)``.

    ``inherited_from`` is the folder whose licence file applies; it is null for
    files with a statement of their own and for those without any licence.  If a
    folder has several licence files, the licence that sorts first counts.
    Repeated paths get the same answer; a null path has none; other columns are
    ignored.
    """
    own = stored(find_statements(files, min_cosine=min_cosine), "licences")
    by_folder = (own.where(F.col("path").rlike(LICENCE_FILE)).groupBy(_folder(F.col("path")).alias("above"))
                 .agg(F.min("licence").alias("folder_licence")))
    folders = files.select(_folder(F.col("path")).alias("folder")).where("folder IS NOT NULL").distinct()
    parts = F.split("folder", "/")
    above = F.transform(F.sequence(F.lit(0), F.size(parts)), lambda n: F.struct(n.alias("depth"), F.array_join(F.slice(parts, 1, n), "/").alias("above")))
    nearest = (folders.select("folder", F.inline(above)).join(by_folder, "above").groupBy("folder")
               .agg(F.max(F.struct("depth", "above", "folder_licence")).alias("nearest")))
    return (files.select("path", _folder(F.col("path")).alias("folder")).join(own, "path", "left").join(nearest, "folder", "left")
            .select("path", F.coalesce("licence", "nearest.folder_licence").alias("licence"), "similarity",
                    F.when(F.col("licence").isNull(), F.col("nearest.above")).alias("inherited_from")))
