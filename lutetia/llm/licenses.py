"""Licences of files: notices and licence texts matched to templates, and licence files that cover their directory."""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable
from pathlib import Path

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lutetia.llm.storage import stored

GNU = {"GPL-2.0": ("General", "2", "June 1991"), "GPL-3.0": ("General", "3", "29 June 2007"),
       "LGPL-2.1": ("Lesser General", "2.1", "February 1999"), "LGPL-3.0": ("Lesser General", "3", "29 June 2007"),
       "AGPL-3.0": ("Affero General", "3", "19 November 2007")}
PUBLISHED = "GNU {} Public License as published by the Free Software Foundation"
# Usual notices and telling passages of file headers, by SPDX identifier.
NOTICES = {
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0"],
    "BSD-2-Clause": ["or other materials provided with the distribution. This software is provided by"],
    "BSD-3-Clause": ["Use of this source code is governed by a BSD-style license",
                     "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products"],
    "CC-BY-4.0": ["This work is licensed under CC BY 4.0", "licensed under a Creative Commons Attribution 4.0 International License"],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0", "licensed under a Creative Commons Attribution-NonCommercial 4.0 International License"],
    "CC-BY-SA-4.0": ["Licensed under CC BY-SA 4.0", "licensed under a Creative Commons Attribution-ShareAlike 4.0 International License"],
    "ISC": ["Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"],
    "MIT": ["Released under the MIT License", "Use of this source code is governed by an MIT-style license",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"],
    "MPL-2.0": ["This file is subject to the terms of the Mozilla Public License, version 2.0",
                "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"],
} | {f"{name}-only": [f"This work is licensed under the GNU {kind} Public License, version {version}",
                      f"{PUBLISHED.format(kind)}, version {version}"] for name, (kind, version, _) in GNU.items()
} | {f"{name}-or-later": [f"{PUBLISHED.format(kind)}, either version {version} of the License, or"]
     for name, (kind, version, _) in GNU.items()}
# First words of licence files.
TITLES = {
    "Apache-2.0": ["Apache License Version 2.0"],
    "BSD-2-Clause": ["BSD 2-Clause License"],
    "BSD-3-Clause": ["BSD 3-Clause License"],
    "CC-BY-4.0": ["Attribution 4.0 International"],
    "CC-BY-NC-4.0": ["Attribution-NonCommercial 4.0 International"],
    "CC-BY-SA-4.0": ["Attribution-ShareAlike 4.0 International"],
    "ISC": ["ISC License"],
    "MIT": ["MIT License"],
    "MPL-2.0": ["Mozilla Public License Version 2.0"],
} | {f"{name}-only": [f"GNU {kind} Public License Version {version}, {date}"] for name, (kind, version, date) in GNU.items()}
TITLE_WORDS = 20
# A title without a version, which allows any, counts only if nothing else in the file names one.
UNVERSIONED = {"GPL-1.0-or-later": ["GNU General Public License"]}
RANKS = {"text": 1, "title": 1, "notice": 2, "unversioned": 3}
TAG = "SPDX-License-Identifier:"
_ID = r"\(*[A-Za-z0-9.+:-]*[A-Za-z0-9+]\)*"
TAGGED = TAG + rf"[ \t]*({_ID}(?:[ \t]+(?:AND|OR|WITH)[ \t]+{_ID})*)"
WORDS = r"[a-z0-9]+(?:[.-][a-z0-9]+)*"
LICENSE_FILE = r"(?i)^(?:licen[cs]e|copying)(?:[.-].*)?$"


def license_texts() -> dict[str, list[str]]:
    """Whole licence texts by SPDX identifier."""
    return {p.stem: [p.read_text(encoding="utf-8")] for p in sorted((Path(__file__).parent / "license_texts").glob("*.txt"))}


def _words(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(WORDS), F.lit(0))


def _key_words(vectors: dict[str, dict[str, float]], least: float) -> list[str]:
    """Words of which a text must hold at least one to reach the cosine ``least`` with any template.

    Without a template's heaviest words, the rest of its vector is too short for that.
    """
    keys = set()
    for vector in vectors.values():
        whole = rest = sum(w * w for w in vector.values())
        for word, weight in sorted(vector.items(), key=lambda x: (-x[1], x[0])):
            if math.sqrt(max(rest, 0) / whole) < least:
                break
            keys.add(word)
            rest -= weight * weight
    return sorted(keys)


def _enough(vector: dict[str, float], least: float) -> int:
    """How many words of a template a text must hold at least to reach the cosine ``least`` with it."""
    needed, count = least * least * sum(w * w for w in vector.values()) - 1e-9, 0
    for weight in sorted(vector.values(), reverse=True):
        if needed <= 0:
            break
        needed -= weight * weight
        count += 1
    return count


def _constant(words: Iterable[str]) -> Column:
    """An array of words; one literal keeps plans small."""
    return F.split(F.lit(" ".join(sorted(words))), " ")


def _runs(words: Column, template: list[str], keys: list[str], enough: int) -> Column:
    """Runs of as many words as the template has, with one of ``keys`` and ``enough`` words of the template."""
    n = len(template)
    at = F.filter(F.transform(words, lambda w, i: F.when(w.isin(keys), i + 1)), lambda i: i.isNotNull())
    starts = F.array_distinct(F.flatten(F.transform(at, lambda i: F.sequence(F.greatest(i - (n - 1), F.lit(1)), i))))
    held = _constant(set(template))
    return F.filter(F.transform(starts, lambda i: F.slice(words, i, n)), lambda run: F.size(F.array_intersect(run, held)) >= enough)


def _named(template: int, runs: Column) -> Column:
    return F.transform(runs, lambda run: F.struct(F.lit(template).alias("template"), F.array_join(run, " ").alias("run")))


def match_notices(files: DataFrame, notices: dict[str, list[str]] = NOTICES, least: float = 0.7) -> DataFrame:
    """``doc_id, license, score`` of the rows of ``doc_id, path, text`` that state their licence.

    A notice is compared with every run of as many words, whatever stands before or after it and
    wherever lines end, by the cosine of their TF-IDF vectors. Licence files are also compared as a whole
    with licence texts, and their first words with titles; these outweigh notices, which a licence
    text may quote for other licences. An SPDX tag outweighs all. The document counts cover all words of
    all files; only those of the words of the templates, a fixed set, reach the driver.
    """
    spark = files.sparkSession
    templates = [(name, kind, re.findall(WORDS, text.lower()))
                 for kind, group in (("notice", notices), ("title", TITLES), ("unversioned", UNVERSIONED), ("text", license_texts()))
                 for name, texts in group.items() for text in texts]
    vocabulary = spark.createDataFrame([(w,) for w in sorted({"", *(w for *_, words in templates for w in words)})], "word string")
    # The empty word counts the files.
    held = F.concat(F.array_distinct(_words(F.col("text"))), F.array(F.lit("")))
    counted = stored(files.select(F.explode(held).alias("word")).groupBy("word").agg(F.count("*").alias("files")), "word-counts")
    counts = {r["word"]: r["files"] for r in counted.join(F.broadcast(vocabulary), "word").collect()}
    total = counts.pop("", 0)
    vectors = [{w: (1 + math.log(n)) * (math.log((total + 1) / (counts.get(w, 0) + 1)) + 1) for w, n in Counter(words).items()}
               for *_, words in templates]
    parts = spark.createDataFrame([(i, w, x / math.sqrt(sum(y * y for y in vector.values())))
                                   for i, vector in enumerate(vectors) for w, x in vector.items()],
                                  "template int, word string, part double")
    names = spark.createDataFrame([(i, name, RANKS[kind], len(words)) for i, (name, kind, words) in enumerate(templates)],
                                  "template int, license string, rank int, length int")

    words, none = F.col("words"), F.array().cast("array<struct<template:int,run:string>>")
    found: dict[str, list[Column]] = {kind: [] for kind in RANKS}
    any_key = set()
    for i, ((name, kind, terms), vector) in enumerate(zip(templates, vectors)):
        enough = _enough(vector, least)
        if kind == "text":
            alike = F.size(F.array_intersect(words, _constant(vector))) >= enough
            found[kind].append(_named(i, F.when(alike, F.array(words)).otherwise(F.array().cast("array<array<string>>"))))
            continue
        keys = _key_words({name: vector}, least)
        found[kind].append(_named(i, _runs(words if kind == "notice" else F.slice(words, 1, TITLE_WORDS), terms, keys, enough)))
        any_key |= set(keys) if kind == "notice" else set()
    noticed = F.col("text").rlike(r"(?i)(?<![a-z0-9])(?:" + "|".join(map(re.escape, sorted(any_key))) + r")(?![a-z0-9])")
    whole = F.coalesce(_name(F.col("path")).rlike(LICENSE_FILE), F.lit(False))
    runs = stored(files.select("doc_id", "text", noticed.alias("noticed"), whole.alias("whole")).filter("noticed or whole and text is not null")
                  .select("doc_id", "noticed", "whole", _words(F.col("text")).alias("words"))
                  .select("doc_id", F.explode(F.concat(F.when(F.col("noticed"), F.concat(*found["notice"])).otherwise(none),
                                                       F.when(F.col("whole"), F.concat(*found["title"], *found["unversioned"], *found["text"])).otherwise(none)))
                          .alias("found")).select("doc_id", "found.*"), "notice-runs")
    # Equal runs of many files are compared once.
    words = stored(runs.select("template", "run").distinct().select("template", "run", F.explode(F.split("run", " ")).alias("word"))
                   .groupBy("template", F.md5("run").alias("mark"), "word").count(), "notice-words")
    rarity = stored(counted.join(words.select("word").distinct(), "word", "left_semi")
                    .select("word", (F.log(F.lit(total + 1.0) / (F.col("files") + 1)) + 1).alias("idf")), "word-weights")
    x = (1 + F.log("count")) * F.col("idf")
    scores = (words.join(rarity, "word").join(F.broadcast(parts), ["template", "word"], "left").groupBy("template", "mark")
              .agg((F.sum(x * F.coalesce("part", F.lit(0.0))) / F.sqrt(F.sum(x * x))).alias("score")).filter(F.col("score") >= least))
    alike = (runs.withColumn("mark", F.md5("run")).join(scores, ["template", "mark"]).join(F.broadcast(names), "template")
             .select("doc_id", "rank", F.least(F.round("score", 9), F.lit(1.0)).alias("score"), "length", "license"))
    tagged = (files.filter(F.col("text").contains(TAG)).select("doc_id", F.regexp_extract("text", TAGGED, 1).alias("license"))
              .filter("license <> ''").select("doc_id", F.lit(0).alias("rank"), F.lit(1.0).alias("score"), F.lit(0).alias("length"), "license"))
    best = alike.union(tagged).groupBy("doc_id").agg(
        F.min(F.struct("rank", (-F.col("score")).alias("score"), (-F.col("length")).alias("length"), "license")).alias("best"))
    return best.select("doc_id", "best.license", (-F.col("best.score")).alias("score"))


def _name(path: Column) -> Column:
    """The last part of a path."""
    return F.regexp_extract(path, r"([^/]*)$", 1)


def _folder(path: Column) -> Column:
    """The directory of a path, without a final slash; empty at the top."""
    return F.regexp_extract(path, r"^(.*)/[^/]*$", 1)


def scan_licenses(files: DataFrame, notices: dict[str, list[str]] = NOTICES, least: float = 0.7) -> DataFrame:
    """The licence of each row of ``doc_id, path, text``, with its ``score`` and ``origin``.

    A file with a notice, a tag or a licence text has that licence (``own``). Another takes the licence of the licence file
    in its directory or the nearest one above (``inherited``). The rest have null in all three columns.
    Of several licence files in a directory the best match counts, then the first name.

    Null texts hold no notice, null paths inherit nothing, and rows with equal doc_id share the best
    notice among their texts. Other columns are ignored.
    """
    own = stored(match_notices(files, notices, least), "notices")
    places = stored(files.select("doc_id", "path", _folder(F.col("path")).alias("folder")), "places")
    covers = (places.filter(_name(F.col("path")).rlike(LICENSE_FILE)).join(own, "doc_id").groupBy("folder")
              .agg(F.min(F.struct((-F.col("score")).alias("score"), "license")).alias("cover")))
    # Directories are far fewer than files: each looks up its chain of parents once.
    parts = F.split("folder", "/")
    above = F.transform(F.sequence(F.lit(0), F.size(parts)), lambda n: F.array_join(F.slice(parts, 1, n), "/"))
    chains = places.filter("folder is not null").select("folder").distinct().select("folder", F.posexplode(above).alias("depth", "parent"))
    nearest = (chains.join(covers.withColumnRenamed("folder", "parent"), "parent").groupBy("folder")
               .agg(F.max_by("cover", "depth").alias("cover")))
    return places.join(own, "doc_id", "left").join(nearest, "folder", "left").select(
        "doc_id", "path", F.coalesce("license", "cover.license").alias("license"),
        F.coalesce(F.col("score"), -F.col("cover.score")).alias("score"),
        F.when(F.col("license").isNotNull(), "own").when(F.col("cover").isNotNull(), "inherited").alias("origin"))
