"""Licences of the files of a tree, in DataFrame functions only.

Runs of neighbouring lines are compared with known notices and short licence
texts, and whole files with long licence texts, by the cosine of sparse TF-IDF
vectors. A word that occurs n times counts 1 + ln n times. Comment marks and blank
lines do not count. Files without a notice of their own inherit the licence file
of the nearest directory above them.
"""

from __future__ import annotations

import math
from functools import reduce
from operator import or_
from pathlib import Path

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pomona.session import reliable_checkpoint

THRESHOLD = 0.6
LICENSE_FILE = r"(?i)^(un)?(licen[cs]e|copying|notice)([._-].*)?$"
#: Lines of a run. A longer notice fills at least two thirds of one of them.
RUN_LINES = (1, 2, 3, 4, 6, 9, 13, 19, 28, 40)
#: Texts with more words are long: they fill a file, not a comment in it.
RUN_WORDS = 400
TEXTS = Path(__file__).with_name("license_texts")

#: Notices by SPDX identifier: the short forms used in file headers and the
#: opening sentences of the licence texts.
NOTICES = [
    ("MIT", "Released under the MIT License."),
    ("MIT", "This project is licensed under the terms of the MIT license."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file '
                   "except in compliance with the License."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    *((name, f"This {work} is free software: you can redistribute it and/or modify it under the terms of the GNU "
             f"{kind} Public License as published by the Free Software Foundation, either version {version} of the "
             "License, or (at your option) any later version.")
      for name, work, kind, version in [
          ("GPL-2.0", "program", "General", "2"), ("GPL-3.0", "program", "General", "3"),
          ("LGPL-2.1", "library", "Lesser General", "2.1"), ("LGPL-3.0", "library", "Lesser General", "3"),
          ("AGPL-3.0", "program", "Affero General", "3")]),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("LGPL-3.0", "This library is licensed under the GNU Lesser General Public License, version 3."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted "
                     "provided that the following conditions are met"),
    ("BSD-3-Clause", "Use of this source code is governed by a BSD-style license."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-4.0", "Creative Commons Attribution 4.0 International Public License"),
    ("CC-BY-SA-4.0", "Creative Commons Attribution-ShareAlike 4.0 International Public License"),
    ("CC-BY-NC-4.0", "Creative Commons Attribution-NonCommercial 4.0 International Public License"),
    ("CC0-1.0", "Dedicated to the public domain under CC0 1.0."),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
]


def license_texts() -> list[tuple[str, str]]:
    """Full licence texts by SPDX identifier."""
    texts = {file.stem: file.read_text() for file in sorted(TEXTS.glob("*.txt"))}
    # The Affero licence is the GPL under its own name, but for one section.
    texts["AGPL-3.0"] = texts["GPL-3.0"].replace("GNU G", "GNU Affero G")
    return list(texts.items())


def terms(text: Column) -> Column:
    """Lower-cased words and numbers."""
    return F.filter(F.split(F.lower(text), "[^a-z0-9]+"), lambda t: t != "")


def _directory(path: Column) -> Column:
    return F.regexp_replace(path, r"/?[^/]*$", "")


def weigh_notices(notice_terms: list[tuple[str, list[str]]], frequency: dict[str, int], total: int,
                  threshold: float) -> tuple[list[tuple], set[str], set[str]]:
    """Notice vectors of unit length, telling terms, and terms that begin a run.

    A text that has none of the telling terms of a notice cannot reach the
    threshold with it, since the other, commoner terms' weights are too small
    together. Lines before the first with a beginning term add half as much at most.
    """
    vectors, telling, opening = [], set(), set()
    for number, (name, own) in enumerate(notice_terms):
        raw = {t: (1 + math.log(own.count(t))) * (math.log((total + 1) / (frequency.get(t, 0) + 1)) + 1) for t in own}
        length = math.sqrt(sum(w * w for w in raw.values()))
        rest = 0.0
        for term, weight in sorted(raw.items(), key=lambda x: (-frequency.get(x[0], 0), x[0])):
            vectors.append((number, name, term, weight / length))
            rest += (weight / length) ** 2
            if len(own) <= RUN_WORDS and math.sqrt(rest) >= threshold / 2:
                opening.add(term)
                if math.sqrt(rest) >= threshold:
                    telling.add(term)
    return vectors, telling, opening


def fewest_terms(vectors: list[tuple], long: set[int], threshold: float) -> dict[frozenset[str], int]:
    """How many terms of a long text a file must have to reach the threshold with it.

    The cosine is at most the length of the text's vector over the terms they share,
    so fewer terms than its heaviest ones need for that length cannot do.
    """
    shares: dict[int, dict[str, float]] = {number: {} for number in long}
    for number, _, term, share in vectors:
        if number in long:
            shares[number][term] = share * share
    fewest: dict[frozenset[str], int] = {}
    for squares in shares.values():
        reached, count = 0.0, 0
        for square in sorted(squares.values(), reverse=True):
            if reached >= threshold * threshold - 1e-9:
                break
            reached, count = reached + square, count + 1
        words = frozenset(squares)
        fewest[words] = min(count, fewest.get(words, count))
    return fewest


def _runs(lines: Column, places: Column, telling: Column) -> Column:
    """The words of every run of lines that may hold a notice.

    A run begins at one of the ``places``, the lines with an opening term, and ends at
    most one line after the last of them in reach, for a version number that stands alone.
    """
    def from_place(place: Column, i: Column) -> Column:
        last = F.array_max(F.filter(F.slice(places, i + 1, RUN_LINES[-1]), lambda x: x < place + RUN_LINES[-1]))
        size = last - place + 1
        sizes = F.array_union(F.filter(F.array(*map(F.lit, RUN_LINES)), lambda n: n < size), F.array(size, size + 1))
        return F.transform(sizes, lambda n: F.flatten(F.slice(lines, place, n)))

    return F.filter(F.flatten(F.transform(places, from_place)), lambda x: F.arrays_overlap(x, telling))


def own_licenses(files: DataFrame, threshold: float = THRESHOLD,
                 notices: list[tuple[str, str]] | None = None) -> DataFrame:
    """``path``, ``license`` and ``score`` of the files that hold a notice.

    Every word weighs by its own document frequency over all files; only the
    frequencies of the notices' terms (a few thousand) reach Spark's driver. Runs
    with the same words are compared once. Of several matches in a file the one
    counts that covers most text, weighed by its score.
    """
    spark = files.sparkSession
    known = spark.createDataFrame(notices or NOTICES + license_texts(), "name string, notice string")
    notice_terms = [(r["name"], r["terms"]) for r in known.select("name", terms(F.col("notice")).alias("terms")).collect()]
    counted = reliable_checkpoint(files.select(F.explode(F.array_distinct(F.array_append(
        terms(F.coalesce("text", F.lit(""))), F.lit("")))).alias("term")).groupBy("term").count())
    asked = spark.createDataFrame([(t,) for t in {t for _, ts in notice_terms for t in ts} | {""}], "term string")
    frequency = {r["term"]: r["count"] for r in counted.join(F.broadcast(asked), "term").collect()}
    total = frequency.get("", 0)
    vectors, telling, opening = weigh_notices(notice_terms, frequency, total, threshold)
    fewest = fewest_terms(vectors, {i for i, (_, own) in enumerate(notice_terms) if len(own) > RUN_WORDS}, threshold)
    shares = (spark.createDataFrame(vectors, "number int, name string, term string, share double")
              .groupBy("term").agg(F.collect_list(F.struct("number", "name", "share")).alias("shares")))
    weights = (counted.join(F.broadcast(shares), "term", "left")
               .select("term", "shares", (F.log((total + F.lit(1)) / (F.col("count") + 1)) + 1).alias("idf")))

    mark, begin = (F.array(*[F.lit(t) for t in sorted(words)]) for words in (telling, opening))
    words = F.array_distinct(terms(F.coalesce("text", F.lit(""))))
    named = F.coalesce(F.regexp_extract("path", r"([^/]*)$", 1).rlike(LICENSE_FILE), F.lit(False))

    def looked_at(own: Column) -> Column:
        """Whether a file is compared as a whole (true), by its runs only (false) or not at all (null)."""
        long = [F.size(F.array_intersect(F.split(F.lit(" ".join(sorted(text))), " "), own)) >= count
                for text, count in fewest.items()]
        enough = F.size(own) >= min(fewest.values(), default=0)
        return (F.when(named | (enough & reduce(or_, long, F.lit(False))), True)
                .when(F.arrays_overlap(own, mark), False))

    lines = F.filter(F.transform(F.split(F.regexp_replace("text", r"(?im)^\s*(rem|dnl)\b", ""), r"\R"), terms),
                     lambda x: F.size(x) > 0)
    runs = (files.select("path", "text", F.transform(F.array(words), looked_at)[0].alias("whole"))
            .where("whole is not null and text is not null").select("path", "whole", lines.alias("lines"))
            .select("*", F.filter(F.transform("lines", lambda x, i: F.when(F.arrays_overlap(x, begin), i + 1)),
                                  F.isnotnull).alias("places"))
            .select("path", F.explode(F.concat(_runs(F.col("lines"), F.col("places"), mark), F.when(
                F.col("whole"), F.array(F.flatten("lines"))).otherwise(F.array()))).alias("words"))
            .select("path", F.xxhash64("words").alias("run"), "words"))
    runs = reliable_checkpoint(runs)
    tokens = (runs.select("run", "words").distinct().select("run", F.explode("words").alias("term"))
              .groupBy("run", "term").agg(F.count("*").alias("n")).join(weights, "term")
              .withColumn("weight", (F.log("n") + 1) * F.col("idf")))
    itself = F.array(F.struct(F.lit(-1).alias("number"), F.lit("").alias("name"), F.col("weight").alias("share")))
    products = (tokens.select("run", "weight", F.explode(F.concat(F.coalesce("shares", F.array()), itself)).alias("of"))
                .groupBy("run", "of.number", "of.name").agg(F.sum(F.col("weight") * F.col("of.share")).alias("dot")))
    matched = (products.groupBy("run").agg(
        F.sqrt(F.max(F.when(F.col("number") < 0, F.col("dot")))).alias("length"),
        F.max(F.when(F.col("number") >= 0, F.struct(F.round("dot", 9).alias("dot"), "name"))).alias("best"))
        .select("run", F.col("best.name").alias("license"), "best.dot", (F.col("best.dot") / F.col("length")).alias("score"))
        .where(F.col("score") >= threshold))
    best = F.max(F.struct(F.round(F.col("dot") * F.col("score"), 9), "score", "license")).alias("best")
    return (runs.select("path", "run").join(matched, "run").groupBy("path").agg(best)
            .select("path", "best.license", "best.score"))


def scan_licenses(files: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Every row of ``files`` (``path``, ``text``, others) with its licence.

    Adds ``license``, ``score``, ``basis`` ("notice", "inherited" or null) and
    ``license_file``, the file that a licence is inherited from. If a directory has
    several licence files the first by path counts. Null and empty texts can
    only inherit; a null path has no licence. Rows with one path share their notices.
    Columns of ``files`` with the names of the added ones are replaced.
    """
    own = reliable_checkpoint(own_licenses(files.select("path", "text"), threshold))
    name = F.regexp_extract("path", r"([^/]*)$", 1)
    granted = (own.where(name.rlike(LICENSE_FILE)).groupBy(_directory(F.col("path")).alias("above"))
               .agg(F.min(F.struct(F.col("path").alias("license_file"), F.col("license").alias("inherited"),
                                   F.col("score").alias("file_score"))).alias("grant")))
    directories = files.select(_directory(F.col("path")).alias("directory")).where("directory is not null").distinct()
    parts = F.split("directory", "/")
    above = F.transform(F.sequence(F.lit(0), F.size(parts)), lambda n: F.array_join(F.slice(parts, 1, n), "/"))
    nearest = (directories.select("directory", F.posexplode(above).alias("depth", "above")).join(granted, "above")
               .groupBy("directory").agg(F.max_by("grant", "depth").alias("grant")))
    notices = own.select(F.col("path").alias("noticed"), F.col("license").alias("own"), F.col("score").alias("own_score"))
    grant, has_own = nearest["grant"], notices["own"].isNotNull()
    found = {"license": F.coalesce(notices["own"], grant["inherited"]),
             "score": F.coalesce(notices["own_score"], grant["file_score"]),
             "basis": F.when(has_own, "notice").when(grant.isNotNull(), "inherited"),
             "license_file": F.when(~has_own, grant["license_file"])}
    return (files.join(notices, files["path"] == notices["noticed"], "left")
            .join(nearest, _directory(files["path"]) == nearest["directory"], "left")
            .select(*[files[c] for c in files.columns if c.lower() not in found],
                    *[column.alias(name) for name, column in found.items()]))
