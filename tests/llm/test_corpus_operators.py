"""Every operator against a plain statement of its result on small rows.

All texts here but the licences are made up for the tests.
"""

import hashlib
import json
import os
import random
import textwrap
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from pomona.llm import (byte_bpe, fingerprints, language_id, license_scan, near_duplicates, packing,
                        repeated_passages, toxicity, vector_search, web_archives)
from pomona.operators.components import connected_components

WORDS = ["tala", "moren", "sif", "okar", "velu", "brint", "hosa", "quel", "nimdo", "ezra", "pflo", "gart"]


def prose(seed: int, words: int) -> str:
    draw = random.Random(seed)
    return " ".join(draw.choice(WORDS) + draw.choice(WORDS) for _ in range(words))


@pytest.fixture(scope="module")
def texts():
    base, shared = prose(1, 120), prose(2, 60)
    edited = base.split()
    edited[60] = "changed"
    return [base, base, " ".join(edited), prose(3, 90) + " " + shared, shared + " " + prose(4, 70), None, "", "!?", "one",
            "ab" * 400, "naïve Ωmega 日本語 " * 30, prose(5, 4000), "x" * 199, "x" * 200]


@pytest.fixture(scope="module")
def documents(spark, texts):
    rows = [(i, t, "en", "made", 7) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, key string, shingles int")


def test_components_of_chains_stars_and_loops(spark):
    edges = [(i, i + 1) for i in range(1, 30)] + [(100, i) for i in range(101, 130)] + [(7, 7), (None, 3)]
    found = connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert {r.node: r.component for r in found} == {**{i: 1 for i in range(1, 31)}, **{i: 100 for i in range(100, 130)}}


def test_near_duplicates_match_comparing_all_pairs(documents, texts):
    sets = [set(s.tolist()) for s in near_duplicates.shingle_sets(texts)]
    links = [sum(bool(a) and i != j and len(a & b) >= 0.8 * len(a | b) for j, b in enumerate(sets))
             for i, a in enumerate(sets)]
    found = {r.doc_id: r for r in near_duplicates.near_duplicate_classes(documents).collect()}
    assert [found[i].links for i in range(len(texts))] == links
    assert [found[i].class_id for i in range(3)] == [0, 0, 0]
    assert found[5].class_id == 5


def test_prefixes_shorten_until_the_recall_is_reached():
    assert near_duplicates.prefix_length(0.99) > near_duplicates.prefix_length(0.8) > near_duplicates.prefix_length(0.5)


def plain_removal(texts, window):
    data = [(t or "").encode() for t in texts]
    times = Counter(d[i:i + window] for d in data for i in range(len(d) - window + 1))
    for d in data:
        gone = np.zeros(len(d) + 1, dtype=bool)
        for i in range(len(d) - window + 1):
            if times[d[i:i + window]] > 1:
                gone[i:i + window] = True
        yield bytes(np.frombuffer(d, np.uint8)[~gone[:-1]]), int(gone.sum()), int((np.diff(gone.astype(int)) == -1).sum())


@pytest.mark.parametrize("window", [200, 40, 10])
def test_repeated_passages_match_counting_every_string(spark, texts, window):
    line = prose(99, 60)
    several = [*texts, "a" * 500, "xyz" * 90, line, prose(98, 30) + line[:230], "é" * 100,
               *(prose(100 + i, i) + line[i:] + prose(200 + i, 40 - i) for i in range(40)),
               *(line[:window + i] for i in range(5))]
    rows = spark.createDataFrame(list(enumerate(several)), "doc_id long, text string")
    found = {r.doc_id: r for r in repeated_passages.remove_repeated_passages(rows, window=window).collect()}
    for i, (kept, removed, spans) in enumerate(plain_removal(several, window)):
        assert (bytes(found[i].kept or b""), found[i].n_removed, found[i].n_spans) == (kept, removed, spans)


def test_windows_keep_the_rightmost_minimum(spark):
    row = spark.createDataFrame([("a b a b a b a b",), ("",)], "text string").select(
        fingerprints.as_text(fingerprints.winnow(F.col("text"), words=1, window=4)).alias("f")).collect()
    places = [int(x.split("@")[1]) for x in row[0].f.split()]
    assert places in ([2, 4, 6], [3, 5, 7]) and len(row[1].f.split()) == 1


def test_fingerprints_of_edits(documents, texts):
    found = {r.doc_id: r for r in fingerprints.fingerprint_edits(documents).collect()}
    for i, text in enumerate(texts):
        text, after = text or "", texts[(i + 1) % len(texts)] or ""
        quarter = len(text) // 4
        edited = text[:len(text) - quarter] + after[:quarter]
        assert found[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
    assert found[0].fingerprint == found[1].fingerprint and found[0].near_next == 1.0
    assert 0.4 < found[11].near_edited < 0.8


def test_archives_round_trip(spark, tmp_path):
    big = "<p>" + prose(8, 50)
    pages = [(3, "http://a.example/ü", big), (1, None, big), (2, "http://b.example", "tiny"), (4, "u", "tiny"), (5, "u", None)]
    frame = spark.createDataFrame(pages, "page_id long, url string, html string")
    records = web_archives.choose_revisits(web_archives.write_whole_archives(frame, str(tmp_path)))
    archives = web_archives.normalise_archives(records, str(tmp_path))
    found = {r.page_id: r for r in web_archives.read_archives(archives).collect()}
    for page, _, html in pages:
        payload = (html or "").encode()
        assert (found[page].payload_bytes, found[page].payload_digest) == (len(payload), hashlib.sha256(payload).hexdigest())
    assert [(found[i].record_type, found[i].refers_to) for i in (1, 3, 4)] == [
        ("response", None), ("revisit", 1), ("response", None)]
    one = found[3]
    with open(one.archive.removeprefix("file:"), "rb") as archive:
        archive.seek(one.offset)
        assert zlib.decompressobj(wbits=31).decompress(archive.read()).startswith(b"WARC/1.1")
    assert all(json.loads(line)["length"] for line in open(one.archive.removeprefix("file:") + ".index"))


def odd_strings():
    draw = random.Random(4)
    letters = "aAeE'sS.t,!H ̱́é«Σ1²½\nİ<|>日"
    return ["".join(draw.choice(letters) for _ in range(50)) for _ in range(300)] + [
        "<|endoftext|>", "Don't I'LL l'été", "a \t\n  b", "ab" * 700]


def test_byte_bpe_equals_tiktoken(documents, texts):
    import tiktoken
    with open(os.path.join(os.environ["TOKENIZER_DIR"], byte_bpe.RANKS_FILE), "rb") as file:
        data = file.read()
    ranks = byte_bpe.parse_ranks(data)
    known = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    codec = byte_bpe.TextCodec(ranks)
    for text in [*odd_strings(), *(t or "" for t in texts)]:
        numbers = codec.encode(text)
        assert numbers == ",".join(map(str, known.encode_ordinary(text)))
        assert "".join(codec.decode(numbers)) == text
    found = {r.doc_id: r for r in byte_bpe.encode_documents(documents, data).collect()}
    assert found[5].n_tokens == 0 and found[0].ids == known.encode_ordinary(texts[0])


def test_packing_equals_tokenising_whole_texts(documents, texts):
    from tokenizers import Tokenizer
    definition = packing.read_tokenizer()
    plain = Tokenizer.from_str(definition)
    plain.encode_special_tokens = True
    strings = odd_strings()
    ids, counts = packing.WordTokenizer(definition).encode(strings)
    for text, own in zip(strings, np.split(ids, np.cumsum(counts)[:-1])):
        assert own.tolist() == plain.encode(text, add_special_tokens=False).ids
    rows = packing.number_sequences(packing.cut_documents(documents, definition)).collect()
    assert len({r.sequence_id for r in rows}) == len(rows)
    for i, text in enumerate(texts):
        pieces = sorted((r.start, r.length, list(r.ids)) for r in rows if r.doc_id == i)
        assert [x for p in pieces for x in p[2]] == [*plain.encode(text or "", add_special_tokens=False).ids, 2]
        assert all(n == len(own) and n & (n - 1) == 0 and n <= 4096 for _, n, own in pieces)


def test_languages_and_mixtures(spark):
    draw = random.Random(6)
    stems = {"aa": ["kala", "moi", "suo"], "bb": ["grz", "szcz", "wyb"]}

    def text(name, n=60):
        return " ".join(draw.choice(stems[name]) + draw.choice(stems[name]) for _ in range(n))
    rows = [(i, text(name), name) for i, name in enumerate(["aa", "bb"] * 40)]
    model = language_id.fit_language_model(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    asked = [(0, text("aa")), (1, text("bb")), (2, text("aa", 80) + " " + text("bb", 40)), (3, None), (4, "12 !?")]
    found = [r for r in language_id.identify_languages(
        spark.createDataFrame(asked, "doc_id long, text string"), model).orderBy("doc_id").collect()]
    assert [r.lang_pred for r in found] == ["aa", "bb", "aa", "und", "und"]
    assert found[2].languages == ["aa", "bb"] and 0.55 < found[2].score < 0.8


def test_severity_of_held_out_texts(spark):
    rude = ["zounds", "blastard", "fiendling"]
    rows = []
    for i in range(240):
        words = prose(1000 + i, 40).split()
        if i % 3 == 0:
            words[5:5] = random.Random(i).choices(rude, k=1 + i % 4)
        rows.append((i, " ".join(words), int(i % 3 == 0)))
    frame = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit_severity_model(frame.where("doc_id < 160"))
    assert (np.diff(model.thresholds) > 0).all()
    found = toxicity.grade_severity(frame.where("doc_id >= 160"), model, keep=("doc_id", "toxic")).toDF(
        "doc_id", "label", "severity", "grade", "toxic").collect()
    assert np.mean([r.toxic == bool(r.label) for r in found]) > 0.97


def test_nearest_vectors(spark):
    draw = np.random.default_rng(9)
    vectors = draw.standard_normal((3000, 16))
    vectors[50:90] = vectors[7]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [
        (9000, None), (9020, [0.0] * 16), (9040, [float("nan")] * 16), (9060, [None] * 16)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = vector_search.nearest_neighbours(frame, F.col("vec_id") % 20 == 0).toPandas()
    hits = 0
    for query, own in found.groupby("query_id"):
        scores = (vectors * vectors[query]).sum(axis=1)
        scores[query] = -np.inf
        hits += len(set(own["vec_id"]) & set(np.lexsort((np.arange(3000), -scores))[:20]))
    assert found["query_id"].nunique() == 150 and hits / 3000 >= 0.9


def test_scattered_vectors_beside_tight_groups_and_small_tables(spark):
    draw = np.random.default_rng(3)
    centres = draw.standard_normal((4, 16))
    groups = np.repeat(centres, 1000, axis=0) + 0.01 * draw.standard_normal((4000, 16))
    for vectors, first, wanted in [(np.vstack([groups, draw.standard_normal((400, 16))]), 4000, 0.9),
                                   (draw.standard_normal((10, 16)), 0, 1.0)]:
        frame = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
        asked, k = range(first, len(vectors), 5), min(20, len(vectors) - 1)
        found = vector_search.nearest_neighbours(frame, (F.col("vec_id") >= first) & (F.col("vec_id") % 5 == 0)).toPandas()
        hits = 0
        for query in asked:
            scores = vectors @ vectors[query]
            scores[query] = -np.inf
            own = found[found["query_id"] == query]["vec_id"]
            assert len(own) == k
            hits += len(set(own) & set(np.argsort(-scores)[:k]))
        assert hits >= wanted * k * len(asked)


def test_licences_are_found_and_inherited(spark):
    files = [("a/LICENSE", "Released under the MIT License."), ("a/b/c/x.py", prose(1, 30)), ("a/b/LICENSE.txt", "nothing"),
             ("a/y.py", "code\n# Licensed under the Apache License, Version 2.0.\n"), ("z/w.py", None), ("top.py", "")]
    found = {r.path: r for r in license_scan.scan_licenses(spark.createDataFrame(files, "path string, text string")).collect()}
    assert (found["a/b/c/x.py"].license, found["a/b/c/x.py"].license_file) == ("MIT", "a/LICENSE")
    assert (found["a/y.py"].license, found["a/y.py"].basis) == ("Apache-2.0", "notice")
    assert found["z/w.py"].license is None and found["top.py"].license is None


def test_common_words_beside_a_notice_weigh_little(spark):
    files = [(f"src/{i}.py", f"made for {prose(i, 5)}") for i in range(300)] + [("one.py", "Released for all under the MIT License")]
    found = license_scan.own_licenses(spark.createDataFrame(files, "path string, text string")).collect()
    texts = [set(t.lower().split()) for _, t in files]
    weight = {w: np.log((len(files) + 1) / (sum(w in t for t in texts) + 1)) + 1 for w in texts[-1]}
    notice = sum(weight[w] ** 2 for w in ("released", "under", "the", "mit", "license"))
    assert [(r.path, r.license) for r in found] == [("one.py", "MIT")]
    assert found[0].score == pytest.approx(np.sqrt(notice / sum(w ** 2 for w in weight.values())))


def test_wrapped_headers_and_licence_files(spark):
    header = ("This program is free software{} you can redistribute it and/or modify it under the terms of the GNU General "
              "Public License as published by the Free Software Foundation{} either version {} of the License, or (at "
              "your option) any later version.")
    texts = dict(license_scan.license_texts())

    def source(i, notice, mark, width):
        comment = [f"{mark} Copyright (C) 2011 {prose(i, 2)}", mark, *(
            f"{mark} {line}" for part in notice.split("\n\n") for line in [*textwrap.wrap(part, width), ""])]
        return "\n".join([*comment, *(prose(10 * i + j, 8) for j in range(20))])
    files = [(name, path, source(i, notice, mark, width)) for i, (name, path, notice, mark, width) in enumerate([
        ("GPL-2.0", "a.c", header.format(";", ";", 2), " *", 70), ("GPL-3.0", "b.c", header.format(":", ",", 3), " *", 70),
        ("GPL-2.0", "c.py", header.format(";", ";", 2), "#", 40), ("GPL-3.0", "d.bas", header.format(":", ",", 3), "REM", 50),
        ("GPL-2.0", "e.c", "This work is licensed under the GNU General Public License, version 2.", "//", 68),
        *((name, f"{name}.js", texts[name], "//", 72) for name in ("MIT", "BSD-2-Clause", "BSD-3-Clause", "ISC"))])]
    files += [(name, f"{name}/COPYING", f"Copyright 2011 {prose(7, 2)}\n\n{text}") for name, text in texts.items()]
    files += [(name, f"docs/{name}.txt", text) for name, text in texts.items()]
    files += [(None, f"{i}.c", prose(i, 30)) for i in range(100)]
    found = license_scan.own_licenses(spark.createDataFrame([f[1:] for f in files], "path string, text string")).collect()
    assert {r.path: r.license for r in found} == {path: name for name, path, _ in files if name}


def test_long_licences_take_more_than_common_english_words(spark):
    words = sorted(set(" ".join(dict(license_scan.license_texts()).values()).split()), key=len)[:150]
    draw = random.Random(4)
    files = [(f"{i}.txt", " ".join(draw.choices(words, k=3000))) for i in range(20)]
    assert license_scan.own_licenses(spark.createDataFrame(files, "path string, text string")).count() == 0


def test_columns_named_like_the_steps_of_the_scan(spark):
    row = ("a/LICENSE", "Released under the MIT License.", "d", 1, "n", "old", "w")
    files = spark.createDataFrame([row, row, (None, None, *row[2:])], "path string, text string, directory string, grant int, "
                                                       "noticed string, license string, whole string")
    found = license_scan.scan_licenses(files)
    assert found.columns == ["path", "text", "directory", "grant", "noticed", "whole", "license", "score", "basis", "license_file"]
    assert [r.license for r in found.orderBy("path").collect()] == [None, "MIT", "MIT"]


EMPTY = "doc_id long, text string, lang string"


@pytest.mark.parametrize("operator", [
    near_duplicates.near_duplicate_classes, repeated_passages.remove_repeated_passages, fingerprints.fingerprint_edits,
    lambda d: language_id.identify_languages(d, language_id.fit_language_model(d)),
    lambda d: toxicity.grade_severity(d, toxicity.fit_severity_model(d.withColumn("toxic", F.lit(1)))),
    lambda d: packing.number_sequences(packing.cut_documents(d, packing.read_tokenizer())),
    lambda d: license_scan.scan_licenses(d.withColumn("path", F.col("lang"))),
    lambda d: vector_search.nearest_neighbours(d.select(F.col("doc_id").alias("vec_id"), F.array(F.lit(1.0)).alias("embedding")), F.lit(True)),
])
def test_empty_tables_give_empty_results(spark, operator):
    assert operator(spark.createDataFrame([], EMPTY)).count() == 0


@pytest.mark.parametrize("text", ["½ ²", "① Ⅷ", "12 _ 3", ""])
def test_number_signs_are_no_letters(spark, text):
    learnt = spark.createDataFrame([("the red house", "en"), ("la casa roja", "es")], "text string, lang string")
    model = language_id.fit_language_model(learnt)
    row = language_id.identify_languages(spark.createDataFrame([(1, text)], "doc_id long, text string"), model).first()
    assert row.lang_pred == "und" and row.score == 0
