"""Ranked search against scoring every document. All texts are made up."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from pomona.llm import ranked_search
from pomona.llm.ranked_search import best_columns, build_treap, rank_documents

TERM = re.compile(r"[0-9A-Za-z\u0080-\U0010ffff]+")


def terms(text) -> list:
    return [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in TERM.findall(text or "")]


def expected(documents: list, items: list, k: int) -> dict:
    counted = [(i, Counter(terms(t))) for i, t in documents if terms(t)]
    n, words = len(counted), sum(c.total() for _, c in counted)
    df = Counter(t for _, c in counted for t in c)
    ranks = {}
    for item, text in items:
        scores = []
        for doc, c in counted:
            m = 50 + 50 * c.total() * n // words
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 20 * m))
                        for t in set(terms(text)))
            if score > 0:
                scores.append((-score, doc))
        ranks[item] = [(r, doc, -s) for r, (s, doc) in enumerate(sorted(scores)[:k], 1)]
    return {item: rows for item, rows in ranks.items() if rows}


def ranking(frame) -> dict:
    found = {}
    for r in sorted(frame.collect(), key=lambda r: (r.item_id, r["rank"])):
        found.setdefault(r.item_id, []).append((r["rank"], r.doc_id, r.score))
    return found


@pytest.fixture(scope="module")
def documents():
    draw = random.Random(9)
    words = ["Tala", "moren", "sif", "ÉTÉ", "été", "brint", "漢字", "quel", "x9", "9", "naïve", "gart"] + [f"w{i}" for i in range(60)]
    weights = [1 / (i + 1) for i in range(len(words))]
    rows = [(i, draw.choice(" ,.-\n").join(draw.choices(words, weights, k=draw.randint(1, 80)))) for i in range(700)]
    return rows + [(700, None), (701, ""), (702, "!?"), (703, rows[5][1]), (704, rows[5][1]), (705, rows[5][1] * 3000)]


def test_ranks_match_scoring_all_documents(spark, documents, monkeypatch):
    monkeypatch.setattr(ranked_search, "GRID_BYTES", 2000)
    monkeypatch.setattr(ranked_search, "ITEMS_AT_ONCE", 5)
    items = [(i, documents[i * 7][1]) for i in range(9)] + [(20, None), (21, "nowhere found"), (22, "SIF sif w59 w58"), (23, "tala")]
    rows = spark.createDataFrame([(i, t, 1, "x") for i, t in documents], "doc_id long, text string, score int, item string")
    queries = spark.createDataFrame(items + items[:2], "item_id long, text string")
    assert ranking(rank_documents(rows, queries, k=12)) == expected(documents, items, 12)


def test_best_columns_of_any_treap():
    draw = np.random.default_rng(3)
    for rows, columns in ((1, 1), (1, 300), (40, 1), (37, 900), (300, 50)):
        grid = draw.integers(0, 50, (rows, columns)) * (draw.random((rows, columns)) < 0.2)
        grid[0, 0] = 7
        r, c = np.nonzero(grid)
        treap = build_treap(r, c, grid[r, c])
        for _ in range(5):
            some = np.unique(draw.integers(0, rows, 8))
            sums = grid[some].sum(axis=0)
            found, scores = best_columns(treap, some, 10, np.array([3, 90]))
            least = max(1, np.sort(np.concatenate([sums, [3, 90]]))[::-1][:10][-1] if columns > 10 else 1)
            assert set(np.flatnonzero(sums >= least)) <= set(found.tolist())
            assert (sums[found] == scores).all()


def test_null_keys_repeated_documents_and_empty_tables(spark):
    rows = [(1, "red fox"), (1, "red fox"), (None, "red"), (2, "blue"), (3, "green")]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    items = spark.createDataFrame([(4, "red")], "item_id long, text string")
    found = rank_documents(documents, items).collect()
    assert [(r["rank"], r.doc_id) for r in sorted(found, key=lambda r: r["rank"])] == [(1, 1), (2, 1)]
    assert rank_documents(documents.limit(0), items).collect() == []
    assert rank_documents(documents, items.limit(0)).collect() == []
