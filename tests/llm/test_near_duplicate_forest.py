"""The prefix forest of the near-duplicate search. All texts are made up."""

import random

from pyspark.sql import functions as F

from pomona.llm import near_duplicates


def mixed_texts(count: int) -> list[str]:
    """Texts that share half of their words, and every tenth also as a close copy."""
    common, texts = " ".join(f"common{i}" for i in range(100)), []
    for i in range(count):
        draw = random.Random(i - i % 10 if i % 10 == 1 else i)
        own = [f"w{draw.randrange(10**6)}" for _ in range(100)]
        if i % 10 == 1:
            own[-1] = "other"
        texts.append(common + " " + " ".join(own))
    return texts


def test_related_texts_are_not_candidates_but_close_copies_are(spark):
    texts = mixed_texts(600)
    sets = [set(s.tolist()) for s in near_duplicates.shingle_sets(texts)]
    links = [sum(i != j and len(a & b) >= 0.8 * len(a | b) for j, b in enumerate(sets)) for i, a in enumerate(sets)]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r for r in near_duplicates.near_duplicate_classes(documents).collect()}
    assert [found[i].links for i in range(600)] == links and sum(links) == 120
    assert all(found[i].class_id == (i - 1 if i % 10 == 1 else i) for i in range(600))

    signed = documents.select(F.col("doc_id").alias("doc"), "text").mapInArrow(
        near_duplicates._signatures(near_duplicates.TRIES * near_duplicates.LONGEST_PREFIX, near_duplicates.WORDS),
        "class long, set_a long, set_b long, n_shingles long, labels binary")
    candidates = near_duplicates.forest_candidates(signed.select("class", "labels")).distinct().collect()
    assert {(max(r), min(r)) for r in candidates} == {(i + 1, i) for i in range(0, 600, 10)}
