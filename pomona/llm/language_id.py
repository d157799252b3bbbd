"""Language identification of texts that may mix languages.

Each language is a smoothed distribution over hashed four-byte grams of the
lower-cased text. A document is a mixture: expectation-maximisation estimates
which share of its words each language wrote, and languages leave the mixture
while a likelihood with a penalty per language does not suffer.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pomona.llm.text_kernels import IS_WORD, batch_slices, encode_texts, word_chunks
from pomona.operators.images import ship_library
from pomona.sources.tables import read_table

UNDETERMINED = "und"
GRAM_BITS = 16
TRAINING_DOCUMENTS = 4000


@dataclass(frozen=True)
class LanguageModel:
    """Log probabilities of hashed grams: one row per gram, one column per
    language."""

    languages: list[str]
    log_probs: np.ndarray


def _gram_codes(piece: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The hashed gram around every word byte (one byte before, two after;
    separators count as one blank), and the index of the first one of every word."""
    inside = np.flatnonzero(IS_WORD[piece])
    if not len(inside):
        return inside, inside
    padded = np.full(len(piece) + 3, 32, dtype=np.uint32)
    padded[1:-2] = np.where(IS_WORD[piece], piece, 32)
    code = padded[inside]
    for step in (1, 2, 3):
        code = (code << np.uint32(8)) | padded[inside + step]
    code = (code * np.uint32(2654435769)) >> np.uint32(32 - GRAM_BITS)
    return code, np.flatnonzero(np.diff(inside, prepend=-2) > 1)


def _count_grams(batches):
    totals: dict[str, np.ndarray] = {}
    for batch in batches:
        for part in batch_slices(batch, "text"):
            labels = np.array(part.column("label").to_pylist(), dtype=object)
            for label in set(labels):
                texts = [t for t, own in zip(part.column("text").to_pylist(), labels) if own == label]
                count = totals.setdefault(label, np.zeros(1 << GRAM_BITS, dtype=np.int64))
                for _, piece in word_chunks(encode_texts(texts, lower=True)[0]):
                    count += np.bincount(_gram_codes(piece)[0], minlength=1 << GRAM_BITS)
    for label, count in totals.items():
        gram = np.flatnonzero(count)
        yield pa.RecordBatch.from_arrays(
            [pa.array([label] * len(gram), pa.string()), pa.array(gram, pa.int64()),
             pa.array(count[gram], pa.int64())], names=["label", "gram", "n"])


def fit_language_model(labelled: DataFrame, text: str = "text", label: str = "lang",
                       documents_per_language: int = TRAINING_DOCUMENTS) -> LanguageModel:
    """Learn one gram distribution per language.

    About ``documents_per_language`` texts of each language are used, picked by
    a hash of the text; rows with a null text or label are left out. The result
    is bounded by languages x 65,536 grams.
    """
    ship_library(labelled.sparkSession)
    rows = labelled.where(F.col(text).isNotNull() & F.col(label).isNotNull()).select(
        F.col(text).alias("text"), F.col(label).cast("string").alias("label"))
    sizes = {r["label"]: r["count"] for r in rows.groupBy("label").count().collect()}
    if not sizes:
        return LanguageModel([], np.zeros((1 << GRAM_BITS, 0), dtype=np.float32))
    share = F.lit(0.0)
    for name, n in sizes.items():
        share = F.when(F.col("label") == name, documents_per_language / n).otherwise(share)
    picked = rows.where(F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < share * (1 << 20))
    counted = (picked.mapInArrow(_count_grams, "label string, gram long, n long")
               .groupBy("label", "gram").agg(F.sum("n").alias("n")).toPandas())
    languages = sorted(sizes)
    counts = np.zeros((1 << GRAM_BITS, len(languages)))
    column = counted["label"].map({name: i for i, name in enumerate(languages)})
    if len(counted):
        counts[counted["gram"].to_numpy(int), column.to_numpy(int)] = counted["n"]
    smoothed = counts + 0.5
    return LanguageModel(languages, np.log(smoothed / smoothed.sum(axis=0)).astype(np.float32))


def _mixture(likely: np.ndarray, starts: np.ndarray, sizes: np.ndarray, allowed: np.ndarray,
             rounds: int = 6) -> tuple[np.ndarray, np.ndarray]:
    """Expectation-maximisation of each document's language shares, and the
    log likelihood under them (relative to each word's best language)."""
    share = allowed / allowed.sum(axis=1, keepdims=True)
    for _ in range(rounds):
        joint = likely * np.repeat(share, sizes, axis=0)
        joint /= joint.sum(axis=1, keepdims=True)
        share = np.add.reduceat(joint, starts, axis=0) / sizes[:, None]
    total = (likely * np.repeat(share, sizes, axis=0)).sum(axis=1)
    return share, np.add.reduceat(np.log(total), starts)


def mixture_shares(scores: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Language shares of documents, and the shares left after selection.

    ``scores`` holds each word's log likelihood per language, documents one
    after the other with ``sizes`` words each (one at least). A language leaves
    the mixture while the likelihood lost costs less than log(words) / 2 for
    its parameter.
    """
    starts = np.cumsum(sizes) - sizes
    likely = np.exp(scores - scores.max(axis=1, keepdims=True)) + np.float32(1e-9)
    allowed = np.ones((len(sizes), scores.shape[1]), dtype=np.float32)
    full, fit = _mixture(likely, starts, sizes, allowed)
    chosen = full.copy()
    price = 0.5 * np.log(sizes + 1.0)
    alone = np.add.reduceat(np.log(likely), starts, axis=0)
    best = alone.argmax(axis=1)
    lost = fit - alone[np.arange(len(sizes)), best]
    single = lost <= price * (scores.shape[1] - 1)
    chosen[single] = np.eye(scores.shape[1], dtype=np.float32)[best[single]]
    open_docs = np.flatnonzero(~single)
    allowed = allowed[open_docs]
    while len(open_docs) and scores.shape[1] > 1:
        current = np.where(allowed > 0, chosen[open_docs], np.inf)
        allowed[np.arange(len(open_docs)), current.argmin(axis=1)] = 0
        words = np.repeat(np.isin(np.arange(len(sizes)), open_docs), sizes)
        own = sizes[open_docs]
        share, smaller = _mixture(likely[words], np.cumsum(own) - own, own, allowed)
        keep = fit[open_docs] - smaller <= price[open_docs]
        chosen[open_docs[keep]], fit[open_docs[keep]] = share[keep], smaller[keep]
        keep_on = keep & (allowed.sum(axis=1) > 1)
        open_docs, allowed = open_docs[keep_on], allowed[keep_on]
    return full, chosen


def _predict(model: LanguageModel, texts: list) -> tuple[list, np.ndarray, list]:
    names = [UNDETERMINED] * len(texts)
    score, found = np.zeros(len(texts)), [[] for _ in texts]
    buffer, ends = encode_texts(texts, lower=True)
    scores, places = [], []
    for offset, piece in word_chunks(buffer):
        codes, first = _gram_codes(piece)
        if len(codes):
            scores.append(np.add.reduceat(model.log_probs[codes], first, axis=0))
            places.append(np.flatnonzero(IS_WORD[piece])[first] + offset)
    if not scores or not model.languages:
        return names, score, found
    counts = np.diff(np.searchsorted(np.concatenate(places), ends), prepend=0)
    filled = np.flatnonzero(counts)
    full, chosen = mixture_shares(np.concatenate(scores), counts[filled])
    for i, all_shares, shares in zip(filled, full, chosen):
        if any(map(str.isalpha, texts[i])):
            top = int(shares.argmax())
            names[i], score[i] = model.languages[top], min(1.0, float(all_shares[top]))
            found[i] = [model.languages[k] for k in np.argsort(-shares) if shares[k] > 0]
    return names, score, found


def identify_languages(documents: DataFrame, model: LanguageModel, text: str = "text",
                       keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The ``keep`` columns with ``lang_pred``, ``score`` and ``languages``.

    ``languages`` lists the selected set, largest share first; ``lang_pred`` is
    its first and ``score`` that language's estimated share of the words. A text
    that is null or has no letter is ``und`` with score 0 and an empty set, as is
    every text if the model knows no language. Repeated rows are scored alike.
    """
    ship_library(documents.sparkSession)
    rows = documents.select(*[F.col(c).alias(f"k{i}") for i, c in enumerate(keep)],
                            F.col(text).alias("text"))
    kept = rows.drop("text").schema
    broadcast = documents.sparkSession.sparkContext.broadcast(model)

    def score(batches):
        for batch in batches:
            for part in batch_slices(batch, "text"):
                names, values, found = _predict(broadcast.value, part.column("text").to_pylist())
                yield pa.RecordBatch.from_arrays(
                    [*(part.column(f.name) for f in kept), pa.array(names, pa.string()),
                     pa.array(values, pa.float64()), pa.array(found, pa.list_(pa.string()))],
                    names=[*(f.name for f in kept), "lang_pred", "score", "languages"])

    schema = ", ".join([*(f"{f.name} {f.dataType.simpleString()}" for f in kept),
                        "lang_pred string, score double, languages array<string>"])
    return rows.mapInArrow(score, schema).toDF(*keep, "lang_pred", "score", "languages")


def held_out(doc_id: str = "doc_id"):
    """True for the fixed quarter of documents that no model learns from."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from the labelled three quarters."""
    documents = read_table(spark, tables_dir, "documents")
    model = fit_language_model(documents.where(~held_out()))
    return identify_languages(documents, model).select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score", "languages")
