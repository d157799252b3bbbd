"""Turns raw documents into packed training sequences, stage by stage.

Documents without a recognisable language and abusive ones are dropped, one
document of each group of near duplicates stays, passages repeated across the
corpus are cut out, and the rest is tokenised and packed. Every stage reads what
the one before it wrote, so a lost executor costs at most the stage at work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pomona.llm.language_id import UNDETERMINED, fit_language_model, identify_languages
from pomona.llm.near_duplicates import near_duplicate_classes
from pomona.llm.packing import cut_documents, number_sequences, read_tokenizer
from pomona.llm.repeated_passages import remove_repeated_passages
from pomona.llm.toxicity import fit_severity_model, grade_severity, labelled_sample
from pomona.session import new_work_dir
from pomona.sources.tables import read_table


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with a recognised language; null texts and texts without
    letters go."""
    found = identify_languages(docs, fit_language_model(docs), keep=tuple(docs.columns))
    return found.where(F.col("lang_pred") != UNDETERMINED).select(*docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the severity model does not find abusive."""
    model = fit_severity_model(labelled_sample(docs, read_table(spark, sf_dir, "labels")))
    return grade_severity(docs, model, keep=tuple(docs.columns)).where(~F.col("toxic")).select(*docs.columns)


def keep_one_per_class(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each near-duplicate class."""
    others = (near_duplicate_classes(docs).where(F.col("class_id") != F.col("doc_id"))
              .select(F.col("doc_id").alias("_other")))
    return (docs.join(others, F.col("doc_id") == F.col("_other"), "left_anti")
            .dropDuplicates(["doc_id", "text"]))


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages that also occur elsewhere; a character
    that a cut leaves incomplete goes too, and ``n_chars`` is counted anew."""
    whole = F.regexp_replace(F.make_valid_utf8(F.col("kept").cast("string")), "�", "")
    cut = remove_repeated_passages(docs)
    text = F.when(F.col("n_removed") > 0, whole).otherwise(F.col("text"))
    return (cut.withColumn("text", text)
            .withColumn("n_chars", F.when(F.col("n_removed") > 0, F.length("text").cast("long"))
                        .otherwise(F.col("n_chars"))).select(*docs.columns))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token sequences of power-of-two lengths, each from one document."""
    return number_sequences(cut_documents(docs, read_tokenizer()))


STAGES = [
    ("language", keep_known_languages),
    ("toxicity", drop_toxic),
    ("near_duplicates", keep_one_per_class),
    ("repeated_passages", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, writing each result to the shared folder."""
    work, current = new_work_dir(spark, "corpus-pipeline"), read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, current, sf_dir).write.parquet(f"{work}/{name}")
        current = spark.read.parquet(f"{work}/{name}")
    return current
