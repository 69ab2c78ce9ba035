"""A cleaning pipeline for training corpora: from raw documents to packed sequences.

Each stage takes the documents that the one before kept, and its decisions take effect.
Stages are functions of ``(spark, docs, tables_dir)``; ``run`` writes the result of each as a table and
reads it again for the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from gnssflow.llm import decontamination, line_dedup, near_copies, packing, toxicity
from gnssflow.llm.common import bound_text_batches, broadcast_up_to, read_table, stored


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Documents whose doc_id isn't among the rejected."""
    rejected = stored(rejected.select("doc_id").distinct(), "rejected")
    return docs.join(broadcast_up_to(rejected), "doc_id", "left_anti").select(docs.columns)


def reject_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that a model of the labelled ones finds toxic."""
    bound_text_batches(spark)
    model = toxicity.fit_toxicity(docs, toxicity.training_labels(spark, tables_dir))
    return toxicity.score_toxicity(docs, model, "_toxicity").where("_toxicity < 0.5").select(docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop lines that repeat earlier ones, and documents of which nothing else is left."""
    cleaned = line_dedup.drop_repeated_lines(docs)
    emptied = (F.col("n_dropped") > 0) & (F.trim("text") == "")
    cleaned = cleaned.where(~F.coalesce(emptied, F.lit(False)))
    if "n_chars" in docs.columns:
        cleaned = cleaned.withColumn("n_chars", F.when(F.col("n_dropped") > 0, F.char_length("text").cast("long"))
                                     .otherwise(F.col("n_chars")))
    return cleaned.select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    bound_text_batches(spark)
    return _without(docs, near_copies.near_copies(docs).where("not kept"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold passages of the benchmark."""
    found = decontamination.contamination(docs, read_table(spark, tables_dir, "benchmark"))
    return _without(docs, found.where("contaminated"))


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pack the documents into sequences of 1024 tokens."""
    bound_text_batches(spark)
    return packing.pack_documents(docs)


STAGES = [
    ("toxicity", reject_toxic),
    ("line dedup", drop_repeated_lines),
    ("near copies", drop_near_copies),
    ("decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
