"""From raw documents to token ids for training a language model.

Each stage gets all documents that the one before it kept and drops or changes
some: toxic texts go, groups of near copies shrink to one document, passages of
earlier documents are cut out, documents with benchmark passages go, and the
rest is encoded.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from growthkit.llm.benchmark_overlap import find_benchmark_passages, with_contamination
from growthkit.llm.line_dedup import drop_repeated_lines
from growthkit.llm.sentence_pieces import encode_documents
from growthkit.llm.shingle_join import near_duplicate_groups
from growthkit.llm.storage import saved
from growthkit.llm.toxicity import THRESHOLD, score_toxicity
from growthkit.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents that a model learned from the ``labels`` table doesn't find toxic."""
    scored = score_toxicity(docs, read_table(spark, base_dir, "labels"))
    return scored.where(F.col("score") < THRESHOLD).select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """The document with the smallest id of every group whose five-word runs are 80 % alike."""
    groups = near_duplicate_groups(docs.select("doc_id", "text"), n=5, percent=80)
    return docs.join(groups.where("component_id < doc_id").select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def drop_shared_passages(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """All documents, without lines and passages that stand in one with a smaller id."""
    cut = drop_repeated_lines(docs)
    if "n_chars" in docs.columns:
        cut = cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return cut.select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents of which less than a twentieth stands in the ``benchmark`` table."""
    found = with_contamination(find_benchmark_passages(docs, read_table(spark, base_dir, "benchmark")))
    return found.where(~F.col("contaminated")).select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Every document's piece ids."""
    return encode_documents(docs).select("doc_id", "lang", "source", "piece_ids")


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("shared passages", drop_shared_passages),
    ("benchmark passages", drop_contaminated),
    ("token ids", encode),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Applies all stages to the ``documents`` table; each one's result is written before the next reads it."""
    docs = read_table(spark, base_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, base_dir), name.replace(" ", "-"))
    return docs
