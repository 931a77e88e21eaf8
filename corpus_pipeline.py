"""Pipeline that turns raw documents into packed training sequences.

Each stage consumes the previous stage's output. Results are checkpointed as Parquet in the
cluster's shared storage, so losing an executor never requires recomputing more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hirevault.llm.decontamination import drop_contaminated
from hirevault.llm.language import fit_language_model, filter_by_language
from hirevault.llm.line_dedup import drop_shared_blocks
from hirevault.llm.near_duplicates import drop_near_duplicates
from hirevault.llm.queries import packed_pieces, read_table
from hirevault.session import materialize_as_parquet


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a language classifier on labelled documents and drop those without a confident match."""
    return filter_by_language(docs, fit_language_model(docs))


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove line blocks that appear in an earlier document, and drop documents left empty."""
    return drop_shared_blocks(docs)


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per near-duplicate cluster."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents contaminated by the ``benchmark`` table in ``sf_dir``."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk a position in a training sequence."""
    return packed_pieces(docs)


STAGES = [
    ("language_id", identify_language),
    ("line_dedup", deduplicate_lines),
    ("near_dedup", deduplicate_documents),
    ("decontamination", decontaminate),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the final output."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize_as_parquet(stage(spark, docs, sf_dir), name)
    return docs
