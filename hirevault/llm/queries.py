"""Entry points that run the corpus operators with default settings on a folder of tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from hirevault.llm import chat
from hirevault.llm.decontamination import with_contamination
from hirevault.llm.language import fit_language_model, with_language
from hirevault.llm.licenses import with_licenses
from hirevault.llm.line_dedup import remove_shared_blocks
from hirevault.llm.main_text import extract_main_text
from hirevault.llm.near_duplicates import cluster_near_duplicates
from hirevault.llm.packing import plan_sequences
from hirevault.llm.quality import remove_frequent_lines, with_text_metrics
from hirevault.llm.token_counts import count_tokens, load_zipf_vocabulary

MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
IS_HELD_OUT = "coalesce(crc32(string(doc_id)) % 3 = 1, false)"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<name>.parquet`` from ``folder``."""
    return spark.read.parquet(f"{str(folder).rstrip('/')}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    """Return the path of a vocabulary file under ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Compute quality metrics and flag short, repetitive or mostly boilerplate documents."""
    metrics = remove_frequent_lines(
        with_text_metrics(read_table(spark, folder, "documents"))
    )
    failed = f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEATED_PERCENT} * n_words"
    return metrics.selectExpr(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        f"{failed} AS base_failed",
        f"NOT ({failed} OR depleted) AS kept",
        "removed_lines",
        "remaining_words",
    )


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count tokens per document using a unigram model with a 32,000-piece vocabulary."""
    vocabulary = load_zipf_vocabulary(tokenizer_file("piece_bpe_32k.model"))
    return count_tokens(read_table(spark, folder, "documents"), vocabulary)


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster and flag the one to keep."""
    return cluster_near_duplicates(read_table(spark, folder, "documents"))


def main_text(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of each web page."""
    return extract_main_text(read_table(spark, folder, "pages")).selectExpr(
        "page_id",
        "url",
        "text",
        "bigint(length(text)) AS n_chars",
        "* EXCEPT (page_id, url, text)",
    )


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's word overlap with benchmark passages and the items it matches."""
    docs, benchmark = (
        read_table(spark, folder, name) for name in ("documents", "benchmark")
    )
    return with_contamination(docs, benchmark).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(concat_ws(',', item_ids), 256) AS items_sha256",
        "contaminated",
    )


def line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Remove blocks of lines that already appear in an earlier document."""
    return remove_shared_blocks(
        read_table(spark, folder, "documents").select("doc_id", "text")
    )


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Detect the licenses declared in each document."""
    return with_licenses(read_table(spark, folder, "documents")).selectExpr(
        "doc_id", "license", "dice", "concat_ws(',', licenses) AS licenses"
    )


def chat_digests(turns: DataFrame) -> DataFrame:
    """Format conversations, then hash the turns and loss text parsed back from the output."""
    parsed = chat.format_conversations(turns).selectExpr(
        "*",
        f"{chat.parse_turns('text')} AS turns",
        f"{chat.extract_loss_text('segments')} AS learned",
    )
    turns_text = r"concat_ws('', transform(turns, turn -> concat(turn.role, '\n', turn.text, '\n')))"
    return parsed.selectExpr(
        "conv_id",
        "bigint(size(turns)) AS n_turns",
        f"sha2({turns_text}, 256) AS turns_sha256",
        "bigint(length(learned)) AS loss_chars",
        "sha2(learned, 256) AS loss_sha256",
        "bigint(length(text)) AS formatted_chars",
        "valid",
        "complete",
        "first_invalid",
    )


def packed_pieces(docs: DataFrame) -> DataFrame:
    """Assign each document piece a position in a 2,048-token sequence."""
    return plan_sequences(docs, tokenizer_file("word_bpe_49k.json"), by_word=True).drop(
        "digest"
    )


def sequence_packing(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into training sequences, returning one row per piece."""
    return packed_pieces(read_table(spark, folder, "documents"))


def language_id(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language, excluding the ``held_out`` third from training."""
    docs = read_table(spark, folder, "documents")
    model = fit_language_model(docs.filter(f"NOT {IS_HELD_OUT}"))
    return with_language(docs, model).selectExpr(
        "doc_id", f"{IS_HELD_OUT} AS held_out", "lang_pred", "score"
    )
