"""Language identification by sparse logistic regression on TF-IDF character n-grams.

Document frequencies are computed over all labelled documents. The weights are fitted on a bounded
sample: in each epoch, every shard runs FTRL over its examples and Spark averages the per-shard
updates. A fifth of the sample is held out for temperature calibration. Prediction uses the full
text of each document and requires no shuffle. A model has ``FEATURES`` weights per language,
regardless of corpus size.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirevault.functions.expressions import sql_literals, aliased_columns
from hirevault.llm.arrays import slice_batches
from hirevault.llm.char_ngrams import FEATURES, SparseRows, count_ngrams, tf_idf
from hirevault.llm.columns import (
    UTF8_TEXT,
    restore_columns,
    stash_columns,
    with_struct_fields,
)
from hirevault.llm.softmax import Ftrl, fit_temperature
from hirevault.operators.ranking import top_per_group
from hirevault.session import materialize_as_parquet

UNDETERMINED = "und"
MAX_NGRAM_LENGTH = 4
MAX_LANGUAGES = 256
EXAMPLES_PER_SHARD = 1500
CALIBRATE_EVERY = 5
SLICE_BYTES = 128 * 2**10
_HAS_LETTER = r"text RLIKE r'\p{L}'"


@dataclass(frozen=True)
class LanguageModel:
    """A language classifier with an ``idf`` per feature and a row of ``weights`` per language."""

    languages: tuple[str, ...]
    idf: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0


def fit_language_model(
    labelled_docs: DataFrame,
    max_examples: int = 12_000,
    epochs: int = 3,
    optimizer: Ftrl = Ftrl(),
) -> LanguageModel:
    """Train a language classifier on the ``text`` and ``lang`` columns.

    Rows with a null in either column or no letters in the text are ignored. ``max_examples`` caps
    the training sample, which is deduplicated and has an equal quota per language. If there are no
    valid rows, returns an empty model with no languages.
    """
    valid_docs = labelled_docs.selectExpr(
        "string(lang) AS lang", f"{UTF8_TEXT} AS text"
    ).filter(f"lang IS NOT NULL AND {_HAS_LETTER}")
    digests = materialize_as_parquet(
        valid_docs.selectExpr("lang", "xxhash64(text) AS digest").distinct(), "texts"
    )
    lang_counts = dict(
        digests.groupBy("lang").count().limit(MAX_LANGUAGES + 1).collect()
    )
    languages = tuple(sorted(lang_counts))
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    if not languages:
        return LanguageModel(
            (), np.ones(FEATURES, np.float32), np.zeros((0, FEATURES), np.float32)
        )
    idf = _inverse_document_frequencies(valid_docs)
    sampled_digests = select_lowest_digests(
        digests, lang_counts, max(1, max_examples // len(languages))
    )
    sample = _sample_examples(valid_docs, sampled_digests, languages)
    train_examples = sample.filter("NOT calibrates")
    num_shards = -(-train_examples.count() // EXAMPLES_PER_SHARD)
    state = np.zeros((2, FEATURES, len(languages)), np.float32)
    for epoch in range(epochs):
        state = _train_epoch(train_examples, idf, state, optimizer, num_shards, epoch)
    model = LanguageModel(
        languages, idf, np.ascontiguousarray(optimizer.weights(state).T)
    )
    return replace(
        model, temperature=_calibrate_temperature(sample.filter("calibrates"), model)
    )


def with_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add the predicted language as ``lang_pred`` and its probability as ``score``.

    Ties are broken alphabetically. Texts that are null or have no letters get ``und`` and a score
    of 0, as do all texts if the model is empty. Each prediction depends only on that row's text.
    """
    return restore_columns(
        _predict_language(docs, model), docs, lang_pred="lang_pred", score="score"
    )


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = 0.5,
    wanted: Iterable[str] | None = None,
) -> DataFrame:
    """Keep rows predicted as a ``wanted`` language (default: any) with at least ``min_score``.

    Rows are returned unchanged. An empty model cannot classify, so it keeps every text that
    contains a letter.
    """
    if not model.languages:
        return docs.filter(_HAS_LETTER)
    is_allowed = F.col("lang_pred").isin(
        list(model.languages if wanted is None else wanted)
    )
    return restore_columns(
        _predict_language(docs, model).filter(
            is_allowed & (F.col("score") >= min_score)
        ),
        docs,
    )


def select_lowest_digests(
    digests: DataFrame, lang_counts: Mapping[str, int], wanted: int
) -> DataFrame:
    """Return the ``wanted`` lowest digests per language, with their rank in ``place``.

    Digests are uniformly distributed, so a cutoff can be estimated from each language's digest
    count in ``lang_counts``. Only digests below the cutoff, which includes a margin of eight
    standard deviations, are ranked. Each task gets about ``wanted`` rows regardless of skew.
    """
    expected_rows = wanted + 8 * wanted**0.5 + 32
    count_expr = f"map({sql_literals(value for entry in lang_counts.items() for value in entry)})[lang]"
    candidates = digests.filter(
        f"digest / {2**64}D + 0.5D <= {expected_rows}D / {count_expr}"
    )
    return top_per_group(candidates, ["lang"], "digest", wanted)


def _predict_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    df = stash_columns(docs, text=UTF8_TEXT)
    fallback_expr = f"named_struct('lang_pred', '{UNDETERMINED}', 'score', 0D)"
    if not model.languages:
        return with_struct_fields(df, fallback_expr)
    argmax_expr = "int(array_position(logits, array_max(logits)))"
    prediction_expr = f"""named_struct(
        'lang_pred', element_at(array({sql_literals(model.languages)}), {argmax_expr}),
        'score', 1 / aggregate(logits, 0D, (sum, logit) -> sum + exp(logit - array_max(logits))))"""
    return with_struct_fields(
        _with_logits(df, model),
        f"IF({_HAS_LETTER}, {prediction_expr}, {fallback_expr})",
    )


def _with_logits(df: DataFrame, model: LanguageModel) -> DataFrame:
    broadcast_model = df.sparkSession.sparkContext.broadcast(
        (model.idf, model.weights / model.temperature)
    )

    def compute_logits(texts: pa.Array) -> pa.Array:
        idf, weights = broadcast_model.value
        logits = np.concatenate(
            [tf_idf(counts, idf).dot(weights) for counts in _iter_ngram_counts(texts)]
        )
        offsets = np.arange(len(texts) + 1, dtype=np.int32) * len(weights)
        return pa.ListArray.from_arrays(offsets, logits.ravel().astype(np.float64))

    return df.withColumn("logits", F.arrow_udf(compute_logits, "ARRAY<DOUBLE>")("text"))


def _iter_ngram_counts(texts: pa.Array | pa.ChunkedArray) -> Iterator[SparseRows]:
    """Yield n-gram counts in small batches so that the arrays fit in the CPU cache."""
    for batch in slice_batches(
        pa.table({"text": texts}).to_batches(), SLICE_BYTES, row_bytes=32
    ):
        yield count_ngrams(batch["text"], MAX_NGRAM_LENGTH)


def _inverse_document_frequencies(docs: DataFrame) -> np.ndarray:
    def count_doc_freqs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        doc_freqs = np.zeros(FEATURES, np.int64)
        for batch in batches:
            for counts in _iter_ngram_counts(batch["text"]):
                np.add.at(doc_freqs, counts.features, 1)
        features = np.flatnonzero(doc_freqs)
        yield pa.record_batch({"feature": features, "documents": doc_freqs[features]})

    partial_counts = docs.select("text").mapInArrow(
        count_doc_freqs, "feature BIGINT, documents BIGINT"
    )
    totals = (
        partial_counts.groupBy("feature")
        .agg(*aliased_columns(documents="sum(documents)"))
        .toArrow()
    )
    doc_freqs = np.zeros(FEATURES)
    doc_freqs[totals["feature"].to_numpy()] = totals["documents"].to_numpy()
    # Every text is padded with a space, so the maximum document frequency is the document count.
    return (1 + np.log((1 + doc_freqs.max()) / (1 + doc_freqs))).astype(np.float32)


def _sample_examples(
    docs: DataFrame, sampled_digests: DataFrame, languages: tuple[str, ...]
) -> DataFrame:
    texts = docs.selectExpr("*", "xxhash64(text) AS digest")
    sample = texts.join(F.broadcast(sampled_digests), ["lang", "digest"]).selectExpr(
        "text",
        f"array_position(array({sql_literals(languages)}), lang) - 1 AS label",
        f"place % {CALIBRATE_EVERY} = 0 AS calibrates",
    )
    return materialize_as_parquet(sample.distinct(), "language-examples")


def _train_epoch(
    examples: DataFrame,
    idf: np.ndarray,
    state: np.ndarray,
    optimizer: Ftrl,
    num_shards: int,
    epoch: int,
) -> np.ndarray:
    broadcast_params = examples.sparkSession.sparkContext.broadcast((idf, state))

    def train_shard(shard: pa.Table) -> pa.Table:
        local_idf, initial_state = broadcast_params.value
        shard = shard.sort_by("shuffled")
        local_state = initial_state.copy()
        labels = iter(shard["label"].to_pylist())
        for counts in _iter_ngram_counts(shard["text"]):
            vectors = tf_idf(counts, local_idf)
            for row in range(len(vectors.offsets) - 1):
                optimizer.step(local_state, *vectors.of(row), next(labels))
        deltas = (local_state - initial_state).ravel()
        indices = np.flatnonzero(deltas)
        return pa.table({"cell": indices, "change": deltas[indices]})

    delta_sums = (
        examples.selectExpr(
            "text", "label", f"xxhash64(text, label, {epoch}) AS shuffled"
        )
        .selectExpr("*", f"pmod(shuffled, {num_shards}) AS shard")
        .groupBy("shard")
        .applyInArrow(train_shard, "cell BIGINT, change FLOAT")
        .groupBy("cell")
        .agg(*aliased_columns(change="sum(change)"))
        .toArrow()
    )
    broadcast_params.destroy()
    new_state = state.copy()
    new_state.flat[delta_sums["cell"].to_numpy()] += (
        delta_sums["change"].to_numpy() / num_shards
    )
    return new_state


def _calibrate_temperature(holdout: DataFrame, model: LanguageModel) -> float:
    scored = sorted(_with_logits(holdout, model).select("label", "logits").collect())
    labels, logits = (
        np.array([row[name] for row in scored]) for name in ("label", "logits")
    )
    return fit_temperature(logits, labels)
