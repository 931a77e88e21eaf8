"""Feature engineering for the vacancy models.

Each example has a list of ``tokens``, such as title words or ``area_id=12``. Every token is hashed
to a feature regardless of frequency; regularization limits the influence of rare ones. Spark's
regressions hold their coefficients on the driver, so they are fitted on a fixed number of the most
frequent features. The remaining coefficients are learned, stored and applied as a DataFrame.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.feature import CountVectorizerModel, HashingTF
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirevault.functions.expressions import aliased_columns
from hirevault.operators.joins import skew_safe_join
from hirevault.session import materialize_as_parquet

# Hold out every fifth vacancy so that accuracy can be measured on unseen data.
IS_HELD_OUT = "vacancy_id % 5 = 0"
# Size the hash space so that collisions are rare.
FEATURES_PER_TOKEN = 16
MIN_FEATURES, MAX_FEATURES = 2**14, 2**22
COMMON_FEATURES = 2**13


def category_tokens(**categories: str) -> str:
    """Return SQL for an array of one ``name=value`` token per category, including null values."""
    tokens = (
        f"concat('{name}=', coalesce(string({sql}), ''))"
        for name, sql in categories.items()
    )
    return f"array({', '.join(tokens)})"


@dataclass(frozen=True)
class Vectorizer:
    """Splits hashed tokens into ``common`` features, used by the regression, and rare features."""

    hashing: HashingTF
    common: Sequence[str]
    numbering: CountVectorizerModel
    has_rare: bool

    def transform(self, rows: DataFrame) -> DataFrame:
        """Replace ``tokens`` with a vector of common ``features`` and an array of ``rare`` ones."""
        rare_expr = "CAST(array() AS ARRAY<INT>)"
        if self.has_rare:
            rare_expr = (
                f"filter(hashes, feature -> feature NOT IN ({', '.join(self.common)}))"
            )
        split_df = _hash_tokens(rows, self.hashing).selectExpr(
            "* EXCEPT (hashes)",
            f"{rare_expr} AS rare",
            "CAST(hashes AS ARRAY<STRING>) AS hashes",
        )
        return self.numbering.transform(split_df).drop("hashes")

    def for_fitting(self, train_df: DataFrame) -> DataFrame:
        """Vectorize and coalesce to one partition per core, as each sends a gradient per iteration."""
        num_cores = train_df.sparkSession.sparkContext.defaultParallelism
        return self.transform(train_df).coalesce(num_cores)

    def with_rare_effects(
        self,
        scored_df: DataFrame,
        residuals_df: DataFrame,
        num_outputs: int,
        prior: float,
    ) -> DataFrame:
        """Add the ``effects`` of each row's ``rare`` features on each model output.

        ``residuals_df`` holds each training row's ``rare`` and ``weight``, plus the regression's
        per-output ``residuals`` and loss ``curvatures``. Each coefficient is one regularized Newton
        step from that fit, shared among a row's rare features and damped where the loss is flat.
        """

        def per_output_array(template: str) -> str:
            return (
                f"array({', '.join(template.format(n=n) for n in range(num_outputs))})"
            )

        if not self.has_rare:
            return scored_df.selectExpr("*", f"{per_output_array('0D')} AS effects")
        gradient = "sum(weight * residuals[{n}])"
        curvature = "sum(weight * sharers * curvatures[{n}])"
        coefficients_df = (
            residuals_df.selectExpr("*", "size(rare) AS sharers")
            .selectExpr("* EXCEPT (rare)", "explode(rare) AS feature")
            .groupBy("feature")
            .agg(
                *aliased_columns(
                    steps=per_output_array(
                        f"{gradient} / ({curvature} + {prior} + abs({gradient}) / 4)"
                    )
                )
            )
        )
        scored_df = materialize_as_parquet(scored_df, "scores")
        rare_features_df = (
            scored_df.select("rare")
            .distinct()
            .selectExpr("rare", "explode(rare) AS feature")
        )
        effects_df = (
            rare_features_df.join(coefficients_df.hint("merge"), "feature")
            .groupBy("rare")
            .agg(*aliased_columns(effects=per_output_array("sum(steps[{n}])")))
        )
        return skew_safe_join(scored_df, effects_df, ["rare"], "left").selectExpr(
            "* EXCEPT (effects)",
            f"coalesce(effects, {per_output_array('0D')}) AS effects",
        )


def fit_vectorizer(train_df: DataFrame) -> Vectorizer:
    """Fit a vectorizer on ``tokens`` and ``weight``, sizing the hash space to the vocabulary."""
    vocab_size = train_df.selectExpr("explode(tokens) AS token").distinct().count()
    num_features = min(max(FEATURES_PER_TOKEN * vocab_size, MIN_FEATURES), MAX_FEATURES)
    hashing_tf = HashingTF(
        numFeatures=num_features, binary=True, inputCol="tokens", outputCol="hashes"
    )
    top_features = _select_top_features(
        _hash_tokens(train_df, hashing_tf), COMMON_FEATURES + 1
    )
    common_features = list(map(str, sorted(top_features[:COMMON_FEATURES]) or [0]))
    count_vectorizer = CountVectorizerModel.from_vocabulary(
        common_features, "hashes", "features"
    )
    return Vectorizer(
        hashing_tf,
        common_features,
        count_vectorizer,
        has_rare=len(top_features) > COMMON_FEATURES,
    )


def _select_top_features(hashed_df: DataFrame, limit: int) -> list[int]:
    """Return the top ``limit`` features by descending weight, breaking ties by lowest index.

    Each core computes a local top-k, and an executor merges these so only one list is collected.
    ``take`` would collect every partition's candidates, whose total grows with the vocabulary.
    """
    top_features_df = (
        hashed_df.selectExpr("explode(hashes) AS feature", "weight")
        .groupBy("feature")
        .agg(*aliased_columns(weight="sum(CAST(weight AS DECIMAL(18, 3)))"))
        .coalesce(hashed_df.sparkSession.sparkContext.defaultParallelism)
        .orderBy(F.desc("weight"), "feature")
        .limit(limit)
    )
    ranked_expr = (
        "sort_array(collect_list(struct(weight, -feature AS tie, feature)), false)"
    )
    return top_features_df.selectExpr(f"{ranked_expr}.feature").first()[0]


def _hash_tokens(rows: DataFrame, hashing_tf: HashingTF) -> DataFrame:
    hash_indices = F.unwrap_udt("hashes")["indices"]
    return hashing_tf.transform(rows).withColumn("hashes", hash_indices).drop("tokens")
