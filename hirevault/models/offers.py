"""Estimate salaries for the many vacancies that do not disclose one."""

from __future__ import annotations

from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame

from hirevault.functions.expressions import literal, aliased_columns
from hirevault.functions.text import words
from hirevault.market.pay import get_salary_offers
from hirevault.marts.flat import with_latest_attributes
from hirevault.models.features import IS_HELD_OUT, category_tokens, fit_vectorizer
from hirevault.operators.joins import skew_safe_join
from hirevault.schema import AREA, EMPLOYER, EXPERIENCE, VACANCY
from hirevault.session import checkpoint
from hirevault.sources.vault import Vault

# Regularization strength, as a pseudo-count of vacancies with no effect.
FEATURE_PRIOR = 5
EMPLOYER_PRIOR = 2
# On the log scale. Labels this far from the mean are hourly rates or typos.
OUTLIER_DISTANCE = 2
MAX_RESIDUAL = 0.5


def estimate_offers(vault: Vault, currency: str = "RUB") -> DataFrame:
    """Return each vacancy's ``predicted`` and, if known, ``actual`` mean offer in ``currency``.

    A ridge regression fits log salary on title words, type, grade, experience and region. Employer
    cardinality is too high for a feature, so each employer's shrunk mean residual is joined on.
    """
    examples_df = checkpoint(_build_examples(vault, currency))
    train_df = examples_df.filter("label IS NOT NULL")
    train_count, label_mean = train_df.selectExpr("count(*)", "avg(label)").first()
    if not train_count:
        return examples_df.selectExpr(
            "vacancy_id", "held_out", "actual", "double(NULL) AS predicted"
        )
    weighted_df = train_df.selectExpr(
        "*",
        f"IF(abs(label - {label_mean}D) < {OUTLIER_DISTANCE}, 1D, 0.001D) AS weight",
    )
    vectorizer = fit_vectorizer(weighted_df)
    regression = LinearRegression(
        solver="l-bfgs",
        maxIter=40,
        regParam=FEATURE_PRIOR / train_count,
        standardization=False,
        weightCol="weight",
    )
    model = regression.fit(vectorizer.for_fitting(weighted_df))
    residuals_df = model.transform(vectorizer.transform(weighted_df)).selectExpr(
        "rare",
        "weight",
        "array(label - prediction) AS residuals",
        "array(1D) AS curvatures",
    )
    scored_df = model.transform(vectorizer.transform(examples_df)).drop("features")
    scored_df = vectorizer.with_rare_effects(
        scored_df, residuals_df, 1, FEATURE_PRIOR
    ).selectExpr(
        "* EXCEPT (prediction, rare, effects)", "prediction + effects[0] AS prediction"
    )
    clipped_residual_expr = (
        f"greatest(-{MAX_RESIDUAL}D, least({MAX_RESIDUAL}D, label - prediction))"
    )
    employer_premiums_df = (
        scored_df.filter("label IS NOT NULL")
        .groupBy("employer_id")
        .agg(
            *aliased_columns(
                premium=f"sum({clipped_residual_expr}) / (count(*) + {EMPLOYER_PRIOR})"
            )
        )
    )
    return skew_safe_join(
        scored_df, employer_premiums_df, ["employer_id"], "left"
    ).selectExpr(
        "vacancy_id",
        "held_out",
        "actual",
        "exp(prediction + coalesce(premium, 0)) AS predicted",
    )


def _build_examples(vault: Vault, currency: str) -> DataFrame:
    actuals_df = (
        get_salary_offers(vault)
        .filter(f"salary_currency = {literal(currency)}")
        .groupBy("vacancy_id")
        .agg(*aliased_columns(actual="double(sum(amount)) / count(*)"))
    )
    categories_expr = category_tokens(
        type="type",
        grade="grade",
        experience="experience_id",
        level="concat_ws('/', grade, string(experience_id))",
        area="area_id",
        accredited="is_accredited_it_employer",
    )
    feature_entities = (EMPLOYER, EXPERIENCE, AREA)
    enriched_df = with_latest_attributes(
        vault.satellite(VACANCY), vault, feature_entities
    )
    return enriched_df.join(actuals_df, "vacancy_id", "left").select(
        "vacancy_id",
        "employer_id",
        "actual",
        *aliased_columns(
            held_out=IS_HELD_OUT,
            label=f"IF({IS_HELD_OUT}, NULL, ln(actual))",
            tokens=f"concat({categories_expr}, coalesce({words('vacancy_name')}, array()))",
        ),
    )
