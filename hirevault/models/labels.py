"""Predict the vacancy types and grades that the keyword rules could not assign."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame

from hirevault.functions.expressions import literal, sql_literals, aliased_columns
from hirevault.functions.pay import salary_midpoint
from hirevault.functions.text import BLANKS, normalize_text, trigrams, words
from hirevault.marts.flat import with_latest_attributes
from hirevault.models.features import IS_HELD_OUT, category_tokens, fit_vectorizer
from hirevault.operators.joins import skew_safe_join
from hirevault.schema import VACANCY
from hirevault.session import checkpoint
from hirevault.sources.vault import Vault

# Log salary is bucketed into bins of width 0.25, each about 28% above the previous one.
PAY_BINS_PER_LOG_UNIT = 4
# Regularization strength, as an approximate pseudo-count of vacancies with no effect.
TYPE_PRIOR, GRADE_PRIOR = 1, 5


def predict_types(vacancies_df: DataFrame) -> DataFrame:
    """Predict each titled vacancy's type, training on the words and trigrams of labelled titles.

    Trigrams generalize to hyphenated, misspelt and mixed-alphabet variants. Titles are deduplicated
    before training and scoring.
    """
    titled_df = vacancies_df.filter("vacancy_name <> ''").selectExpr(
        "vacancy_id", f"{IS_HELD_OUT} AS held_out", "type", "vacancy_name"
    )
    train_df = (
        titled_df.filter("NOT held_out AND type IS NOT NULL")
        .groupBy("vacancy_name", *aliased_columns(label="type"))
        .agg(*aliased_columns(weight="count(*)"))
    )
    distinct_titles_df = titled_df.select("vacancy_name").distinct()
    predictions_df = classify(
        _with_title_tokens(distinct_titles_df), _with_title_tokens(train_df), TYPE_PRIOR
    )
    return skew_safe_join(titled_df, predictions_df, ["vacancy_name"]).selectExpr(
        "vacancy_id", "held_out", "type", "predicted AS predicted_type", "confidence"
    )


def infer_grades(vault: Vault) -> DataFrame:
    """Predict each vacancy's grade from its type and latest links, without using its title."""
    pay_bin_expr = f"concat(salary_currency, floor({PAY_BINS_PER_LOG_UNIT} * ln({salary_midpoint()})))"
    tokens_expr = category_tokens(
        experience="experience_id",
        pay=pay_bin_expr,
        type="type",
        area="area_id",
        employer="employer_id",
        accredited="is_accredited_it_employer",
    )
    examples_df = checkpoint(
        with_latest_attributes(vault.satellite(VACANCY), vault).select(
            "vacancy_id",
            *aliased_columns(held_out=IS_HELD_OUT, grade="grade", tokens=tokens_expr),
        )
    )
    train_df = (
        examples_df.filter("NOT held_out AND grade IS NOT NULL")
        .groupBy("tokens", *aliased_columns(label="grade"))
        .agg(*aliased_columns(weight="count(*)"))
    )
    return classify(examples_df, train_df, GRADE_PRIOR).selectExpr(
        "vacancy_id", "held_out", "grade", "predicted AS predicted_grade", "confidence"
    )


def classify(examples_df: DataFrame, train_df: DataFrame, prior: float) -> DataFrame:
    """Fit on ``tokens, label, weight``; replace example ``tokens`` with ``predicted, confidence``."""
    train_df = checkpoint(train_df)
    label_weights = dict(train_df.groupBy("label").sum("weight").collect())
    labels = sorted(label_weights)
    if len(labels) < 2:
        constant_label, confidence = (
            (literal(labels[0]), "1") if labels else ("NULL", "NULL")
        )
        return examples_df.drop("tokens").select(
            "*",
            *aliased_columns(
                predicted=f"string({constant_label})",
                confidence=f"double({confidence})",
            ),
        )
    labels_expr = f"array({sql_literals(labels)})"
    vectorizer = fit_vectorizer(train_df)
    indexed_df = train_df.selectExpr(
        "tokens", "weight", f"array_position({labels_expr}, label) - 1 AS label"
    )
    classifier = LogisticRegression(
        maxIter=40,
        regParam=prior / sum(label_weights.values()),
        standardization=False,
        weightCol="weight",
    )
    model = classifier.fit(vectorizer.for_fitting(indexed_df))

    def predict_probabilities(df: DataFrame) -> DataFrame:
        df = vectorizer.transform(df)
        probabilities = vector_to_array("probability").alias("chances")
        return model.transform(df).select(*df.drop("features").columns, probabilities)

    def per_label_exprs(template: str) -> list[str]:
        return [template.format(n=n) for n in range(len(labels))]

    # All label scores are updated simultaneously, so damp each label's Newton step.
    damping = len(labels) / (len(labels) - 1)
    residual_exprs = per_label_exprs("int(label = {n}) - chances[{n}]")
    curvature_exprs = per_label_exprs(
        f"{damping}D * chances[{{n}}] * (1 - chances[{{n}}])"
    )
    residuals_df = predict_probabilities(indexed_df).selectExpr(
        "rare",
        "weight",
        f"array({', '.join(residual_exprs)}) AS residuals",
        f"array({', '.join(curvature_exprs)}) AS curvatures",
    )
    scored_df = vectorizer.with_rare_effects(
        predict_probabilities(examples_df), residuals_df, len(labels), prior
    )
    odds_expr = f"array({', '.join(per_label_exprs('chances[{n}] * exp(effects[{n}] - top)'))}) AS odds"
    scored_df = scored_df.selectExpr("*", "array_max(effects) AS top").selectExpr(
        "*", odds_expr
    )
    return scored_df.select(
        *examples_df.drop("tokens").columns,
        *aliased_columns(
            predicted=f"{labels_expr}[int(array_position(odds, array_max(odds))) - 1]",
            confidence=f"array_max(odds) / ({' + '.join(per_label_exprs('odds[{n}]'))})",
        ),
    )


def _with_title_tokens(titles_df: DataFrame) -> DataFrame:
    return titles_df.selectExpr(
        "*", f"{normalize_text('vacancy_name', BLANKS)} AS title"
    ).selectExpr(
        "* EXCEPT (title)", f"concat({words('title')}, {trigrams('title')}) AS tokens"
    )
