"""Evaluate the models against holdout data, naive baselines and a dense solver."""

from collections import Counter, defaultdict
from datetime import timedelta
from statistics import mean, median

import numpy as np
import pytest

from hirevault.models import queries
from hirevault.models.forecast import forecast_week
from hirevault.models.labels import infer_grades, predict_types
from hirevault.models.offers import estimate_offers
from hirevault.models.pay_levels import ConvergenceError, fit_pay_factors
from hirevault.schema import VACANCY
from hirevault.sources.export import Export
from tests.support.builders import InMemoryVault, day, read_rows, snapshots
from tests.support.compare import assert_same_rows, collect_sorted_rows


class AlteredHoldoutExport(Export):
    """An export that alters the grade or salary of vacancies in the holdout set."""

    changes = {
        "sat_vacancy": ("grade", "'Changed'"),
        "link_vacancy_salary": ("salary_id", "salary_id + 1"),
    }

    def __init__(self, spark, export_dir, changed_table):
        super().__init__(spark, export_dir)
        self.changed_table = changed_table

    def read(self, table):
        df = super().read(table)
        if table != self.changed_table:
            return df
        column, replacement = self.changes[table]
        altered_expr = f"IF(vacancy_id % 5 = 0, {replacement}, {column}) AS {column}"
        return df.selectExpr(f"* EXCEPT ({column})", altered_expr)


def make_vacancy_satellite(spark, *rows):
    columns = ("vacancy_id", "vacancy_name", "type")
    vault = InMemoryVault(spark, sat_vacancy=[dict(zip(columns, row)) for row in rows])
    return vault.satellite(VACANCY)


def test_offer_model_beats_median_baseline_on_holdout(spark, medium_export):
    rows = queries.offer_model(spark, medium_export).collect()
    assert len(rows) == len(read_rows(medium_export, "sat_vacancy"))
    assert all(0 < row.predicted < np.inf for row in rows)
    train_median = median(row.actual for row in rows if row.actual and not row.held_out)
    holdout_rows = [row for row in rows if row.actual and row.held_out]
    error = mean(abs(np.log(row.predicted / row.actual)) for row in holdout_rows)
    assert error < 0.7 * mean(
        abs(np.log(train_median / row.actual)) for row in holdout_rows
    )


def test_grade_model_beats_majority_class_baseline_on_holdout(spark, medium_export):
    rows = queries.grade_model(spark, medium_export).collect()
    assert all(0 <= row.confidence <= 1 for row in rows)
    [(majority_grade, _)] = Counter(
        r.grade for r in rows if r.grade and not r.held_out
    ).most_common(1)
    holdout_rows = [row for row in rows if row.grade and row.held_out]
    accuracy = mean(row.predicted_grade == row.grade for row in holdout_rows)
    assert accuracy > mean(row.grade == majority_grade for row in holdout_rows) + 0.15


def test_type_model_is_accurate_on_holdout(spark, medium_export):
    rows = queries.type_model(spark, medium_export).collect()
    assert (
        mean(
            row.predicted_type == row.type for row in rows if row.type and row.held_out
        )
        > 0.97
    )


@pytest.mark.parametrize(
    ("model", "table", "columns"),
    [
        (infer_grades, "sat_vacancy", ("predicted_grade", "confidence")),
        (estimate_offers, "link_vacancy_salary", ("predicted",)),
    ],
)
def test_holdout_labels_do_not_leak_into_predictions(
    spark, hostile_export, model, table, columns
):
    vaults = Export(spark, hostile_export), AlteredHoldoutExport(
        spark, hostile_export, table
    )
    original_rows, altered_rows = (
        collect_sorted_rows(model(vault), "vacancy_id", *columns) for vault in vaults
    )
    assert len(original_rows) == len(read_rows(hostile_export, "sat_vacancy"))
    assert all(None not in row for row in original_rows)
    assert_same_rows(altered_rows, original_rows)


def test_type_model_generalizes_to_title_variants_and_ignores_holdout_labels(spark):
    vacancies_df = make_vacancy_satellite(
        spark,
        (1, "Инженер данных", "E"),
        (2, "Аналитик данных", "A"),
        (3, "ДАТА-ИНЖЕНЕР  DWH", None),
        (5, "дата-инженер dwh", "X"),
        (6, "", "A"),
        (7, None, "A"),
    )
    predictions = {
        row.vacancy_id: row[3:] for row in predict_types(vacancies_df).collect()
    }
    assert {n: label for n, (label, _) in predictions.items()} == {
        1: "E",
        2: "A",
        3: "E",
        5: "E",
    }
    assert predictions[3] == predictions[5]


def test_rare_token_affects_prediction_in_large_vocabulary(spark):
    common_rows = [(5 * n + 1, f"word{n // 2}", "A") for n in range(5000)]
    rare_rows = [
        (-1, "zookeeper", "E"),
        (-2, "head zookeeper", None),
        (-3, "head", None),
    ]
    predictions = (
        predict_types(make_vacancy_satellite(spark, *common_rows, *rare_rows))
        .filter("vacancy_id < -1")
        .collect()
    )
    rare_class_probs = {
        row.vacancy_id: abs((row.predicted_type == "A") - row.confidence)
        for row in predictions
    }
    assert rare_class_probs[-2] > 20 * rare_class_probs[-3]


@pytest.mark.parametrize(
    ("label", "expected"), [(None, (None, None)), ("E", ("E", 1.0))]
)
def test_type_model_handles_single_class_or_no_labels(spark, label, expected):
    predictions_df = predict_types(
        make_vacancy_satellite(spark, (1, "Data Engineer", label))
    )
    assert collect_sorted_rows(predictions_df, "predicted_type", "confidence") == [
        expected
    ]


def test_employer_segments_are_compact_and_converged(spark, medium_export):
    rows = queries.employer_segments(spark, medium_export).collect()
    points = np.array([row[2:7] for row in rows])
    segments = np.array([r.segment for r in rows])
    centroids = np.array(
        [points[segments == segment].mean(axis=0) for segment in range(5)]
    )
    squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == segments).mean() >= 0.99
    assert (
        squared_distances.min(axis=1).sum()
        < 0.55 * ((points - points.mean(axis=0)) ** 2).sum()
    )


def test_hiring_profiles_count_each_vacancy_once(spark, hostile_export):
    vacancies = {
        row["vacancy_id"]: row for row in read_rows(hostile_export, "sat_vacancy")
    }
    salaries, links = (
        read_rows(hostile_export, name) for name in ("sat_salary", "link_vacancy")
    )
    disclosed_salary_ids = {
        row["salary_id"]
        for row in salaries
        if max(row["salary_from"], row["salary_to"]) > 0
    }
    vacancy_ids_with_salary = {
        r["vacancy_id"]
        for r in links
        if r["kind"] == "salary" and r["target_id"] in disclosed_salary_ids
    }
    features_by_employer = defaultdict(dict)
    for link in links:
        if link["kind"] == "employer" and (
            vacancy := vacancies.get(link["vacancy_id"])
        ):
            features_by_employer[link["target_id"]][link["vacancy_id"]] = [
                *(
                    vacancy["type"] == f"Data {role}"
                    for role in ("Engineer", "Analyst", "Scientist")
                ),
                vacancy["grade"] in ("Senior", "Team Lead"),
                link["vacancy_id"] in vacancy_ids_with_salary,
            ]
    expected = [
        (
            employer_id,
            len(vacancy_features),
            *np.mean(list(vacancy_features.values()), axis=0).tolist(),
        )
        for employer_id, vacancy_features in features_by_employer.items()
    ]
    profiles_df = queries.employer_segments(spark, hostile_export).drop("segment")
    assert_same_rows(profiles_df.collect(), expected)


def test_forecast_beats_previous_week_baseline(spark, medium_export):
    history = read_rows(medium_export, "stage_history")
    demand = defaultdict(set)
    for row in history:
        if row["published_at"] and row["area_id"] is not None:
            demand[row["area_id"], row["published_at"].date()].add(row["id"])
    start = max(row["run_at"] for row in history).date() - timedelta(7)
    expected = [
        (area, date, len(demand[area, date]), len(demand[area, date - timedelta(7)]))
        for area in {area for area, date in demand if date < start}
        for date in (start + timedelta(n) for n in range(7))
    ]
    rows = queries.demand_forecast(spark, medium_export).collect()
    assert_same_rows([row[:4] for row in rows], expected)
    error = sum(abs(row.forecast - row.actual) for row in rows)
    assert error < 0.9 * sum(abs(row.baseline - row.actual) for row in rows)


def test_forecast_learns_weekly_seasonality_without_lookahead(spark):
    weekly_pattern = [4, 4, 4, 4, 2, 1, 0]
    rows = [
        {"id": vacancy_id, "area_id": 1, "published_at": day(n)}
        for n in range(-21, 7)
        for vacancy_id in range(weekly_pattern[n % 7] if n < 0 else 50)
    ]
    forecast = collect_sorted_rows(
        forecast_week(snapshots(spark, *rows), day(0).date()), "day", "forecast"
    )
    assert [value for _, value in forecast] == pytest.approx(weekly_pattern)


def test_forecast_has_no_lookback_limit(spark):
    history_df = snapshots(spark, {"id": 1, "area_id": 1, "published_at": day(-100)})
    assert (
        sum(row.forecast for row in forecast_week(history_df, day(0).date()).collect())
        > 0
    )


@pytest.mark.parametrize("export", ["small_export", "hostile_export"])
def test_pay_factors_match_dense_ridge_regression(spark, request, export):
    export_dir = request.getfixturevalue(export)
    dimensions = ("area", "employer", "experience")
    observations = set()
    for row in read_rows(export_dir, "stage_history"):
        bounds = [b for b in (row["salary_from"], row["salary_to"]) if b and b > 0]
        ids = [row[f"{dimension}_id"] for dimension in dimensions]
        if bounds and row["salary_currency"] == "RUB" and None not in ids:
            observations.add(
                (row["id"], tuple(zip(dimensions, map(str, ids))), float(mean(bounds)))
            )
    levels = sorted(
        {level for _, row_levels, _ in observations for level in row_levels}
    )
    design = np.array(
        [
            [level in row_levels for level in levels]
            for _, row_levels, _ in observations
        ],
        float,
    )
    y = np.log([amount for _, _, amount in observations])
    effects = np.linalg.solve(
        design.T @ design + np.eye(len(levels)), design.T @ (y - y.mean())
    )

    actual = collect_sorted_rows(fit_pay_factors(Export(spark, export_dir).snapshots()))
    assert [row[:3] for row in actual] == [
        (*level, n) for level, n in zip(levels, design.sum(axis=0))
    ]
    assert [row[3] for row in actual] == pytest.approx(np.exp(effects), rel=2e-4)


def test_fit_pay_factors_raises_when_not_converged(spark, hostile_export):
    with pytest.raises(ConvergenceError):
        fit_pay_factors(Export(spark, hostile_export).snapshots(), max_steps=2)
