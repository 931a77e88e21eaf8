"""Cluster employers by hiring profile."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame

from hirevault.functions.expressions import aliased_columns
from hirevault.market.pay import get_vacancies_with_salary
from hirevault.schema import EMPLOYER, VACANCY
from hirevault.session import checkpoint
from hirevault.sources.vault import Vault

# Each feature is the share of an employer's vacancies that meet a condition.
SHARE_CONDITIONS = {
    "engineer_share": "type = 'Data Engineer'",
    "analyst_share": "type = 'Data Analyst'",
    "scientist_share": "type = 'Data Scientist'",
    "senior_share": "grade IN ('Senior', 'Team Lead')",
    "paid_share": "discloses",
}


def build_hiring_profiles(vault: Vault) -> DataFrame:
    """Compute the vacancy count and share features for each employer."""
    share_exprs = {
        name: f"count_if({condition}) / count(*)"
        for name, condition in SHARE_CONDITIONS.items()
    }
    return (
        vault.link(EMPLOYER)
        .select("vacancy_id", "employer_id")
        .distinct()
        .join(vault.satellite(VACANCY), "vacancy_id")
        .join(get_vacancies_with_salary(vault), "vacancy_id", "left")
        .groupBy("employer_id")
        .agg(*aliased_columns(vacancies="count(*)", **share_exprs))
    )


def segment_employers(vault: Vault, num_segments: int = 5, seed: int = 1) -> DataFrame:
    """Return the hiring profiles with their k-means ``segment``.

    Small employers often have identical profiles, so k-means is fitted on weighted distinct ones.
    """
    profiles_df = checkpoint(build_hiring_profiles(vault))
    if profiles_df.isEmpty():
        return profiles_df.selectExpr("*", "0 AS segment")
    distinct_df = checkpoint(
        profiles_df.groupBy(*SHARE_CONDITIONS).agg(*aliased_columns(weight="count(*)"))
    )
    with_features = VectorAssembler(
        inputCols=list(SHARE_CONDITIONS), outputCol="features"
    ).transform
    kmeans = KMeans(
        k=num_segments,
        seed=seed,
        maxIter=50,
        weightCol="weight",
        predictionCol="segment",
    )
    return (
        kmeans.fit(with_features(distinct_df))
        .transform(with_features(profiles_df))
        .drop("features")
    )
