"""The matching jobs, run on a folder of exported tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hirevault.matching.employers import resolve_employer_identities, find_similar_names
from hirevault.matching.titles import find_title_families
from hirevault.matching.vacancies import group_duplicate_vacancies
from hirevault.schema import EMPLOYER, VACANCY
from hirevault.sources.export import Export


def employer_identity_groups(spark: SparkSession, export_folder: str) -> DataFrame:
    """Group accounts that belong to the same employer."""
    return resolve_employer_identities(Export(spark, export_folder).snapshots())


def similar_employer_names(spark: SparkSession, export_folder: str) -> DataFrame:
    """Return pairs of near-duplicate employer names."""
    return find_similar_names(Export(spark, export_folder).satellite(EMPLOYER))


def reworded_vacancy_groups(spark: SparkSession, export_folder: str) -> DataFrame:
    """Assign each vacancy to a group of postings for the same job."""
    return group_duplicate_vacancies(Export(spark, export_folder).snapshots())


def title_families(spark: SparkSession, export_folder: str) -> DataFrame:
    """Assign each title to a family of related Russian and English titles."""
    return find_title_families(Export(spark, export_folder).satellite(VACANCY))
