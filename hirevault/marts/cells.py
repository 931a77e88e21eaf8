"""Additive aggregates that the salary marts are built from.

The marts count *cases*: one per combination of a vacancy's region or employer link, experience
link, salary link and salary value, so a vacancy with several links has a higher weight. Joining the
links would fan out to all of these combinations. Instead, each link type is counted per vacancy and
the counts are multiplied, which keeps the cost linear in the number of links.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from hirevault.functions.expressions import literal
from hirevault.functions.pay import mart_salary, salary_midpoint, has_salary
from hirevault.schema import AREA, EMPLOYER, EXPERIENCE, SALARY, VACANCY, Entity
from hirevault.sources.vault import Vault

# Map each mart column prefix to its grade or experience band.
GRADE_SEGMENTS = {
    "intern": "Intern",
    "junior": "Junior",
    "middle": "Middle",
    "senior": "Senior",
    "lead": "Team Lead",
}
EXPERIENCE_SEGMENTS = {
    "no_exp": "Нет опыта",
    "low_exp": "От 1 года до 3 лет",
    "mid_exp": "От 3 до 6 лет",
    "high_exp": "Более 6 лет",
}
TOTAL_SEGMENT = "all"
ANY_TYPE = "type IS NOT NULL"


@dataclass(frozen=True)
class MartDimension:
    """A mart's grain: the ``source`` column of the vacancy or its ``place``, output as ``column``.

    ``grows`` marks unbounded cardinality: regions and types are fixed sets, whereas the number of
    employers grows with the data.
    """

    column: str
    source: str
    place: Entity
    grows: bool = False


BY_REGION = MartDimension("area_name", "area_name", AREA)
BY_EMPLOYER = MartDimension("employer_name", "employer_name", EMPLOYER, grows=True)
BY_TYPE = MartDimension("vacancy_type", "type", AREA)


@dataclass(frozen=True)
class MartRules:
    """Mart aggregation options. The defaults preserve the figures that existing consumers expect.

    true_midpoint: use the mean of the stated salary bounds, not the lower plus half the upper.
    exclude_unpaid: exclude offers without a salary from the statistics instead of using zero.
    current_only: exclude soft-deleted vacancies and closed links.
    collation: the Spark collation used to sort names, for example ``UNICODE`` or ``ru``.
    """

    true_midpoint: bool = False
    exclude_unpaid: bool = False
    current_only: bool = False
    collation: str | None = None

    @property
    def pay(self) -> str:
        salary_expr = (
            f"coalesce({salary_midpoint()}, 0)" if self.true_midpoint else mart_salary()
        )
        return (
            f"IF({has_salary()}, {salary_expr}, NULL)"
            if self.exclude_unpaid
            else salary_expr
        )

    def name_order(self, column: str = "name") -> list[str]:
        """Return the SQL sort expressions for mart rows."""
        collated = (
            [f"collate({column}, {literal(self.collation)})"] if self.collation else []
        )
        return [f"{column} IS NULL", *collated, column]


def mart_cells(
    vault: Vault,
    breakdown: MartDimension,
    population: str = ANY_TYPE,
    rules: MartRules = MartRules(),
    **narrowed: DataFrame,
) -> DataFrame:
    """Aggregate the vacancies matching ``population`` by ``type``, row ``name`` and ``role``.

    Each vacancy has one type, so cells are additive across types. ``narrowed`` overrides core
    tables, by name, with filtered subsets of their rows.
    """
    vault = vault.snapshot()
    entities = (breakdown.place, EXPERIENCE, SALARY)
    table_names = [
        VACANCY.satellite,
        *(name for e in entities for name in (e.satellite, e.link)),
    ]
    tables = {
        name: vault.read(name) for name in table_names if name not in narrowed
    } | narrowed
    tables[VACANCY.satellite] = tables[VACANCY.satellite].filter(population)
    return vault.spark.sql(build_cells_sql(breakdown, rules), **tables)


def build_cells_sql(
    breakdown: MartDimension, rules: MartRules, population: str = "true"
) -> str:
    """Build the SQL for ``mart_cells``, with a ``{name}`` placeholder for each core table.

    Links are semi-joined to the selected vacancies before they are counted. If that requires a
    shuffle, it partitions by vacancy, and the counts and joins reuse that partitioning.
    """

    def build_link_join(entity: Entity, how: str = "INNER") -> str:
        links = f"{{{entity.link}}}"
        if rules.current_only:
            links = f"(SELECT * FROM {links} WHERE date_to IS NULL)"
        return f"""{links} LEFT SEMI JOIN chosen USING (vacancy_id)
            {how} JOIN {{{entity.satellite}}} AS target USING ({entity.surrogate})"""

    soft_delete_filter = "AND deleted_at IS NULL" if rules.current_only else ""
    is_place_attribute = breakdown.source in breakdown.place.attribute_names
    place_column = f"{breakdown.source}," if is_place_attribute else ""
    band_counts = (
        f"count_if(experience_name = '{band}') AS {role}"
        for role, band in EXPERIENCE_SEGMENTS.items()
    )
    grade_branches = " ".join(
        f"WHEN '{grade}' THEN '{role}'" for role, grade in GRADE_SEGMENTS.items()
    )
    stack_rows = [
        f"'{TOTAL_SEGMENT}', experience_links",
        f"CASE grade {grade_branches} END, experience_links",
        *(f"'{role}', {role}" for role in EXPERIENCE_SEGMENTS),
    ]
    cases_per_salary_link = "place_links * role_links * greatest(pays, 1)"
    cases_per_pay = "place_links * role_links * salary_links"
    return f"""
        WITH chosen AS (
            SELECT vacancy_id, type, grade, is_open FROM {{sat_vacancy}} WHERE {population} {soft_delete_filter}
        ), places AS (
            SELECT vacancy_id, {place_column} count(*) AS place_links
            FROM {build_link_join(breakdown.place)}
            GROUP BY ALL
        ), bands AS (
            SELECT vacancy_id, count(*) AS experience_links, {", ".join(band_counts)}
            FROM {build_link_join(EXPERIENCE)}
            GROUP BY vacancy_id
        ), offers AS (
            SELECT vacancy_id, salary_from, IF(target.salary_id IS NULL, NULL, {rules.pay}) AS pay
            FROM {build_link_join(SALARY, "LEFT")}
        ), pay_totals AS (
            SELECT vacancy_id, count(*) AS salary_links, count_if(salary_from <> 0) AS stated_links,
                count(pay) AS pays, sum(pay) AS pay_sum,
                min(double(pay)) AS pay_min, max(double(pay)) AS pay_max
            FROM offers
            GROUP BY vacancy_id
        ), per_role AS (
            SELECT *, {breakdown.source} AS name,
                stack({len(stack_rows)}, {", ".join(stack_rows)}) AS (role, role_links)
            FROM chosen
            JOIN places USING (vacancy_id)
            JOIN bands USING (vacancy_id)
            LEFT JOIN pay_totals USING (vacancy_id)
        )
        SELECT type, name, role, count(*) AS vacancies,
            sum(IF(is_open, {cases_per_salary_link} * greatest(salary_links, 1), 0)) AS open_cases,
            sum({cases_per_salary_link} * stated_links) AS stated_cases,
            sum({cases_per_pay} * double(pays)) AS pay_cases,
            sum({cases_per_pay} * pay_sum) AS pay_sum,
            min(pay_min) AS pay_min, max(pay_max) AS pay_max
        FROM per_role
        WHERE role = '{TOTAL_SEGMENT}'
            OR (role IS NOT NULL AND role_links > 0 AND pays > 0 AND name IS NOT NULL)
        GROUP BY type, name, role"""
