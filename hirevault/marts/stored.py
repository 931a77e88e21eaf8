"""A materialized employer mart that is refreshed incrementally after each load."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hirevault.functions.expressions import literal
from hirevault.marts.cells import BY_EMPLOYER, mart_cells
from hirevault.marts.pay_marts import (
    STATISTICS,
    vacancy_type_predicate,
    build_unnumbered_mart,
)
from hirevault.operators.frames import union_all
from hirevault.operators.joins import broadcast_if_small, skew_safe_join
from hirevault.schema import (
    BIGINT,
    DOUBLE,
    EMPLOYER,
    EXPERIENCE,
    SALARY,
    TEXT,
    VACANCY,
    optional,
    required,
)
from hirevault.sources.warehouse import Warehouse

_MART_SCHEMA = StructType(
    optional(employer_name=TEXT)
    + required(**{name: BIGINT if "cnt" in name else DOUBLE for name in STATISTICS})
)
_NAMES_SCHEMA = StructType(required(employer_id=BIGINT) + optional(employer_name=TEXT))
_IS_STALE = "employer_name <=> stale_name"


class StoredEmployerMart:
    """The employer mart for the given vacancy types, stored in the ``mart`` layer without ``id``.

    The satellite keeps no history of employer names, so the names used to build the mart are stored
    in a companion table. They identify the stale row when an employer is renamed.
    """

    def __init__(
        self, warehouse: Warehouse, types: Iterable[str], name: str = "employers"
    ):
        self._warehouse = warehouse
        self._population = vacancy_type_predicate(types)
        self._rows = warehouse.table("mart", name, _MART_SCHEMA)
        self._names = warehouse.table("mart", f"{name}_names", _NAMES_SCHEMA)

    def read(self) -> DataFrame:
        """Return the stored mart rows."""
        return self._rows.read()

    def build(self) -> None:
        """Rebuild the mart in full. Required after a repair or a retention run."""
        cells = mart_cells(self._warehouse, BY_EMPLOYER, self._population)
        self._rows.replace(build_unnumbered_mart(cells, BY_EMPLOYER))
        self._names.replace(self._warehouse.attributes(EMPLOYER))

    def refresh(self, since: datetime) -> None:
        """Recompute only the rows that loads at or after ``since`` may have changed.

        The vault is still scanned, but only rows for vacancies of the stale names are shuffled.
        """
        vault = self._warehouse
        stale_names = broadcast_if_small(self.stale_names(since))
        is_stale = F.expr(_IS_STALE)
        employers = vault.attributes(EMPLOYER)
        affected_employers = broadcast_if_small(
            employers.join(stale_names, is_stale, "left_semi")
        )
        affected_links = vault.link(EMPLOYER).join(
            affected_employers, "employer_id", "left_semi"
        )
        vacancies = _semi_join(
            vault.satellite(VACANCY).filter(self._population),
            affected_links,
            "vacancy_id",
        )
        affected_vacancies = broadcast_if_small(
            vacancies.select("vacancy_id", "type", "grade", "is_open")
        )
        cells = mart_cells(
            vault,
            BY_EMPLOYER,
            sat_vacancy=affected_vacancies,
            sat_employer=affected_employers,
        )
        recomputed = build_unnumbered_mart(cells, BY_EMPLOYER)
        self._rows.replace(
            self.read().join(stale_names, is_stale, "left_anti").unionByName(recomputed)
        )
        self._names.replace(employers)

    def stale_names(self, since: datetime) -> DataFrame:
        """Return old and new names of renamed or otherwise affected employers as ``stale_name``."""
        employers = self._warehouse.satellite(EMPLOYER)
        affected_links = _semi_join(
            self._warehouse.link(EMPLOYER), self._touched_vacancies(since), "vacancy_id"
        )
        affected_ids = union_all(
            df.select("employer_id")
            for df in (affected_links, employers.filter(_changed_since(since)))
        )
        names = self._names.read().unionByName(employers.select(*_NAMES_SCHEMA.names))
        stale = _semi_join(names, affected_ids, "employer_id").selectExpr(
            "employer_name AS stale_name"
        )
        return stale.distinct()

    def _touched_vacancies(self, since: datetime) -> DataFrame:
        vault = self._warehouse
        since_literal = literal(since)
        is_changed = _changed_since(since)
        changed_target_links = [
            vault.link(entity).join(
                vault.satellite(entity).filter(is_changed),
                entity.surrogate,
                "left_semi",
            )
            for entity in (EXPERIENCE, SALARY)
        ]
        new_links = vault.all_links().filter(f"date_from >= {since_literal}")
        changes = [
            vault.satellite(VACANCY).filter(is_changed),
            new_links,
            *changed_target_links,
        ]
        return union_all(df.select("vacancy_id") for df in changes)


def _changed_since(since: datetime) -> str:
    return f"load_date >= {literal(since)} OR updated_at >= {literal(since)}"


def _semi_join(left: DataFrame, right: DataFrame, join_key: str) -> DataFrame:
    return skew_safe_join(
        left, right.select(join_key).distinct(), [join_key], "left_semi"
    )
