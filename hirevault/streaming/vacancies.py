"""Streaming jobs that track individual vacancies across incoming stage snapshots."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.types import DecimalType, StructType

from hirevault.functions.expressions import literal, aliased_columns, struct_of
from hirevault.functions.pay import salary_midpoint, has_salary
from hirevault.functions.titles import vacancy_type
from hirevault.operators.frames import max_row_per_key, union_all
from hirevault.schema import (
    BIGINT,
    DAY,
    DOUBLE,
    SNAPSHOT_SCHEMA,
    TEXT,
    TIME,
    optional,
    required,
)
from hirevault.session import checkpoint
from hirevault.sources.keyed import KeyedTable
from hirevault.sources.warehouse import Warehouse
from hirevault.streaming.job import MicroBatch, StreamJob


class LatestVacancies(StreamJob):
    """Upsert the latest record per vacancy. Out-of-order rows never overwrite newer ones."""

    name = "latest_vacancies"
    precedence = (
        "published_at",
        "run_at",
        "vacancy_name",
        "is_open",
        "employer_id",
        "area_id",
        "salary_from",
        "salary_to",
        "salary_currency",
    )
    reads = ("id", *precedence)

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse)
        fields = [SNAPSHOT_SCHEMA[name] for name in ("id", *self.precedence)]
        fields += required(first_run_at=TIME)
        self.latest = KeyedTable(warehouse, "mart", self.name, StructType(fields))

    def process(self, batch: MicroBatch) -> None:
        incoming_df = batch.rows.selectExpr(
            "id", *self.precedence, "run_at AS first_run_at"
        )
        merged_df = (
            self.latest.read_keys(incoming_df)
            .unionByName(incoming_df)
            .groupBy("id")
            .agg(
                *aliased_columns(
                    newest=f"max({struct_of(self.precedence)})",
                    first="min(first_run_at)",
                )
            )
        )
        latest_df = merged_df.selectExpr("id", "newest.*", "first AS first_run_at")
        self.latest.upsert(latest_df, batch.label)

    def result(self) -> DataFrame:
        """Return the latest record for each vacancy."""
        return self.latest.read()


class PayChanges(StreamJob):
    """Emit an event when a vacancy's salary changes. Runs must arrive complete and in order."""

    name = "pay_changes"
    precedence = ("published_at", "salary_from", "salary_to", "salary_currency")
    reads = ("id", "run_at", *precedence)

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse)
        event_fields = required(
            id=BIGINT, run_at=TIME, previous_run_at=TIME, change=TEXT
        ) + optional(
            old_amount=DOUBLE, new_amount=DOUBLE, old_currency=TEXT, new_currency=TEXT
        )
        pay_fields = required(id=BIGINT, run_at=TIME) + optional(
            amount=DecimalType(21, 3), currency=TEXT
        )
        self.events = warehouse.table("mart", self.name, StructType(event_fields))
        self.last_pay = KeyedTable(
            warehouse, "proc", "last_pay", StructType(pay_fields)
        )

    def process(self, batch: MicroBatch) -> None:
        incoming_df = max_row_per_key(
            batch.rows, ["id", "run_at"], self.precedence
        ).select(
            "id",
            "run_at",
            *aliased_columns(
                amount=salary_midpoint(),
                currency=f"IF({has_salary()}, salary_currency, NULL)",
            ),
        )
        window_clause = "OVER (PARTITION BY id ORDER BY run_at)"
        history_df = checkpoint(
            self.last_pay.read_keys(batch.rows)
            .unionByName(incoming_df)
            .selectExpr(
                "*",
                f"lag(struct(run_at, amount, currency)) {window_clause} AS old",
                f"lead(run_at) {window_clause} IS NULL AS is_last",
            )
        )
        batch.append(self.events, self._events(history_df))
        self.last_pay.upsert(history_df.filter("is_last"), batch.label)

    def result(self) -> DataFrame:
        """Return all salary change events recorded so far."""
        return self.events.read()

    @staticmethod
    def _events(history_df: DataFrame) -> DataFrame:
        change_type_expr = """CASE
            WHEN old.amount IS NULL AND amount IS NOT NULL THEN 'disclosed'
            WHEN old.amount IS NOT NULL AND amount IS NULL THEN 'hidden'
            WHEN NOT old.currency <=> currency THEN 'currency'
            WHEN amount > old.amount THEN 'raised'
            WHEN amount < old.amount THEN 'cut'
        END"""
        events_df = history_df.filter("old IS NOT NULL").select(
            "id",
            "run_at",
            *aliased_columns(
                previous_run_at="old.run_at",
                change=change_type_expr,
                old_amount="double(old.amount)",
                new_amount="double(amount)",
                old_currency="old.currency",
                new_currency="currency",
            ),
        )
        return events_df.filter("change IS NOT NULL")


class DailyDemand(StreamJob):
    """Count distinct vacancies per publication date and type, storing late rows separately.

    Lateness is measured against the row's own run, so it does not depend on how runs are batched.
    """

    name = "daily_demand"
    reads = SNAPSHOT_SCHEMA.names

    def __init__(self, warehouse: Warehouse, max_delay: timedelta = timedelta(days=7)):
        super().__init__(warehouse)
        self.max_delay = max_delay
        group_fields = required(day=DAY) + optional(type=TEXT)
        count_fields = group_fields + required(vacancies=BIGINT, late_rows=BIGINT)
        vacancy_fields = group_fields + required(id=BIGINT)
        self.counts = warehouse.table("mart", self.name, StructType(count_fields))
        self.counted = warehouse.table(
            "proc", "counted_demand", StructType(vacancy_fields)
        )
        self.late_rows = warehouse.table("stage", "late_rows", SNAPSHOT_SCHEMA)

    def process(self, batch: MicroBatch) -> None:
        is_late = f"run_at > published_at + {literal(self.max_delay)}"
        group_cols = aliased_columns(day="to_date(published_at)", type=vacancy_type())
        on_time_df = checkpoint(
            batch.rows.filter(f"NOT {is_late}").select(*group_cols, "id").distinct()
        )
        # Deduplicate against recent days only, so Parquet can skip files from earlier batches.
        min_day = on_time_df.selectExpr("min(day)").first()[0]
        uncounted_df = on_time_df.subtract(
            self.counted.read().filter(f"day >= {literal(min_day)}")
        )
        appended_df = batch.append(self.counted, uncounted_df)
        late_df = batch.append(self.late_rows, batch.rows.filter(is_late))
        partial_counts = [
            self.counts.read(),
            appended_df.select(
                "day", "type", *aliased_columns(vacancies="1L", late_rows="0L")
            ),
            late_df.select(
                *group_cols, *aliased_columns(vacancies="0L", late_rows="1L")
            ),
        ]
        agg_cols = aliased_columns(
            vacancies="sum(vacancies)", late_rows="sum(late_rows)"
        )
        batch.replace(
            self.counts, union_all(partial_counts).groupBy("day", "type").agg(*agg_cols)
        )

    def result(self) -> DataFrame:
        """Return the current counts per day and type."""
        return self.counts.read()
