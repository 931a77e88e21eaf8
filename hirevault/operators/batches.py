"""Input batches, load rules and change flags for the hub, satellite and link loads."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import datetime
from functools import cached_property

from pyspark.sql import DataFrame

from hirevault.functions.expressions import literal, aliased_columns
from hirevault.operators.condensing import PREAGGREGATED_TABLES, preaggregate_snapshots
from hirevault.operators.runs import filter_by_runs
from hirevault.schema import FLAG, STAGE_SCHEMA, optional

# Change flags: whether a load inserted the row, updated its attributes or end-dated it in the last
# run, and whether the row appeared in the batches at all.
CHANGE_FLAG_FIELDS = optional(_inserted=FLAG, _updated=FLAG, _ended=FLAG, _shown=FLAG)
NEW_ROW_FLAGS = (
    "true AS _inserted",
    "false AS _updated",
    "false AS _ended",
    "true AS _shown",
)

# Limits the size of the per-key run lists built in one pass.
MAX_RUNS_PER_PASS = 128


@dataclass(frozen=True)
class LoadRules:
    """Options for loading staged rows into the vault. Existing vaults were built with the defaults.

    source: the ``record_source`` of new rows; only its satellite rows are ever overwritten.
    match_source: match business keys within this source only, leaving other sources' rows as is.
    null_safe: also treat null versus '', false or 1900-01-01 as an attribute change.
    restamp: advance ``deleted_at`` and ``date_to`` on every run, not only the first.
    boolean_archived: treat the JSON boolean true as archived, in addition to the string "true".
    """

    source: str = "board"
    match_source: bool = False
    null_safe: bool = False
    restamp: bool = True
    boolean_archived: bool = False

    def own_rows(self, hub_df: DataFrame) -> DataFrame:
        """Return the hub rows that this source's business keys can match."""
        return (
            hub_df.filter(f"record_source = {literal(self.source)}")
            if self.match_source
            else hub_df
        )


@dataclass(frozen=True)
class Batches:
    """Staged rows from consecutive runs, each tagged with its ``run_at``.

    ``runs`` is sorted and includes empty runs, because those still close links and expire
    vacancies. Loading several runs at once is equivalent to loading them sequentially.
    """

    rows: DataFrame
    runs: Sequence[datetime]
    rules: LoadRules = LoadRules()

    def __post_init__(self):
        if not self.runs or list(self.runs) != sorted(set(self.runs)):
            raise ValueError("Batches need one or more distinct runs, in order")

    @classmethod
    def single(
        cls, stage_df: DataFrame, as_of: datetime, rules: LoadRules = LoadRules()
    ) -> Batches:
        """Wrap one staged batch as a single run at ``as_of``."""
        return cls(
            stage_df.selectExpr("*", f"{literal(as_of)} AS run_at"), [as_of], rules
        )

    @property
    def last_run(self) -> datetime:
        return self.runs[-1]

    @cached_property
    def condensed(self) -> dict[str, Batches]:
        """Equivalent pre-aggregated batches, keyed by hub or small satellite. Computed once."""
        entity_dfs = preaggregate_snapshots(self.rows)
        return {
            name: replace(self, rows=entity_dfs[entity])
            for name, entity in PREAGGREGATED_TABLES.items()
        }

    def digests(self) -> dict[datetime, str]:
        """Compute an order-independent checksum of each run's rows."""
        columns = [name for name in STAGE_SCHEMA.names if name in self.rows.columns]
        hash_args = ", ".join(f"{name} IS NULL, {name}" for name in columns)
        digests_df = self.rows.groupBy("run_at").agg(
            *aliased_columns(
                digest=f"string(sum(CAST(xxhash64({hash_args}) AS DECIMAL(28, 0))))"
            )
        )
        return dict.fromkeys(self.runs, "") | dict(digests_df.collect())

    def only(self, runs: Sequence[datetime]) -> Batches:
        """Filter the batches to the given runs."""
        if list(runs) == list(self.runs):
            return self
        return replace(self, rows=filter_by_runs(self.rows, runs), runs=runs)

    def passes(self) -> list[Batches]:
        """Split the runs into groups that can each be loaded in one pass over the vault.

        A pass finds the last run that end-dated a row, so without restamping it can load only one run.
        """
        runs_per_pass = MAX_RUNS_PER_PASS if self.rules.restamp else 1
        return [
            self.only(self.runs[start : start + runs_per_pass])
            for start in range(0, len(self.runs), runs_per_pass)
        ]
