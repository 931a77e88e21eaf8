"""Link loads: insert links for new key pairs and close links whose pair is absent from a run.

Closed links are never reopened, and a daily stage holds only one day of publications. As a result,
``date_to`` records when a pair was last absent, not when it ended. See ``hirevault.history.spans``
for the actual validity periods.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from hirevault.functions.expressions import literal, sql_literals, aliased_columns
from hirevault.operators.batches import Batches
from hirevault.operators.frames import replicate_rows, anti_join
from hirevault.operators.numbering import with_new_ids
from hirevault.schema import VACANCY, Entity


def get_staged_pairs(
    batches: Batches, entity: Entity, vacancy_hub: DataFrame, target_hub: DataFrame
) -> DataFrame:
    """Return one row per pair of surrogate keys in the batches.

    ``first_run`` is the first run containing the pair, ``copies`` is its stage row count in that
    run, and ``last_absent`` is the last run without it.
    """
    keys = {"vacancy_key": VACANCY.business_key, "target_key": entity.business_key}
    keyed_df = batches.rows.select(*aliased_columns(**keys), "run_at")
    if len(batches.runs) > 1:
        # Pairs rarely repeat within a run, so skip pre-aggregation and shuffle once by pair.
        keyed_df = keyed_df.filter("target_key IS NOT NULL").repartition(*keys)
    run_counts_df = keyed_df.groupBy(*keys, "run_at").agg(
        *aliased_columns(copies="count(*)")
    )
    if len(batches.runs) == 1:
        pairs_df = run_counts_df.selectExpr(
            "*", "run_at AS first_run", "CAST(NULL AS TIMESTAMP_NTZ) AS last_absent"
        )
    else:
        absent_runs_sql = (
            f"array_except(array({sql_literals(batches.runs)}), collect_list(run_at))"
        )
        pairs_df = run_counts_df.groupBy(*keys).agg(
            *aliased_columns(
                first_run="min(run_at)",
                copies="min_by(copies, run_at)",
                last_absent=f"array_max({absent_runs_sql})",
            )
        )
    filter_by_source = batches.rules.own_rows
    vacancies_df = filter_by_source(vacancy_hub).selectExpr(
        "vacancy_id", "external_id AS vacancy_key"
    )
    targets_df = filter_by_source(target_hub).selectExpr(
        entity.surrogate, "external_id AS target_key"
    )
    resolved_df = pairs_df.join(vacancies_df, "vacancy_key").join(
        targets_df, "target_key"
    )
    return resolved_df.drop("vacancy_key", "target_key", "run_at")


def new_links(
    batches: Batches,
    entity: Entity,
    pairs: DataFrame,
    shown: DataFrame,
    highest_id: int,
    may_be_stored: str = "true",
) -> DataFrame:
    """Build links for pairs with no open or closed link, one per stage row in their first run.

    ``shown`` only needs to contain the stored links for these pairs, not the whole table. Pairs
    that fail the SQL predicate ``may_be_stored`` are known to have no stored link.
    """
    join_keys = ["vacancy_id", entity.surrogate]
    new_pairs_df = anti_join(
        pairs, shown.selectExpr(*join_keys).distinct(), join_keys, may_be_stored
    )
    links_df = replicate_rows(new_pairs_df, "copies", "copy_no")
    return with_new_ids(
        links_df, "link_id", [*join_keys, "copy_no"], highest_id
    ).selectExpr(
        "link_id",
        *join_keys,
        "first_run AS date_from",
        "IF(last_absent > first_run, last_absent, NULL) AS date_to",
        "true AS _inserted",
        "false AS _updated",
        f"last_absent <=> {literal(batches.last_run)} AS _ended",
        "true AS _shown",
    )


def close_absent_links(
    batches: Batches,
    entity: Entity,
    pairs: DataFrame,
    stored_df: DataFrame,
    vacancy_hub: DataFrame,
) -> DataFrame:
    """Return the stored links with ``date_to`` set to the last run their pair was absent from."""
    rules = batches.rules
    last_run_sql = literal(batches.last_run)
    join_keys = ["vacancy_id", entity.surrogate]
    links_df = stored_df.join(pairs, join_keys, "left")
    can_close_sql = "true" if rules.restamp else "date_to IS NULL"
    if rules.match_source:
        source_ids_df = rules.own_rows(vacancy_hub).selectExpr(
            "vacancy_id", "true AS is_own"
        )
        links_df = links_df.join(source_ids_df, "vacancy_id", "left")
        can_close_sql = f"{can_close_sql} AND is_own"
    closed_at_sql = (
        f"IF({can_close_sql}, IF(first_run IS NULL, {last_run_sql}, last_absent), NULL)"
    )
    return links_df.selectExpr(
        "link_id",
        *join_keys,
        "date_from",
        f"coalesce({closed_at_sql}, date_to) AS date_to",
        "false AS _inserted",
        "false AS _updated",
        f"{closed_at_sql} <=> {last_run_sql} AS _ended",
        "first_run IS NOT NULL AS _shown",
    )
