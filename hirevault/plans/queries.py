"""Entry points that run the load jobs on exported tables using a temporary warehouse.

The export is never modified. Each function returns the result of its job in the warehouse.
"""

from __future__ import annotations

from collections.abc import Collection
from functools import partial

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.types import StructType

from hirevault.functions.expressions import (
    literal,
    sql_literals,
    aliased_columns,
    struct_of,
)
from hirevault.functions.titles import TYPE_KEYWORDS
from hirevault.marts.pay_marts import vacancies_by_type
from hirevault.marts.sql_functions import publish_catalog
from hirevault.operators.batches import Batches, LoadRules
from hirevault.operators.frames import create_local_df, union_all
from hirevault.operators.hubs import assign_sequential_keys
from hirevault.operators.runs import collect_run_times
from hirevault.plans import control
from hirevault.plans.backfill import backfill
from hirevault.plans.daily import load_pending_runs, run_daily
from hirevault.plans.repair import repair_duplicates
from hirevault.plans.replay import replay
from hirevault.plans.retention import archive_vacancies
from hirevault.plans.stamps import (
    count_changes_by_source,
    count_rows_by_load_date,
    count_run_changes,
    count_table_rows,
)
from hirevault.plans.vault_load import COUNTS_SCHEMA, load_vault
from hirevault.quality.reconciliation import IS_MISMATCH, count_outcomes, reconcile
from hirevault.schema import (
    AREA,
    BIGINT,
    CORE_TABLES,
    EMPLOYER,
    EXPERIENCE,
    HUBS,
    SALARY,
    TEXT,
    TIME,
    VACANCY,
    Entity,
    optional,
    required,
)
from hirevault.session import run_concurrently
from hirevault.sources.export import STAGED_AT, Export
from hirevault.sources.landing import Landing
from hirevault.sources.warehouse import DECLARED_TABLES, Warehouse

IS_ON_TIME = "(landed_at < run_at + INTERVAL 1 HOUR)"
_CATALOG_COUNTS_SCHEMA = StructType(
    required(phase=TEXT, layer=TEXT, object_name=TEXT, row_count=BIGINT)
    + optional(cnt_open=BIGINT, cnt_salary=BIGINT)
)


def warehouse_bootstrap(spark: SparkSession, export_folder: str) -> DataFrame:
    """Initialize a warehouse from the export and return row counts for its 16 tables.

    Table creation runs twice to exercise idempotency.
    """
    warehouse = Warehouse.scratch_copy(Export(spark, export_folder))
    warehouse.create_tables()
    warehouse.create_tables()
    return union_all(
        table.read().agg(
            *aliased_columns(
                layer=literal(layer), table_name=literal(name), row_count="count(*)"
            )
        )
        for (layer, name), table in warehouse.declared_tables().items()
    )


def first_load(spark: SparkSession, export_folder: str) -> DataFrame:
    """Load each run's pages into an empty vault and return its vacancies with link counts."""
    landing = Landing.scratch_copy(Export(spark, export_folder).pages())
    warehouse = Warehouse.scratch(spark)
    warehouse.create_tables()
    for run_at in landing.runs():
        run_daily(landing, warehouse, run_at)
    return _summarize_vacancies(warehouse).drop("is_archive")


def vault_replay(spark: SparkSession, export_folder: str) -> DataFrame:
    """Build a vault from on-time pages, replay it, and return each vacancy's change status.

    The replay includes late-arriving pages and also treats the JSON boolean true as archived.
    """
    pages = Export(spark, export_folder).pages()
    warehouse = Warehouse.scratch(spark)
    landing = Landing.scratch_copy(pages.filter(IS_ON_TIME))
    for run_at in collect_run_times(pages):
        landing.announce(run_at)
    load_pending_runs(landing, warehouse)
    initial_summary = _summarize_vacancies(warehouse)
    landing.land(pages.filter(f"NOT {IS_ON_TIME}"))
    replay(landing, warehouse, LoadRules(boolean_archived=True))
    timestamp_cols = ["created_at", "updated_at", "deleted_at"]
    compare_cols = [
        "vacancy_name",
        "published_at",
        "is_archive",
        *timestamp_cols,
        "links",
        "open_links",
    ]
    status = f"IF(before IS NULL, 'added', IF(before = {struct_of(compare_cols)}, 'same', 'changed'))"
    before = initial_summary.selectExpr(
        "external_id", f"{struct_of(compare_cols)} AS before"
    )
    compared = _summarize_vacancies(warehouse).join(before, "external_id", "left")
    return compared.selectExpr("external_id", f"{status} AS status", *compare_cols)


def daily_load(spark: SparkSession, export_folder: str) -> DataFrame:
    """Run the daily job for each landed run on the exported vault, and report the counts."""
    landing, warehouse = _init_landing_and_warehouse(Export(spark, export_folder))
    report = [
        (run_at, *counts)
        for run_at in landing.runs()
        for counts in run_daily(landing, warehouse, run_at)
    ]
    return create_local_df(
        spark, report, StructType(required(run_at=TIME) + COUNTS_SCHEMA.fields)
    )


def pages_to_type_mart(spark: SparkSession, export_folder: str) -> DataFrame:
    """Load all landed runs into the exported vault, and report counts and pay by vacancy type."""
    landing, warehouse = _init_landing_and_warehouse(Export(spark, export_folder))
    load_pending_runs(landing, warehouse)
    return vacancies_by_type(warehouse)


def vault_load(spark: SparkSession, export_folder: str) -> DataFrame:
    """Load the staged batch into all 14 core tables and return change counts per table."""
    warehouse = Warehouse.scratch_copy(Export(spark, export_folder))
    return create_local_df(
        spark, load_vault(warehouse, _read_staged_batch(warehouse)), COUNTS_SCHEMA
    )


def vault_load_second_source(
    spark: SparkSession, export_folder: str, source: str = "agency"
) -> DataFrame:
    """Load the staged batch under another record source and count changes by table and source."""
    rules = LoadRules(source=source, match_source=True)
    return count_changes_by_source(
        _load_tables(Export(spark, export_folder), CORE_TABLES, rules)
    )


def vault_retention(spark: SparkSession, export_folder: str) -> DataFrame:
    """Archive expired vacancies and return row counts for the exported, working and cold vaults.

    Archiving runs twice to exercise idempotency.
    """
    export = Export(spark, export_folder)
    working = Warehouse.scratch_copy(export)
    cold = Warehouse.scratch(spark)
    archive_vacancies(working, cold, STAGED_AT)
    archive_vacancies(working, cold, STAGED_AT)
    run_concurrently(spark, [working.core(name).create for name in CORE_TABLES])
    return count_table_rows(stored_rows=export, working_rows=working, cold_rows=cold)


def warehouse_sql_catalog(spark: SparkSession, export_folder: str) -> DataFrame:
    """Count rows in the published catalog from a second session, before and after a load."""
    warehouse = Warehouse.scratch_copy(Export(spark, export_folder))
    reader_session = spark.newSession()
    publish_catalog(warehouse)
    before = _count_catalog_rows(reader_session, "before")
    load_vault(warehouse, _read_staged_batch(warehouse))
    control.mark_first_load_done(warehouse)
    return create_local_df(
        spark,
        before + _count_catalog_rows(reader_session, "after"),
        _CATALOG_COUNTS_SCHEMA,
    )


def load_reconciliation(spark: SparkSession, export_folder: str) -> DataFrame:
    """Count staged rows by reconciliation outcome, before and after the load.

    Mismatched rows are written to ``stage.unreconciled``.
    """
    warehouse = Warehouse.scratch_copy(Export(spark, export_folder))
    stage = warehouse.stage.read()
    before = reconcile(stage, warehouse).selectExpr("'before' AS phase", "*")
    load_vault(warehouse, _read_staged_batch(warehouse))
    outcomes = before.union(
        reconcile(stage, warehouse).selectExpr("'after' AS phase", "*")
    )
    warehouse.publish("stage", "unreconciled", outcomes.filter(IS_MISMATCH))
    return count_outcomes(outcomes, "phase")


def vault_load_restart(spark: SparkSession, export_folder: str) -> DataFrame:
    """Interrupt a load after the hubs, resume it from persisted state, then rerun it."""
    interrupted = Warehouse.scratch_copy(Export(spark, export_folder))
    interrupted.create_tables()
    load_vault(interrupted, _read_staged_batch(interrupted), HUBS)
    reports = []
    for attempt in (2, 3):
        reopened = Warehouse(spark, interrupted.root)
        load_vault(reopened, _read_staged_batch(reopened))
        reports.append(
            count_run_changes(reopened, STAGED_AT).selectExpr(
                f"{attempt} AS attempt", "*"
            )
        )
    return union_all(reports)


def vault_backfill(spark: SparkSession, export_folder: str) -> DataFrame:
    """Backfill the exported vault from all snapshots and summarize its rows by load date."""
    export = Export(spark, export_folder)
    warehouse = Warehouse.scratch_copy(export)
    backfill(warehouse, export.snapshots())
    return count_rows_by_load_date(warehouse)


def vault_duplicate_repair(spark: SparkSession, export_folder: str) -> DataFrame:
    """Write the exported vault without duplicate hub rows, and return its merged links."""
    return repair_duplicates(Export(spark, export_folder), Warehouse.scratch(spark))


def hub_serial_keys(spark: SparkSession, export_folder: str) -> DataFrame:
    """Assign gapless surrogate keys to snapshot vacancies that are missing from the hub."""
    export = Export(spark, export_folder)
    return assign_sequential_keys(export.snapshots(), export.hub(VACANCY), VACANCY)


def second_source_load(
    spark: SparkSession, export_folder: str, source: str = "agency"
) -> DataFrame:
    """Load staged vacancies and employers under another record source and return new hub rows."""
    export = Export(spark, export_folder)
    entities = (VACANCY, EMPLOYER)
    rules = LoadRules(source=source, match_source=True)
    warehouse = _load_tables(export, [entity.hub for entity in entities], rules)

    def get_inserted_rows(entity: Entity) -> DataFrame:
        original_hub = export.hub(entity)
        existing_keys = original_hub.selectExpr(
            "external_id", "true AS known"
        ).distinct()
        inserted = rules.own_rows(warehouse.hub(entity)).join(
            rules.own_rows(original_hub), entity.surrogate, "left_anti"
        )
        return inserted.join(existing_keys, "external_id", "left").selectExpr(
            f"'{entity.name}' AS kind",
            f"{entity.surrogate} AS hub_id",
            "external_id",
            "record_source",
            "load_date",
            "known IS NOT NULL AS in_other_source",
        )

    return union_all(map(get_inserted_rows, entities))


def hub_vacancy_load(spark: SparkSession, export_folder: str) -> DataFrame:
    """Append the batch's new vacancy IDs and return the vacancy hub."""
    return _load_hub(Export(spark, export_folder), VACANCY)


def hub_employer_load(spark: SparkSession, export_folder: str) -> DataFrame:
    """Append the batch's new employer IDs and return the employer hub."""
    return _load_hub(Export(spark, export_folder), EMPLOYER)


def hub_experience_load(spark: SparkSession, export_folder: str) -> DataFrame:
    """Append the batch's new experience bands and return the experience hub."""
    return _load_hub(Export(spark, export_folder), EXPERIENCE)


def hub_area_load(spark: SparkSession, export_folder: str) -> DataFrame:
    """Append the batch's new region IDs and return the area hub."""
    return _load_hub(Export(spark, export_folder), AREA)


def hub_salary_load(spark: SparkSession, export_folder: str) -> DataFrame:
    """Append the batch's new salary keys and return the salary hub."""
    return _load_hub(Export(spark, export_folder), SALARY)


def sat_vacancy_merge(spark: SparkSession, export_folder: str) -> DataFrame:
    """Upsert the batch, soft-delete expired rows and return the vacancy satellite."""
    return _load_satellite(Export(spark, export_folder), VACANCY)


def sat_employer_merge(spark: SparkSession, export_folder: str) -> DataFrame:
    """Upsert the batch's employer names and accreditation and return the employer satellite."""
    return _load_satellite(Export(spark, export_folder), EMPLOYER)


def sat_experience_merge(spark: SparkSession, export_folder: str) -> DataFrame:
    """Upsert the batch's experience band names and return the experience satellite."""
    return _load_satellite(Export(spark, export_folder), EXPERIENCE)


def sat_area_merge(spark: SparkSession, export_folder: str) -> DataFrame:
    """Upsert the batch's region names and return the area satellite."""
    return _load_satellite(Export(spark, export_folder), AREA)


def sat_salary_insert(spark: SparkSession, export_folder: str) -> DataFrame:
    """Append the batch's salaries that have no satellite row and return the salary satellite."""
    return _load_satellite(Export(spark, export_folder), SALARY)


def link_employer_load(spark: SparkSession, export_folder: str) -> DataFrame:
    """Return employer links after inserting new ones and closing those absent from the batch."""
    return _load_link(Export(spark, export_folder), EMPLOYER)


def link_experience_load(spark: SparkSession, export_folder: str) -> DataFrame:
    """Return experience links after inserting new ones and closing those absent from the batch."""
    return _load_link(Export(spark, export_folder), EXPERIENCE)


def link_area_load(spark: SparkSession, export_folder: str) -> DataFrame:
    """Return area links after inserting new ones and closing those absent from the batch."""
    return _load_link(Export(spark, export_folder), AREA)


def link_salary_load(spark: SparkSession, export_folder: str) -> DataFrame:
    """Return salary links after inserting new ones and closing those absent from the batch."""
    return _load_link(Export(spark, export_folder), SALARY)


def _summarize_vacancies(warehouse: Warehouse) -> DataFrame:
    link_counts = (
        warehouse.all_links()
        .groupBy("vacancy_id")
        .agg(*aliased_columns(links="count(*)", open_links="count_if(date_to IS NULL)"))
    )
    vacancies = warehouse.keyed_satellite(VACANCY).join(
        link_counts.hint("merge"), "vacancy_id"
    )
    return vacancies.drop("vacancy_id", "record_source", "load_date", "is_open")


def _count_catalog_rows(spark: SparkSession, phase: str) -> list[Row]:
    def query_counts(layer: str, name: str, arguments: str = "") -> Row:
        sums = (
            "nvl(sum(cnt_open), 0), nvl(sum(cnt_salary), 0)"
            if arguments
            else "NULL, NULL"
        )
        labels = sql_literals([phase, layer, name])
        source = name + arguments if arguments else f"{layer}.{name}"
        return spark.sql(f"SELECT {labels}, count(*), {sums} FROM {source}").collect()[
            0
        ]

    spark.sql("USE mart")
    type_args = f"(array({sql_literals(TYPE_KEYWORDS)}))"
    marts = [
        ("mart", f"get_vacancies_by_{dimension}", type_args)
        for dimension in ("region", "employer")
    ]
    catalog_entries = [*marts, ("mart", "get_vacancies", "()"), *DECLARED_TABLES]
    return run_concurrently(
        spark, [partial(query_counts, *entry) for entry in catalog_entries]
    )


def _init_landing_and_warehouse(export: Export) -> tuple[Landing, Warehouse]:
    warehouse = Warehouse.scratch_copy(export)
    control.mark_first_load_done(warehouse)
    return Landing.scratch_copy(export.pages()), warehouse


def _read_staged_batch(warehouse: Warehouse, rules: LoadRules = LoadRules()) -> Batches:
    return Batches.single(warehouse.stage.read(), STAGED_AT, rules)


def _load_tables(
    export: Export, tables: Collection[str], rules: LoadRules = LoadRules()
) -> Warehouse:
    warehouse = Warehouse.scratch_copy(export, tables)
    load_vault(warehouse, _read_staged_batch(warehouse, rules), tables)
    return warehouse


def _load_hub(export: Export, entity: Entity) -> DataFrame:
    return _load_tables(export, [entity.hub]).hub(entity)


def _load_satellite(export: Export, entity: Entity) -> DataFrame:
    return _load_tables(export, [entity.hub, entity.satellite]).keyed_satellite(entity)


def _load_link(export: Export, entity: Entity) -> DataFrame:
    return _load_tables(export, [VACANCY.hub, entity.hub, entity.link]).keyed_link(
        entity
    )
