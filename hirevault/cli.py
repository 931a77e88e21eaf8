"""Command-line interface: ``python -m hirevault <command> --warehouse FOLDER ...``.

Failed commands exit with a non-zero status and are safe to retry, so any scheduler can run them.
"""

from __future__ import annotations

import argparse
import logging
from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame

from hirevault.functions.periods import LIVE_DAYS
from hirevault.functions.titles import TYPE_KEYWORDS
from hirevault.marts import pay_marts
from hirevault.marts.cells import MartRules
from hirevault.marts.sql_functions import publish_catalog, register_mart_functions
from hirevault.operators.batches import LoadRules
from hirevault.plans.backfill import backfill
from hirevault.plans.control import mark_first_load_done
from hirevault.plans.daily import load_pending_runs, run_daily
from hirevault.plans.repair import rekey_salary_hub, repair_duplicates
from hirevault.plans.replay import replay
from hirevault.plans.retention import archive_vacancies
from hirevault.quality.reconciliation import count_outcomes, reconcile
from hirevault.quality.vault import audit_constraints
from hirevault.schema import SNAPSHOT_SCHEMA, VACANCY
from hirevault.session import build_session
from hirevault.sources.export import Export
from hirevault.sources.landing import Landing
from hirevault.sources.warehouse import Warehouse
from hirevault.streaming.pages import VaultLoader

Command = Callable[[Warehouse, argparse.Namespace], int | None]


def init(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Create missing tables, either empty or from an export."""
    spark, root = warehouse.spark, warehouse.root
    if options.export:
        export = Export(spark, options.export)
        Warehouse.taking_over(export, root, buckets=options.buckets).create_tables()
        mark_first_load_done(warehouse)
    else:
        Warehouse(spark, root, buckets=options.buckets).create_tables()


def daily(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Load one landed run, or all pending runs."""
    landing = Landing(warehouse.spark, options.landing)
    if options.run_at:
        run_daily(landing, warehouse, options.run_at, _load_rules(options))
    else:
        load_pending_runs(landing, warehouse, _load_rules(options))


def stream(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Load the page files that have landed since the last invocation."""
    pages = Landing(warehouse.spark, options.landing).stream()
    VaultLoader(warehouse, _load_rules(options)).run_available(pages)


def load_snapshots(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Backfill the vault from retained staging snapshots."""
    snapshots = warehouse.spark.read.schema(SNAPSHOT_SCHEMA).parquet(options.snapshots)
    backfill(warehouse, snapshots, _load_rules(options))


def replay_runs(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Reprocess loaded runs from all their pages, including late-arriving ones."""
    replay(Landing(warehouse.spark, options.landing), warehouse, _load_rules(options))


def retire(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Move expired vacancies and their links to a cold vault."""
    cold_vault = Warehouse(warehouse.spark, options.cold)
    archive_vacancies(warehouse, cold_vault, options.as_of, options.min_age_days)


def reconcile_stage(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Reconcile staged rows against the vault and count them by outcome."""
    _write_or_show(
        count_outcomes(reconcile(warehouse.stage.read(), warehouse)), options
    )


def mart(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Report vacancy counts and salaries by type, region or employer."""
    rules = MartRules(
        options.true_midpoint,
        options.exclude_unpaid,
        options.current_only,
        options.collation,
    )
    if options.by == "region":
        report = pay_marts.vacancies_by_region(warehouse, options.types, rules)
    elif options.by == "employer":
        report = pay_marts.vacancies_by_employer(warehouse, options.types, rules)
    else:
        report = pay_marts.vacancies_by_type(warehouse, rules)
    _write_or_show(
        pay_marts.legacy_layout(report) if options.legacy_layout else report, options
    )


def sql(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Run a query over the core tables, stage_vacancy, proc_settings and the mart functions."""
    snapshot = warehouse.snapshot()
    for (layer, name), table in snapshot.declared_tables().items():
        table.read().createOrReplaceTempView(
            name if layer == "core" else f"{layer}_{name}"
        )
    register_mart_functions(snapshot)
    _write_or_show(warehouse.spark.sql(options.query), options)


def publish(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Register tables and marts as persistent objects in the session catalog."""
    publish_catalog(warehouse, prefix=options.prefix)


def audit(warehouse: Warehouse, options: argparse.Namespace) -> int:
    """Check the vault's constraints and fail if any is violated."""
    failed_checks = audit_constraints(warehouse).filter("NOT passed").collect()
    for row in sorted(failed_checks):
        print(
            f"{row.table_name}: {row.violations} of {row.checked} rows break {row.rule}"
        )
    return 1 if failed_checks else 0


def repair(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Merge hub rows that share a business key, and deduplicate links."""
    if options.rekey_salaries:
        rekey_salary_hub(warehouse)
    repair_duplicates(warehouse, warehouse)


def obsolete(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """List folders that are no longer referenced by any table."""
    for folder in warehouse.obsolete_folders():
        print(folder)


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser for all commands."""
    load_parser = argparse.ArgumentParser(add_help=False)
    load_parser.add_argument(
        "--source", default=LoadRules.source, help="record_source of new rows"
    )
    load_parser.add_argument(
        "--match-source", action="store_true", help="keep sources' keys apart"
    )
    load_parser.add_argument(
        "--null-safe", action="store_true", help="null against '' is a change"
    )
    load_parser.add_argument(
        "--keep-stamps", action="store_true", help="never move an end stamp"
    )
    load_parser.add_argument(
        "--boolean-archived", action="store_true", help="JSON true is archived"
    )
    report_parser = argparse.ArgumentParser(add_help=False)
    report_parser.add_argument(
        "--output", help="new folder for all rows; default: show the first"
    )
    report_parser.add_argument(
        "--format", default="parquet", choices=("parquet", "csv", "json")
    )

    parser = argparse.ArgumentParser(prog="hirevault")
    commands = parser.add_subparsers(required=True, metavar="command")

    def add_command(name: str, command: Command, *parents) -> argparse.ArgumentParser:
        subparser = commands.add_parser(name, help=command.__doc__, parents=parents)
        subparser.add_argument(
            "--warehouse", required=True, help="the warehouse folder"
        )
        subparser.set_defaults(command=command)
        return subparser

    init_parser = add_command("init", init)
    init_parser.add_argument("--export", help="folder of exported tables to take over")
    init_parser.add_argument(
        "--buckets", type=int, default=0, help="bucket the big tables"
    )
    daily_parser = add_command("daily", daily, load_parser)
    daily_parser.add_argument("--landing", required=True, help="the landing folder")
    daily_parser.add_argument(
        "--run-at", type=datetime.fromisoformat, help="the run to load"
    )
    add_command("stream", stream, load_parser).add_argument("--landing", required=True)
    add_command("backfill", load_snapshots, load_parser).add_argument(
        "--snapshots", required=True
    )
    add_command("replay", replay_runs, load_parser).add_argument(
        "--landing", required=True
    )
    retire_parser = add_command("retire", retire)
    retire_parser.add_argument("--cold", required=True, help="the cold vault's folder")
    retire_parser.add_argument("--as-of", type=datetime.fromisoformat, required=True)
    retire_parser.add_argument("--min-age-days", type=int, default=LIVE_DAYS + 1)
    add_command("reconcile", reconcile_stage, report_parser)
    mart_parser = add_command("mart", mart, report_parser)
    mart_parser.add_argument("by", choices=("type", "region", "employer"))
    mart_parser.add_argument("--types", nargs="*", default=list(TYPE_KEYWORDS))
    mart_parser.add_argument("--collation", help="order names by this Spark collation")
    for flag in (
        "--true-midpoint",
        "--exclude-unpaid",
        "--current-only",
        "--legacy-layout",
    ):
        mart_parser.add_argument(flag, action="store_true")
    add_command("sql", sql, report_parser).add_argument("query")
    add_command("publish", publish).add_argument(
        "--prefix", default="", help="prefix of the databases"
    )
    add_command("audit", audit)
    add_command("repair", repair).add_argument(
        "--rekey-salaries",
        action="store_true",
        help="first replace undelimited salary keys",
    )
    add_command("obsolete", obsolete)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit code."""
    parser = build_parser()
    options = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("hirevault").setLevel(logging.INFO)
    warehouse = Warehouse(build_session(), options.warehouse)
    # Missing tables read as empty, so a mistyped folder would give empty reports and clean audits.
    needs_vault = options.command not in (init, daily, stream, load_snapshots, obsolete)
    if needs_vault and not warehouse.core(VACANCY.hub).exists():
        parser.error(f"there is no vault in {options.warehouse}")
    return options.command(warehouse, options) or 0


def _load_rules(options: argparse.Namespace) -> LoadRules:
    return LoadRules(
        options.source,
        options.match_source,
        options.null_safe,
        restamp=not options.keep_stamps,
        boolean_archived=options.boolean_archived,
    )


def _write_or_show(df: DataFrame, options: argparse.Namespace) -> None:
    if options.output:
        df.write.format(options.format).option("header", True).save(options.output)
    else:
        df.show(truncate=False)
