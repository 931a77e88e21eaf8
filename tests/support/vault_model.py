"""Row-by-row Python reference model of the vault load rules, used to verify the Spark loads."""

from __future__ import annotations

from collections import Counter, defaultdict
from copy import deepcopy
from datetime import datetime, timedelta
from itertools import count
from pathlib import Path

from hirevault.definitions import load_sql_definition
from hirevault.functions.titles import GRADE_KEYWORDS, TYPE_KEYWORDS
from hirevault.schema import CORE_SCHEMAS, CORE_TABLES
from hirevault.sources.vault import Vault
from tests.support.builders import read_rows, write_export
from tests.support.compare import assert_same_rows, run_sql

LINK_KINDS = ("employer", "experience", "area", "salary")
KINDS = ("vacancy", *LINK_KINDS)
CHANGES = ("inserted", "updated", "ended")
LOOKUP_KINDS = ("experience", "area", "salary")
STAGED_ATTRIBUTES = {
    "vacancy": ("published_at", "vacancy_name", "is_archive", "is_open"),
    "employer": ("employer_name", "is_accredited_it_employer"),
    "experience": ("experience_name",),
    "area": ("area_name",),
}


def business_key(kind: str, row: dict) -> str | None:
    if kind == "salary":
        bounds = f"{row['salary_from'] or 0:.2f}|{row['salary_to'] or 0:.2f}"
        return (
            f"{bounds}|{row['salary_currency'] or ''}|{'t' if row['is_gross'] else 'f'}"
        )
    value = row["id" if kind == "vacancy" else f"{kind}_id"]
    return None if value is None else str(value)


def read_staged_runs(
    export_dir: str, first_window_days: int = 1
) -> dict[datetime, list[dict]]:
    """Parse the export's pages and return the rows in each run's load window, in run order."""
    columns, records = run_sql(export_dir, load_sql_definition("stage_from_pages"))
    rows = [dict(zip(columns, row)) for row in records]
    runs = sorted({page["run_at"] for page in read_rows(export_dir, "search_pages")})
    return {
        run: [
            row
            for row in rows
            if row["run_at"] == run
            and row["published_at"]
            and run - row["published_at"]
            < timedelta(first_window_days if run == runs[0] else 1)
        ]
        for run in runs
    }


class VaultModel:
    """In-memory model of the 14 core tables, initialized empty or from an export."""

    def __init__(
        self,
        export_dir: str | None = None,
        source: str = "board",
        match_source: bool = False,
    ):
        self._source = source
        self._match_source = match_source
        self.tables = {
            name: _read_exported_table(export_dir, name) if export_dir else []
            for name in CORE_TABLES
        }
        self._original = deepcopy(self.tables)
        self._new_ids = count(10**12)

    def load(self, rows: list[dict], as_of: datetime) -> list[tuple]:
        """Load a batch and return each table's name and total/inserted/updated/ended row counts."""
        changes = self.changes = defaultdict(list)
        surrogate_keys = {
            kind: self._load_hub(kind, rows, as_of, changes) for kind in KINDS
        }
        for kind in KINDS:
            self._load_satellite(kind, rows, surrogate_keys[kind], as_of, changes)
        for row in self._own("sat_vacancy"):
            if row["published_at"] and (as_of - row["published_at"]).days > 30:
                row["deleted_at"] = as_of
                changes["sat_vacancy", "ended"].append(row)
        for kind in LINK_KINDS:
            self._load_link(kind, rows, surrogate_keys, as_of, changes)
        return [
            (
                name,
                len(table),
                *(len(changes[name, change_type]) for change_type in CHANGES),
            )
            for name, table in self.tables.items()
        ]

    def keys(self, kind: str) -> dict[int, str]:
        return _get_business_keys(self.tables, kind)

    def assert_matches(self, vault: Vault) -> None:
        """Assert that the vault matches the model, ignoring the values of new surrogate keys."""
        actual = {name: vault.read(name).toArrow().to_pylist() for name in CORE_TABLES}
        for name in CORE_TABLES:
            ids = [row[CORE_SCHEMAS[name].names[0]] for row in actual[name]]
            assert len(set(ids)) == len(ids), f"{name} repeats an id"
            assert_same_rows(
                self._comparable(actual, name), self._comparable(self.tables, name)
            )

    def write_export(self, export_dir: Path) -> str:
        lookup = [
            {**row, "kind": kind, "hub_id": row[f"{kind}_id"]}
            for kind in LOOKUP_KINDS
            for row in self.tables[f"hub_{kind}"]
        ]
        links = [
            {**row, "kind": kind, "target_id": row[f"{kind}_id"]}
            for kind in LINK_KINDS
            for row in self.tables[f"link_vacancy_{kind}"]
        ]
        return write_export(
            export_dir, **self.tables, hub_lookup=lookup, link_vacancy=links
        )

    def _own(self, name: str) -> list[dict]:
        rows = self.tables[name]
        return [
            row
            for row in rows
            if not self._match_source or row["record_source"] == self._source
        ]

    def _add(self, name: str, changes: dict, **values) -> None:
        self.tables[name].append(dict.fromkeys(CORE_SCHEMAS[name].names) | values)
        changes[name, "inserted"].append(self.tables[name][-1])

    def _load_hub(self, kind, rows, as_of, changes) -> dict[str, list[int]]:
        staged_keys = {business_key(kind, row) for row in rows} - {None}
        for key in staged_keys - {
            row["external_id"] for row in self._own(f"hub_{kind}")
        }:
            new_row = {f"{kind}_id": next(self._new_ids), "external_id": key}
            self._add(
                f"hub_{kind}",
                changes,
                record_source=self._source,
                load_date=as_of,
                **new_row,
            )
        surrogate_keys = {key: [] for key in staged_keys}
        for row in self._own(f"hub_{kind}"):
            surrogate_keys.get(row["external_id"], []).append(row[f"{kind}_id"])
        return surrogate_keys

    def _load_satellite(self, kind, rows, surrogate_keys, as_of, changes) -> None:
        name, key_column = f"sat_{kind}", f"{kind}_id"
        existing_by_id = {row[key_column]: row for row in self.tables[name]}
        for key, hub_ids in surrogate_keys.items():
            version = _select_latest_version(
                kind, [row for row in rows if business_key(kind, row) == key]
            )
            for hub_id in hub_ids:
                existing = existing_by_id.get(hub_id)
                if existing is None:
                    audit_columns = {
                        "record_source": self._source,
                        "load_date": as_of,
                        "created_at": as_of,
                    }
                    self._add(
                        name,
                        changes,
                        **{key_column: hub_id},
                        **audit_columns,
                        **version,
                    )
                elif kind != "salary" and existing["record_source"] == self._source:
                    if any(
                        _sentinel_to_null(existing[column])
                        != _sentinel_to_null(version[column])
                        for column in version
                    ):
                        existing.update(version, updated_at=as_of)
                        changes[name, "updated"].append(existing)

    def _load_link(self, kind, rows, surrogate_keys, as_of, changes) -> None:
        name = f"link_vacancy_{kind}"
        target_column = f"{kind}_id"
        staged_pairs = Counter(
            (vacancy_id, target_id)
            for row in rows
            for vacancy_id in surrogate_keys["vacancy"][business_key("vacancy", row)]
            for target_id in surrogate_keys[kind].get(business_key(kind, row), [])
        )
        existing_pairs = set()
        source_vacancy_ids = {row["vacancy_id"] for row in self._own("hub_vacancy")}
        for link in self.tables[name]:
            existing_pairs.add(pair := (link["vacancy_id"], link[target_column]))
            if pair not in staged_pairs and (
                link["vacancy_id"] in source_vacancy_ids or not self._match_source
            ):
                link["date_to"] = as_of
                changes[name, "ended"].append(link)
        for vacancy_id, target_id in staged_pairs.elements():
            if (vacancy_id, target_id) not in existing_pairs:
                ids = {
                    "link_id": next(self._new_ids),
                    "vacancy_id": vacancy_id,
                    target_column: target_id,
                }
                self._add(name, changes, date_from=as_of, **ids)

    def _comparable(self, tables: dict[str, list[dict]], name: str) -> list[tuple]:
        """Replace new surrogate keys with business keys and mask new link IDs for comparison."""
        columns = CORE_SCHEMAS[name].names
        id_labels = {}
        for kind in KINDS:
            new_keys = (
                _get_business_keys(tables, kind).items()
                - _get_business_keys(self._original, kind).items()
            )
            id_labels[f"{kind}_id"] = {hub_id: f"new {key}" for hub_id, key in new_keys}
        current_ids, original_ids = (
            {row.get("link_id") for row in state[name]}
            for state in (tables, self._original)
        )
        id_labels["link_id"] = dict.fromkeys(current_ids - original_ids, "new")
        return [
            tuple(
                id_labels[c].get(row[c], str(row[c])) if c in id_labels else row[c]
                for c in columns
            )
            for row in tables[name]
        ]


def _get_business_keys(tables: dict[str, list[dict]], kind: str) -> dict[int, str]:
    return {row[f"{kind}_id"]: row["external_id"] for row in tables[f"hub_{kind}"]}


def _read_exported_table(export_dir: str, name: str) -> list[dict]:
    prefix, kind = name.rsplit("_", 1)
    if prefix == "link_vacancy":
        export_table, id_column = "link_vacancy", "target_id"
    elif prefix == "hub" and kind in LOOKUP_KINDS:
        export_table, id_column = "hub_lookup", "hub_id"
    else:
        return read_rows(export_dir, name)
    rows = read_rows(export_dir, export_table)
    return [
        {**row, f"{kind}_id": row[id_column]} for row in rows if row["kind"] == kind
    ]


def _nulls_first_key(value) -> tuple:
    return (value is not None, value)


def _sentinel_to_null(value):
    return None if value in ("", False, datetime(1900, 1, 1)) else value


def _select_latest_version(kind: str, rows: list[dict]) -> dict:
    if kind == "salary":
        bounds = {bound: rows[0][bound] or 0 for bound in ("salary_from", "salary_to")}
        other_columns = ("salary_currency", "is_gross")
        return bounds | {
            c: max((row[c] for row in rows), key=_nulls_first_key)
            for c in other_columns
        }
    columns = STAGED_ATTRIBUTES[kind]
    latest_row = max(
        rows,
        key=lambda row: [_nulls_first_key(row[c]) for c in ("published_at", *columns)],
    )
    version = {column: latest_row[column] for column in columns}
    if kind == "vacancy":
        title = latest_row["vacancy_name"] or ""
        for column, rules in (("type", TYPE_KEYWORDS), ("grade", GRADE_KEYWORDS)):
            matching_labels = (
                label
                for label in rules
                if any(keyword in title for keyword in rules[label])
            )
            version[column] = next(matching_labels, None)
    return version
