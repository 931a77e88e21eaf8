"""Generate a small random export with many edge cases.

All data is synthetic, including the deliberately malformed pages. Values are drawn from short
lists so that ties, duplicates, nulls, orphaned keys and boundary values are common.
"""

from __future__ import annotations

import json
from datetime import datetime, timedelta
from decimal import Decimal
from random import Random

from tests.support.builders import day, make_page_rows

TITLES = [
    None,
    "",
    "  ",
    "Data Engineer",
    "data  engineer",
    "Data\xa0Engineer",
    "Senior/Middle Data Analyst",
    "Стажер Аналитик данных",
    "Data Scientist, International",
    "Team Lead Data Analyst / Дата Инженер",
    "Junior Data Analyst 🚀",
    "Ведущий тестировщик",
]
NAMES = [
    None,
    "",
    "Ёлка",
    "ёлка",
    " Ёлка",
    "Яшма",
    "Acme",
    "ACME  Labs",
    "acme labs",
    "O'Hara\\",
]
BANDS = [None, "", "Нет опыта", "От 1 года до 3 лет", "От 3 до 6 лет", "Более 6 лет"]
ODD_TYPES = [None, "", "Another", "data engineer"]
TYPES = ODD_TYPES + ["Data Engineer", "Data Analyst"] * 3 + ["Data Scientist"]
GRADES = [None, "Intern", "Junior", "Middle", "Senior", "Team Lead"]
AMOUNTS = [
    Decimal(text)
    for text in ("0", "-5", "1", "3", "12", "23", "12.5", "100", "90000.01")
]
CURRENCIES = [None, "", "RUB", "RUB", "RUB", "rub"]
FLAGS = [None, False, True]
SOURCES = ["board"] * 5 + ["agency"]
STORED_RUNS = [
    datetime(2025, 2, 1),
    datetime(2025, 3, 1),
    datetime(2025, 3, 15),
    day(-7),
    day(0),
]
# The second value falls in the daylight saving time gap in America/New_York.
ODD_TIMES = [None, datetime(2025, 3, 9, 2, 30), datetime(1900, 1, 1)]
AGES_IN_HOURS = [-5, 0, 1, 1, 2, 2.5, 3, 4, 5, 23, 24, 168, 169, 720, 743, 744, 800]
MALFORMED_BODIES = [
    None,
    "",
    "null",
    "[]",
    "<html>down</html>",
    '{"pages": 1, "items": [{"id": "1"}',
    '{"pages": 1, "items": [{"id": "1"}]} trailing',
    '{"errors": []}',
    '{"pages": "1", "items": [{"id": "1"}]}',
    '{"pages": 1.0, "items": [{"id": "1"}]}',
    '{"pages": 1, "items": null}',
    '{"pages": 1, "items": "none"}',
]


def generate_fuzz_tables(seed: int) -> dict[str, list[dict]]:
    """Generate random rows for every export table, keyed by table name."""
    rng = Random(seed)
    runs = [day(offset) for offset in (4, 5, 6, 8, 9, 40, 41, 75)]
    history = [
        {**_random_stage_row(rng, run), "run_at": run}
        for run in runs
        for _ in range(45)
    ]
    batch = [_random_stage_row(rng, day(0)) for _ in range(50)]
    return {
        "search_pages": _random_pages(rng),
        "stage_vacancy": batch + batch[:8],
        "stage_history": history + history[::9],
        **_random_vault(rng),
    }


def _random_published_at(rng: Random, run_at: datetime) -> datetime | None:
    if rng.random() < 0.15:
        return rng.choice(ODD_TIMES)
    return run_at - timedelta(hours=rng.choice(AGES_IN_HOURS))


def _random_stage_row(rng: Random, run_at: datetime) -> dict:
    vacancy_id = rng.choice([9, *[rng.randrange(1, 45)] * 5])
    vacancy_rng = Random(vacancy_id)

    def sample_attribute(values: list):
        baseline = vacancy_rng.choice(values)
        return baseline if rng.random() < 0.8 else rng.choice(values)

    return {
        "id": vacancy_id,
        "vacancy_name": sample_attribute(TITLES),
        "published_at": (
            _random_published_at(rng, run_at)
            if vacancy_id % 7
            else rng.choice(ODD_TIMES)
        ),
        "is_archive": sample_attribute(FLAGS),
        "is_open": sample_attribute(FLAGS),
        "employer_id": sample_attribute([None, 1, 1, 1, 2, 3, 4, 20, 21]),
        "employer_name": sample_attribute(NAMES),
        "is_accredited_it_employer": sample_attribute(FLAGS),
        "experience_id": sample_attribute([None, "", "e1", "e2", "e3", "new"]),
        "experience_name": sample_attribute(BANDS),
        "area_id": sample_attribute([None, 1, 1, 2, 3, 30]),
        "area_name": sample_attribute(NAMES),
        "salary_from": sample_attribute([None, None, *AMOUNTS]),
        "salary_to": sample_attribute([None, None, *AMOUNTS]),
        "salary_currency": sample_attribute(CURRENCIES),
        "is_gross": sample_attribute(FLAGS),
    }


def _random_item(rng: Random, run_at: datetime):
    if rng.random() < 0.05:
        return rng.choice([None, 7, "text", [1], {}])
    row = _random_stage_row(rng, run_at)

    def maybe_corrupt(value, *bad_values):
        return value if rng.random() < 0.92 else rng.choice(bad_values)

    def fuzz_id(number: int | None):
        return maybe_corrupt(
            number and str(number), number, "007", "", "n/a", "1\n", 1.5, "9" * 19, "٣"
        )

    published_at = row["published_at"] and row[
        "published_at"
    ].isoformat() + maybe_corrupt("+0300", "-0130")
    salary = {
        "from": row["salary_from"] and float(row["salary_from"]) or None,
        "to": None if row["salary_to"] is None else float(row["salary_to"]),
        "currency": row["salary_currency"],
        "gross": row["is_gross"],
    }
    employer = {
        "id": fuzz_id(row["employer_id"]),
        "name": row["employer_name"],
        "accredited_it_employer": row["is_accredited_it_employer"],
    }
    return {
        "id": fuzz_id(row["id"]),
        "name": row["vacancy_name"],
        "published_at": maybe_corrupt(
            published_at, "2025-02-30T10:00:00+0300", "2025-04-07T10:00:00", 5
        ),
        "archived": rng.choice(["true", "false", True, False, None]),
        "type": maybe_corrupt({"id": rng.choice(["open", "closed"])}, None, {}),
        "employer": maybe_corrupt(employer, None, {}),
        "experience": maybe_corrupt(
            {"id": row["experience_id"], "name": row["experience_name"]}, None
        ),
        "area": maybe_corrupt(
            {"id": fuzz_id(row["area_id"]), "name": row["area_name"]}, None
        ),
        "salary": maybe_corrupt(salary, None),
        **maybe_corrupt(
            {},
            {"Tags": [{"a": 1}]},
            {'x"2': {"k10": {"deep": 1}, "n": -0.5e3, "s": '": 1'}},
        ),
    }


def _random_pages(rng: Random) -> list[dict]:
    fetches = [
        {"body": body, "run_at": day(1), "search_id": 9} for body in MALFORMED_BODIES
    ]
    for run_at in (day(1), day(2), day(3)):
        for _ in range(14):
            body = {
                "items": [_random_item(rng, run_at) for _ in range(rng.randrange(12))],
                "pages": rng.choice([-1, 0, 1, 2, 3, 26]),
            }
            fetches.append(
                {
                    "body": json.dumps(body, indent=rng.choice([None, 1])),
                    "run_at": run_at,
                    "search_id": rng.randrange(4),
                    "search_text": rng.choice(["a", "B", "я"]),
                    "page_no": rng.choice([0, 0, 0, 0, 1, 2, 24, 25]),
                }
            )
    return make_page_rows(fetches + fetches[::7])


def _random_vault(rng: Random) -> dict[str, list[dict]]:
    def with_audit_columns(**columns) -> dict:
        return {
            "record_source": rng.choice(SOURCES),
            "load_date": rng.choice(STORED_RUNS),
            "created_at": rng.choice(STORED_RUNS),
            "updated_at": rng.choice([None, None, None, *STORED_RUNS]),
            "deleted_at": rng.choice([*[None] * 8, *STORED_RUNS]),
            **columns,
        }

    def sample_ids(max_id: int) -> list[int]:
        return [row_id for row_id in range(1, max_id + 1) if rng.random() < 0.85]

    def make_satellite_rows(
        key_column: str, max_id: int, **choices: list
    ) -> list[dict]:
        return [
            with_audit_columns(
                **{key_column: hub_id},
                **{name: rng.choice(values) for name, values in choices.items()},
            )
            for hub_id in sample_ids(max_id)
        ]

    lookup_keys = {
        "experience": ["e1", "e2", "e2", "e3", "E1"],
        "area": ["1", "2", "2", "3", "01"],
        "salary": [
            "0.00|0.00||f",
            "0.00|0.00|RUB|f",
            "0.00|0.00|RUB|f",
            "100.00|0.00|RUB|f",
        ],
        "other": ["1"],
    }
    links = [
        {
            "link_id": link_id,
            "kind": kind,
            "vacancy_id": rng.choice([3, *[rng.randrange(1, 44)] * 12]),
            "target_id": rng.randrange(1, 10),
            "date_from": rng.choice(STORED_RUNS[:4] * 5 + STORED_RUNS),
            "date_to": rng.choice([None, None, *STORED_RUNS]),
        }
        for kind in ("employer", "experience", "area", "salary", "Area")
        for link_id in sample_ids(90)
    ]
    return {
        "hub_vacancy": [
            with_audit_columns(vacancy_id=n, external_id=str(rng.randrange(1, 40)))
            for n in sample_ids(38)
        ],
        "hub_employer": [
            with_audit_columns(employer_id=n, external_id=str(rng.randrange(1, 6)))
            for n in sample_ids(6)
        ],
        "hub_lookup": [
            with_audit_columns(hub_id=hub_id, kind=kind, external_id=key)
            for kind, keys in lookup_keys.items()
            for hub_id, key in enumerate(keys, start=1)
        ],
        "sat_vacancy": make_satellite_rows(
            "vacancy_id",
            41,
            vacancy_name=TITLES,
            published_at=[
                *ODD_TIMES,
                *(day(-age) for age in (1, 8, 15, 27, 30, 31, 50)),
            ],
            is_archive=FLAGS,
            is_open=FLAGS,
            type=TYPES,
            grade=GRADES,
        ),
        "sat_employer": make_satellite_rows(
            "employer_id", 8, employer_name=NAMES, is_accredited_it_employer=FLAGS
        ),
        "sat_experience": make_satellite_rows(
            "experience_id", 8, experience_name=BANDS
        ),
        "sat_area": make_satellite_rows("area_id", 8, area_name=[None, *NAMES]),
        "sat_salary": make_satellite_rows(
            "salary_id",
            8,
            salary_from=AMOUNTS,
            salary_to=AMOUNTS,
            salary_currency=CURRENCIES,
            is_gross=FLAGS,
        ),
        "link_vacancy": links,
    }
