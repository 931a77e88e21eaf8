"""Tests for near-duplicate vacancy detection and title family clustering."""

from collections import defaultdict
from itertools import combinations
from random import Random

from hirevault.functions.titles import TYPE_KEYWORDS
from hirevault.functions.wording import TitleTokenizer
from hirevault.matching import queries
from hirevault.matching.titles import find_title_families
from hirevault.matching.vacancies import group_duplicate_vacancies
from hirevault.schema import VACANCY
from tests.support.builders import InMemoryVault, day, read_rows, snapshots
from tests.support.compare import collect_sorted_rows


def test_groups_duplicates_across_title_variants_and_employers(spark):
    def make_vacancy(vacancy_id, title, **overrides):
        defaults = {
            "employer_id": 1,
            "area_id": 1,
            "experience_id": "e",
            "published_at": day(0),
        }
        return {"id": vacancy_id, "vacancy_name": title, **defaults, **overrides}

    vacancies_df = snapshots(
        spark,
        make_vacancy(1, "Senior Data Engineer (DWH)", salary_from=310),
        make_vacancy(2, "Ведущий инженер данных, DWH — срочно", published_at=day(30)),
        # The first "а" is Cyrillic, as in titles typed on two keyboard layouts.
        make_vacancy(
            3, "Sr. DWH Dаta  engineer", employer_id=None, salary_from=310, salary_to=0
        ),
        make_vacancy(4, "Senior Data Engineer (DWH)", employer_id=2, salary_from=999),
        make_vacancy(5, "Junior Data Engineer (DWH)"),
        make_vacancy(6, "Senior Data Engineer (DWH)", area_id=2),
        make_vacancy(7, "Senior Data Engineer (DWH)", published_at=day(61)),
        make_vacancy(8, "Data Analyst", employer_id=3, salary_from=100),
        make_vacancy(9, "Data Analyst", employer_id=4, salary_from=100),
        make_vacancy(10, "Data Analyst (BI)", employer_id=3, salary_from=100),
        make_vacancy(11, "Data Analyst (BI)", employer_id=4, salary_from=100),
        make_vacancy(
            12, "Data Analyst (BI)", employer_id=5, salary_from=100, area_id=2
        ),
        make_vacancy(13, None),
        make_vacancy(14, "", published_at=None),
    )
    groups_df = group_duplicate_vacancies(vacancies_df.union(vacancies_df))
    expected = [(n, 1, 3, n == 1) for n in (1, 2, 3)] + [
        (n, n, 1, True) for n in range(4, 15)
    ]
    assert (
        collect_sorted_rows(groups_df, "id", "group_id", "group_size", "is_first")
        == expected
    )


def test_every_vacancy_is_in_exactly_one_group(spark, hostile_export):
    rows = queries.reworded_vacancy_groups(spark, hostile_export).collect()
    ids = {row["id"] for row in read_rows(hostile_export, "stage_history")}
    assert sorted(row.id for row in rows) == sorted(ids)
    assert sum(row.group_size for row in rows if row.is_first) == len(ids)


def test_title_families_span_languages_and_separate_professions(spark):
    expected = [
        {
            "data engineer (etl)",
            "инженер данных (etl)",
            "sr. дата-инженер",
            "big data engineer (etl)",
        },
        {"data analyst (bi)", "team lead, аналитик данных в отдел рисков"},
        {"system analyst (crm)", "системный аналитик (crm)"},
        {"тестировщик (crm)"},
    ]
    titles = [None, " ", *(title.upper() for family in expected for title in family)]
    vault = InMemoryVault(
        spark, sat_vacancy=[{"vacancy_name": title} for title in titles]
    )
    titles_by_family = defaultdict(set)
    for row in find_title_families(vault.satellite(VACANCY)).collect():
        titles_by_family[row.family_id].add(row.title)
    assert sorted(map(sorted, titles_by_family.values())) == sorted(
        map(sorted, expected)
    )


def test_title_families_recover_known_types_and_discover_new_ones(spark, medium_export):
    families_df = queries.title_families(spark, medium_export)
    distinct_df = families_df.select(
        "family_vacancies", "family", "family_untyped_share"
    ).distinct()
    largest_families = sorted(distinct_df.collect(), reverse=True)[:4]
    assert {row.family for row in largest_families[:3]} == set(
        map(str.lower, TYPE_KEYWORDS)
    )
    assert largest_families[3].family_untyped_share > 0.95


def get_pairs_within_groups(assignments):
    members_by_group = defaultdict(list)
    for member, group in sorted(assignments):
        members_by_group[group].append(member)
    return {
        pair
        for members in members_by_group.values()
        for pair in combinations(members, 2)
    }


def assert_precision_and_recall(actual, expected):
    actual = get_pairs_within_groups(actual)
    expected = get_pairs_within_groups(expected)
    assert len(actual & expected) >= 0.98 * len(actual)
    assert len(actual & expected) >= 0.95 * len(expected)


def random_word(rng, letters="bdfghklmnstuvz"):
    return "".join(rng.choices(letters, k=9))


def test_detects_synthetic_duplicates_without_glossary(spark):
    rng, vacancies, expected = Random(1), [], []
    professions = [
        (random_word(rng), random_word(rng, "бвгджзклмнп")) for _ in range(10)
    ]
    domains, tools = ([random_word(rng) for _ in range(size)] for size in (11, 13))
    for job_id in range(120):
        (profession, profession_ru), detail = (
            professions[job_id % 10],
            f"{domains[job_id % 11]} ({tools[job_id % 13]})",
        )
        defaults = {
            "employer_id": job_id % 5,
            "area_id": 1,
            "experience_id": "e",
            "salary_from": 100,
        }
        typo_index = rng.randrange(len(profession))
        variants = [
            {
                "vacancy_name": f"{profession[:typo_index]}{profession[typo_index + 1 :]} {detail}"
            },
            {"vacancy_name": f"{profession} {detail}, fulltime"},
            {"vacancy_name": f"{detail} {profession}".upper(), "employer_id": 999},
            {"vacancy_name": f"{profession_ru} {detail}"},
        ]
        for variant in [
            {"vacancy_name": f"{profession} {detail}"},
            *rng.sample(variants, 2),
        ]:
            vacancies.append(
                {
                    **defaults,
                    **variant,
                    "id": len(vacancies),
                    "published_at": day(job_id % 9),
                }
            )
            expected.append((vacancies[-1]["id"], job_id))
    for pair in professions:
        vacancies.append(
            {
                "id": len(vacancies),
                "vacancy_name": " / ".join(pair),
                "published_at": day(0),
            }
        )
    groups_df = group_duplicate_vacancies(
        snapshots(spark, *vacancies), wording=TitleTokenizer(glossary={})
    )
    assert_precision_and_recall(
        collect_sorted_rows(groups_df, "id", "group_id"), expected
    )


def test_rare_and_unknown_professions_form_families_among_frequent_titles(spark):
    families = [
        [
            "crane fitter",
            "crane fitter",
            "tower crane fitter",
            "crane fitter in the north depot",
        ],
        ["product manager"],
        ["production manager"],
        ["engineer"] * 2,
        ["engineer, data platform"],
        ["engineer, civil construction"],
        ["c++ developer"],
        ["c# developer"],
        ["accountant"] * 4 + ["бухгалтер", "бухгалтер / accountant", "acountant"],
        ["welder (tig, mig)", "сварщик (tig)", "сварщик (mig)"],
    ]
    rng = Random(2)
    families += [[f"{random_word(rng)} {random_word(rng)}"] * 6 for _ in range(1000)]
    titles = [{"vacancy_name": title} for family in families for title in family]
    vacancies_df = InMemoryVault(spark, sat_vacancy=titles).satellite(VACANCY)
    actual = collect_sorted_rows(
        find_title_families(vacancies_df, TitleTokenizer(glossary={})),
        "title",
        "family_id",
    )
    expected = {(title, n) for n, family in enumerate(families) for title in family}
    assert get_pairs_within_groups(actual) == get_pairs_within_groups(expected)
