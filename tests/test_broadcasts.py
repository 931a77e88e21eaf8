"""Test that joins between vacancy-grain tables do not broadcast through the driver."""

from hirevault.operators.batches import Batches
from hirevault.operators.satellites import new_satellite_rows, get_staged_versions
from hirevault.schema import AREA, VACANCY
from hirevault.session import checkpoint
from hirevault.sources.export import STAGED_AT, Export


def find_vacancy_broadcast_joins(df, capsys):
    df.explain()
    plan_lines = capsys.readouterr().out.splitlines()
    return [line for line in plan_lines if "BroadcastHashJoin [vacancy_id" in line]


def test_satellite_joins_do_not_broadcast_existing_vacancies(
    spark, hostile_export, capsys
):
    export = Export(spark, hostile_export)
    batches = Batches.single(export.stage(), STAGED_AT)
    staged_df = checkpoint(get_staged_versions(batches, VACANCY, export.hub(VACANCY)))
    new_rows_df = new_satellite_rows(
        batches, VACANCY, staged_df, export.satellite(VACANCY)
    )
    assert not find_vacancy_broadcast_joins(new_rows_df, capsys)
    assert not find_vacancy_broadcast_joins(export.keyed_satellite(VACANCY), capsys)


def test_link_key_lookup_does_not_broadcast_vacancy_hub(spark, hostile_export, capsys):
    assert not find_vacancy_broadcast_joins(
        Export(spark, hostile_export).keyed_link(AREA), capsys
    )
