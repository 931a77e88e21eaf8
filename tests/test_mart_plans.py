"""The SQL marts evaluate name-level expressions per name rather than per source row."""

from hirevault.marts.sql_functions import register_mart_functions
from hirevault.sources.export import Export


def test_employer_name_range_lookup_is_not_evaluated_in_filters(
    spark, hostile_export, capsys
):
    register_mart_functions(Export(spark, hostile_export))
    spark.sql(
        "SELECT * FROM get_vacancies_by_employer(array('Data Analyst'))"
    ).explain()
    filters = [
        line for line in capsys.readouterr().out.splitlines() if "Filter " in line
    ]
    assert filters and not any("lambdafunction" in line for line in filters)
