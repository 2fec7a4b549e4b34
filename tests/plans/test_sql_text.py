import pytest

from statloom.plans.trading import sql_text
from tests.support import create_df, read_stage_log, reopen_warehouse, rows


def test_sql_query_preserves_existing_temp_views(spark):
    session = spark.newSession()
    session.range(5).createTempView("numbers")
    query = "SELECT ID `An id` /* , nothing */ FROM NUMBERS -- all of them"
    result_df = sql_text.run_sql_query(session, query, {"Numbers": session.range(1)})
    assert (result_df.columns, rows(result_df)) == (["An id"], [(0,)])
    assert session.table("numbers").count() == 5


def test_sql_syntax_error_is_logged_and_raised(warehouse):
    with pytest.raises(Exception, match="PARSE_SYNTAX_ERROR"):
        sql_text.run_sql_report(warehouse, "SELEC 1", {})
    assert read_stage_log(warehouse, sql_text.LOG_NAME)[:2] == [
        "[LOAD] Started",
        "[LOAD] Failed",
    ]


def test_report_preserves_sort_order_across_files(spark, warehouse):
    query = "SELECT id FROM numbers ORDER BY id % 7 DESC, id;"
    expected = sorted(range(5000), key=lambda number: (-(number % 7), number))
    result_df = sql_text.run_sql_report(
        warehouse, query, {"numbers": spark.range(5000)}
    )
    assert [row.id for row in result_df.take(5)] == expected[:5]
    assert [row.id for row in result_df.collect()] == expected

    stored_df = reopen_warehouse(warehouse).read("sql_report")
    assert len(stored_df.inputFiles()) > 1
    assert rows(sql_text.with_positions(stored_df), "position", "id") == list(
        enumerate(expected)
    )


@pytest.mark.parametrize(
    "statement",
    [
        "INSERT INTO {items} VALUES (1, 'again')",
        "WITH new AS (SELECT 1, 'again') INSERT INTO {items} TABLE new",
        "FROM {items} INSERT INTO {items} SELECT *",
        "/* SELECT */ DROP TABLE {items}",
        "SELECT 1; DROP TABLE {items}",
        "EXECUTE IMMEDIATE 'DROP TABLE {items}'",
    ],
)
def test_non_query_statements_are_rejected_before_execution(
    spark, warehouse, statement
):
    warehouse.replace("items", create_df(spark, "id BIGINT, name STRING", [(1, "a")]))
    with pytest.raises(ValueError, match="not a query"):
        sql_text.run_sql_report(
            warehouse, statement.format(items=warehouse.sql_name("items")), {}
        )
    assert read_stage_log(warehouse, sql_text.LOG_NAME)[1] == "[LOAD] Failed"
    assert rows(warehouse.read("items")) == [(1, "a")]


def test_duplicate_column_names_get_numeric_suffixes(spark, warehouse):
    query = "SELECT a.id, b.ID, 5 AS id_2, 6 AS row_order FROM n a JOIN n b ON a.id + 1 = b.id"
    result_df = sql_text.run_sql_report(warehouse, query, {"n": spark.range(2)})
    assert (result_df.columns, rows(result_df)) == (
        ["id", "ID_3", "id_2", "row_order_2"],
        [(0, 1, 5, 6)],
    )
