from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from statloom.operators.keys import KeyViolation
from statloom.sources.incremental import append_new
from statloom.sources.keyed_table import KeyedTable
from statloom.sources.snapshots import save_snapshot
from statloom.sources.warehouse import Warehouse
from tests.samples import make_timestamp
from tests.support import (
    INJECTED_FAILURE_MESSAGE,
    inject_read_failure,
    create_df,
    reopen_warehouse,
    rows,
)

ITEMS_SCHEMA = "id BIGINT, name STRING"


def test_tables_defaults_and_drops_persist_after_catalog_reset(spark, warehouse):
    warehouse.create("prices", "id BIGINT, price DECIMAL(18,2) DEFAULT 0, note STRING")
    warehouse.insert_values(
        "prices", ["id", "price"], [(1, None), (2, Decimal("21.35"))]
    )
    warehouse.rewrite(
        "prices", warehouse.read("prices").withColumn("note", F.lit("it's"))
    )
    warehouse.set_property("prices", "checked", "yes")
    warehouse.create_like("dropped", warehouse.read("prices"))
    warehouse.drop("dropped")

    warehouse = reopen_warehouse(warehouse)
    warehouse.insert_values("prices", ["id"], [(3,)])
    assert warehouse.table_names() == ["prices"]
    assert warehouse.get_property("prices", "checked") == "yes"
    expected = [(1, None, "it's"), (2, Decimal("21.35"), "it's"), (3, Decimal(0), None)]
    assert rows(warehouse.read("prices")) == expected


@pytest.mark.parametrize(
    "write", [Warehouse.replace, Warehouse.rewrite, Warehouse.insert]
)
def test_failed_write_preserves_existing_rows(spark, warehouse, write):
    items_df = warehouse.replace("items", create_df(spark, ITEMS_SCHEMA, [(1, "a")]))
    with pytest.raises(Exception, match=INJECTED_FAILURE_MESSAGE):
        write(warehouse, "items", inject_read_failure(items_df, "name"))
    assert (
        rows(warehouse.read("items"))
        == rows(reopen_warehouse(warehouse).read("items"))
        == [(1, "a")]
    )


@pytest.mark.parametrize(
    "statement, column",
    [("CREATE TABLE", "other"), ("RENAME", "other"), ("SET LOCATION", "name")],
)
def test_catalog_error_preserves_existing_rows(
    spark, warehouse, monkeypatch, statement, column
):
    items_df = warehouse.replace("items", create_df(spark, ITEMS_SCHEMA, [(1, "a")]))
    original_sql = spark.sql

    def fail_on_statement(query: str, *args):
        if statement in query and not query.startswith("SHOW"):
            raise OSError(INJECTED_FAILURE_MESSAGE)
        return original_sql(query, *args)

    with monkeypatch.context() as patched, pytest.raises(
        OSError, match=INJECTED_FAILURE_MESSAGE
    ):
        patched.setattr(spark, "sql", fail_on_statement)
        warehouse.replace("items", items_df.selectExpr("id", f"'new' AS {column}"))
    assert (
        rows(warehouse.read("items"))
        == rows(reopen_warehouse(warehouse).read("items"))
        == [(1, "a")]
    )


def test_nested_field_names_allow_special_characters(spark, warehouse):
    nested_df = spark.sql(
        "SELECT named_struct('a b', 1, 'c`d', array(named_struct('e:f', 2))) AS s"
    )
    for write in (warehouse.replace, warehouse.replace, warehouse.rewrite):
        write("nested", nested_df)
    assert (
        reopen_warehouse(warehouse).read("nested").toJSON().collect()
        == nested_df.toJSON().collect()
    )


def test_replace_can_read_target_table_and_change_schema(spark, warehouse):
    original_df = warehouse.replace("items", create_df(spark, ITEMS_SCHEMA, [(1, "a")]))
    assert rows(
        warehouse.replace("items", original_df.selectExpr("name AS `a name`"))
    ) == [("a",)]
    (old_location,) = warehouse.unused_folders("items")
    assert rows(spark.read.parquet(old_location)) == [(1, "a")]


def test_table_missing_only_from_catalog_is_restored(spark, warehouse):
    warehouse.replace("items", create_df(spark, ITEMS_SCHEMA, [(1, "a")]))
    spark.sql(f"DROP TABLE {warehouse.sql_name('items')}")
    assert rows(Warehouse(spark, warehouse.root).read("items")) == [(1, "a")]


def test_opening_warehouse_repairs_stale_catalog(spark, warehouse):
    for name in ("old", "new"):
        warehouse.replace("items", create_df(spark, ITEMS_SCHEMA, [(1, name)]))
    (old_location,) = warehouse.unused_folders("items")
    spark.sql(
        f"ALTER TABLE {warehouse.sql_name('items')} SET LOCATION '{old_location}'"
    )
    assert rows(Warehouse(spark, warehouse.root).read("items")) == [(1, "new")]


def test_root_path_allows_spaces_and_quotes(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path / "Jo's tables"))
    warehouse.replace("items", create_df(spark, ITEMS_SCHEMA, [(1, "a")]))
    assert rows(reopen_warehouse(warehouse).read("items")) == [(1, "a")]


@pytest.mark.parametrize("name", ["../up", "a b", "a;b", ""])
def test_invalid_table_names_are_rejected(warehouse, name):
    with pytest.raises(ValueError, match="table name"):
        warehouse.create(name, ITEMS_SCHEMA)


def test_append_new_is_idempotent(spark, warehouse):
    for batch in ([(1, "a")], [(1, "again"), (2, "b"), (2, "c")], [(2, "b")]):
        append_new(warehouse, "items", create_df(spark, ITEMS_SCHEMA, batch), ["id"])
    assert rows(warehouse.read("items")) == [(1, "a"), (2, "b"), (2, "c")]


def test_snapshot_preserves_strings_and_timestamps(spark, warehouse):
    dst_gap_timestamp = make_timestamp(67).replace(
        hour=2, minute=30, microsecond=123456
    )
    texts = [None, "", ' "quoted" \\ \r\n\u2028\x00😀 ', "null"]
    raw_df = create_df(
        spark, "text STRING, at TIMESTAMP_NTZ", [(t, dst_gap_timestamp) for t in texts]
    )
    save_snapshot(warehouse, "raw", raw_df)
    assert rows(reopen_warehouse(warehouse).read("raw")) == rows(raw_df)


def test_snapshot_preserves_very_long_string(spark, warehouse):
    raw_df = spark.range(1).selectExpr("repeat('x', 21000000 + int(id)) AS text")
    snapshot_df = save_snapshot(warehouse, "raw", raw_df)
    assert rows(snapshot_df.select(F.length("text"))) == [(21_000_000,)]


class TestKeyedTable:
    @pytest.fixture
    def items(self, spark, warehouse):
        return KeyedTable.load(
            warehouse,
            "items",
            ITEMS_SCHEMA,
            create_df(spark, ITEMS_SCHEMA, [(1, "a"), (7, "b")]),
        )

    def test_deleted_id_is_not_reused(self, spark, items):
        items.delete(F.col("id") == 7)
        items = KeyedTable(reopen_warehouse(items.warehouse), "items")
        items.insert(
            create_df(spark, "name STRING, line INT", [("d", 2), ("c", 1)]),
            order="line",
        )
        items.update(F.col("id") == 8, {"name": F.upper("name")})
        assert rows(items.read()) == [(1, "a"), (8, "C"), (9, "d")]
        assert items.highest_id() == 9

    @pytest.mark.parametrize("ids", [(2, 2), (2, None)])
    def test_duplicate_or_null_ids_leave_table_unchanged(self, spark, items, ids):
        invalid_df = create_df(spark, ITEMS_SCHEMA, [(item_id, "x") for item_id in ids])
        with pytest.raises(KeyViolation, match="items.id"):
            KeyedTable.load(items.warehouse, "items", ITEMS_SCHEMA, invalid_df)
        assert rows(items.read()) == [(1, "a"), (7, "b")]

    def test_failed_reload_preserves_rows_and_highest_id(self, spark, items):
        failing_df = inject_read_failure(
            create_df(spark, ITEMS_SCHEMA, [(20, "x")]), "name"
        )
        with pytest.raises(Exception, match=INJECTED_FAILURE_MESSAGE):
            KeyedTable.load(items.warehouse, "items", ITEMS_SCHEMA, failing_df)
        assert rows(items.read()) == [(1, "a"), (7, "b")]
        items = KeyedTable(reopen_warehouse(items.warehouse), "items")
        assert (rows(items.read()), items.highest_id()) == ([(1, "a"), (7, "b")], 7)
