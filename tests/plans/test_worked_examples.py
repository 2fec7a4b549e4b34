"""End-to-end query and load tests on small synthetic inputs with hand-computed expected results."""

from datetime import datetime
from decimal import Decimal

import pytest

from statloom.plans.cars.table import load_car_csv, read_car_csv
from statloom.plans.regions import load_region_csv
from statloom.plans.table_profiles.report import run_profile
from statloom.ready_made import discover_queries
from statloom.session import session_settings
from tests.samples import REGIONS
from tests.support import assert_same_rows, create_df, rows, write_tables


@pytest.fixture
def run(spark, tmp_path):
    def run_query(name: str, **tables: list):
        return discover_queries()[name](spark, write_tables(spark, tmp_path, **tables))

    return run_query


def test_customer_change_script(run):
    customers = [(3, "First", "Ann", "1 Elm"), (5, "Middle", "Bo"), (8, "Last", "Cy")]
    suppliers = [
        (2, "B", "Ed", "2 Oak", None, None, "Belmarun"),
        (1, "A", "Di", "1 Oak"),
    ]
    updated_df = run("customer_change_script", customers=customers, suppliers=suppliers)
    assert rows(
        updated_df, "customer_id", "customer_name", "contact_name", "address"
    ) == [
        (3, "Renamed Trading", "New Contact", "1 Elm"),
        (5, "Middle", "Bo", None),
        (9, "A", None, None),
        (10, "B", None, None),
        (11, "A", "Di", "1 Oak"),
        (12, "B", "Ed", "2 Oak"),
        (13, "B", None, None),
    ]


def test_order_lines_bulk_change(run):
    orders = [
        (1, 1, 1, datetime(1996, 6, 30, 23)),
        (2, 1, 1, datetime(1996, 7, 1)),
        (3,),
    ]
    order_lines = [
        (1, 1, 1, 5),
        (2, 2, 1, 101),
        (3, 2, 1, 0),
        (4, 3, 1, None),
        (5, None, 1, 100),
    ]
    updated_df = run(
        "order_lines_bulk_change", customer_orders=orders, order_details=order_lines
    )
    assert rows(updated_df, "order_detail_id", "quantity") == [
        (2, 100),
        (4, None),
        (5, 100),
    ]


def test_product_quantity_tests(run):
    order_lines = [(1, 1, 1, 10), (2, 1, 1, 10), (3, 1, 2, 1000)]
    result_df = run(
        "product_quantity_tests",
        products=[(1, "a"), (2, "b")],
        order_details=order_lines,
    )
    expected = [
        ("global_any_10", 1),
        ("global_any_10", 2),
        ("own_all_10", 1),
        ("own_any_10", 1),
    ]
    assert rows(result_df, "test", "product_id") == expected


def test_same_city_customers(run):
    cities = ["Oster", "oster", None, "Oster", None, "", "", "Oster"]
    customers = [{"customer_id": n, "city": city} for n, city in enumerate(cities)]
    result_df = run("same_city_customers", customers=customers)
    expected = [(0, 1, 2), (3, 2, 2), (5, 1, 1), (6, 2, 1), (7, 3, 2)]
    assert rows(result_df, "customer_id", "place_in_city", "n_partners") == expected


def test_customer_region_ranks(run):
    countries = ["Aland", "Borvia", "Borvia", "Nowhere", "Aland"]
    result_df = run(
        "customer_region_ranks",
        customers=[
            {"customer_id": n, "country": name} for n, name in enumerate(countries)
        ],
        customer_orders=[(n, n) for n in range(5)],
        order_details=[
            (n, n, 1, quantity) for n, quantity in enumerate([2, 3, 2, 1, None])
        ],
        products=[{"product_id": 1, "price": Decimal("1.50")}],
        country_regions=REGIONS,
    )
    assert rows(result_df, "region", "rank", "customer_id", "revenue") == [
        (None, 1, 3, 1.5),
        ("North", 1, 1, 4.5),
        ("North", 2, 0, 3),
        ("North", 3, 2, 3),
    ]


def test_gear_transmission_bars(run):
    cars = [
        {"row_no": n, "gear": gear, "am": gear - 3} for n, gear in enumerate([3, 3, 4])
    ]
    actual = rows(run("gear_transmission_bars", car_specs=cars), "label", "n_cars")
    assert actual == [("(3, 0)", 2), ("(3, 1)", 0), ("(4, 0)", 0), ("(4, 1)", 1)]


def test_car_strongest_correlations(run):
    measurements = [(1, 3, 1), (2, 2, 3), (3, 1, 2)]
    cars = [
        dict(zip(("mpg", "hp", "wt"), car), row_no=n)
        for n, car in enumerate(measurements)
    ]
    result_df = run("car_strongest_correlations", car_specs=cars).filter(
        "measure = 'mpg'"
    )
    assert_same_rows(
        rows(result_df, "rank", "partner", "r"), [(1, "hp", -1.0), (2, "wt", 0.5)]
    )


def test_profile_scatter_charts(spark, warehouse):
    points = [(0.0, 10.0, 7, "a"), (10.0, 0.0, 7, "b"), (5.0, float("inf"), 7, "c")]
    df = create_df(spark, "x DOUBLE, y DOUBLE, same INT, label STRING", points)
    default_scatter_df = run_profile(warehouse, df)["scatter"]
    assert rows(default_scatter_df) == [
        ("x", "y", -1, 0, 9, 0, 9, 1),
        ("x", "y", -1, 9, 0, 9, 0, 1),
    ]
    custom_scatter_df = run_profile(warehouse, df, pairs=[("same", "y")])["scatter"]
    assert rows(custom_scatter_df, "r", "x_low", "y_bin", "n") == [
        (None, 7, 0, 1),
        (None, 7, 9, 1),
    ]
    assert rows(run_profile(warehouse, df.select("x"))["scatter"]) == []
    with pytest.raises(ValueError, match="label"):
        run_profile(warehouse, df, pairs=[("x", "label")])


def test_car_csv_load_preserves_multiline_names(warehouse, tmp_path):
    (tmp_path / "cars.csv").write_text(
        ',mpg,hp\n"A ""b"",\nc",21,110\nNA,,90\n007,1.5,\n'
    )
    loaded_df = load_car_csv(warehouse, str(tmp_path / "cars.csv"))
    assert [dtype for _, dtype in loaded_df.dtypes] == [
        "bigint",
        "string",
        "double",
        "bigint",
    ]
    assert rows(loaded_df) == [
        (1, 'A "b",\nc', 21, 110),
        (2, "NA", None, 90),
        (3, "007", 1.5, None),
    ]


def test_large_csv_is_split_into_partitions_when_multiline_is_disabled(spark, tmp_path):
    path = tmp_path / "cars.csv"
    path.write_text(
        ",hp,row_no\n" + "".join(f'"car, {n}",{n},{n}\n' for n in range(5000))
    )
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "20kb"}):
        multi_line_df, single_line_df = (
            read_car_csv(spark, str(path), multi_line) for multi_line in (True, False)
        )
        assert (
            multi_line_df.rdd.getNumPartitions()
            == 1
            < single_line_df.rdd.getNumPartitions()
        )
        assert (
            rows(single_line_df)
            == rows(multi_line_df)
            == [(n, f"car, {n}", n) for n in range(5000)]
        )


def test_region_csv_load(warehouse, tmp_path):
    (tmp_path / "regions.csv").write_text(
        'name,alpha-2,country-code\n" A, b",NA,004\nC,"",\n'
    )
    loaded_df = load_region_csv(warehouse, str(tmp_path / "regions.csv"))
    expected = [(1, " A, b", "NA", "004"), (2, "C", None, None)]
    assert rows(loaded_df, "line_no", "name", "alpha_2", "country_code") == expected
