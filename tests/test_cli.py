"""End-to-end tests that run the CLI commands on raw input files."""

import re

import pytest

from statloom.cli import main
from statloom.plans.trading.database import TABLE_SCHEMAS
from tests.samples import make_timestamp, country, make_extract_run, make_page_html
from tests.support import create_df, rows, write_tables

REGION_CSV = """name,alpha-2,alpha-3,country-code,region
"Aland, North",NA,ALA,004,North
Borvia,BO,BOR,010,""
"Aland, North",AX,ALX,011,West
"""


@pytest.fixture
def run(warehouse, tmp_path):
    """Return a CLI runner for the test warehouse; ``@name`` expands to a path under ``tmp_path``."""
    (tmp_path / "regions.csv").write_text(REGION_CSV)

    def run_command(command: str, *extra_args: str) -> int:
        args = [token.replace("@", f"{tmp_path}/") for token in command.split()]
        return main([*args, *extra_args, "--warehouse", warehouse.root])

    return run_command


def test_web_gdp_sql_and_stage_logs_end_to_end(run, warehouse, tmp_path, capsys):
    html = make_page_html(country("Borvia", "50"), country("Aland, North", "1,234,500"))
    (tmp_path / "gdp.html").write_text(html, encoding="utf-8")
    assert run("web-gdp --pages @gdp.html --regions @regions.csv") == 0
    assert "1234.50" in capsys.readouterr().out

    (tmp_path / "empty.html").write_text("<html></html>")
    assert run("web-gdp --pages @empty.html --regions @regions.csv --strict") == 1
    assert run("sql", "SELECT Country, Region FROM Countries_by_GDP") == 0
    report_df = warehouse.read("sql_report").drop("row_order")
    assert rows(report_df) == [("Aland, North", "North"), ("Borvia", None)]

    assert run("stage-logs --logs @warehouse/logs/web_gdp --by-folder") == 0
    failures_df = warehouse.read("stage_events").filter("status = 'Failed'")
    assert rows(failures_df, "run_no", "stage") == [(2, "TRANSFORM")]


def test_builds_reports_from_saved_api_responses(run, warehouse, tmp_path, capsys):
    (tmp_path / "answers").mkdir()
    for response in make_extract_run(1, {"ALA": 1234.5, "EU": 9999}, groups=["EU"]):
        (tmp_path / "answers" / f"{response['endpoint']}.json").write_text(
            response["payload"]
        )
    assert run("service-gdp --answers @answers --regions @regions.csv") == 0
    assert "1,234.50" in capsys.readouterr().out
    assert rows(warehouse.read("api_countries_by_gdp"), "country", "region") == [
        ("ALA", "North")
    ]
    assert run("indicators --answers @answers") == 0
    assert rows(warehouse.read("indicator_latest"), "code") == [("ALA",), ("EU",)]


def test_profile_csv_file(run, warehouse, tmp_path):
    (tmp_path / "cars.csv").write_text(
        '"","mpg","gear","am"\nb,20,4,1\na,30,3,0\nc,,3,0\n'
    )
    assert (
        run(
            "profile --table @cars.csv --categories gear am --scatter am mpg --single-line"
        )
        == 0
    )
    assert len(warehouse.table_names()) == 9
    assert rows(warehouse.read("profile_scatter"), "x_bin", "y_bin") == [(0, 9), (9, 0)]
    summary_df = warehouse.read("profile_summary")
    assert rows(summary_df, "measure", "n", "q50") == [
        ("am", 3, 0),
        ("gear", 3, 3),
        ("mpg", 2, 25),
    ]
    first_row, *_ = rows(warehouse.read("profile_preview"), "side", "position", "name")
    assert first_row == ("head", 1, "b")
    assert rows(warehouse.read("profile_grid"), "position", "n") == [
        (0, 2),
        (1, 0),
        (2, 0),
        (3, 1),
    ]


def test_insert_update_and_delete(spark, run, warehouse, tmp_path):
    warehouse.replace(
        "firms", create_df(spark, "id BIGINT, name STRING", [(1, "a"), (2, "b")])
    )
    (tmp_path / "new.csv").write_text("line,firm\n2,d\n1,c\n")
    new_firms_sql = "SELECT firm AS name, line FROM new"
    assert run("delete firms --where id=2") == 0
    assert run("insert firms --table new=@new.csv --order line", new_firms_sql) == 0
    assert run("update firms --where id<>3 --set", "name = upper(name)") == 0
    assert run("update firms --where id=1 --set nmae=name") == 1
    assert run("update firms --where id=1 --set ID=5") == 1
    assert rows(warehouse.read("firms")) == [(1, "A"), (3, "c"), (4, "D")]


def test_sql_prints_first_rows_in_query_order(run, capsys):
    assert (
        run("sql --show 2", "SELECT id FROM range(5000) ORDER BY id % 1000 DESC, id")
        == 0
    )
    assert re.findall(r"\|(\d+)", capsys.readouterr().out) == ["999", "1999"]


def test_resuming_completed_load_creates_no_duplicates(run, warehouse, tmp_path):
    (tmp_path / "gdp.html").write_text(
        make_page_html(country("Borvia", "50")), encoding="utf-8"
    )
    assert run("resume-web-gdp --pages @gdp.html --regions @regions.csv") == 0
    assert run("resume-web-gdp --regions @regions.csv") == 0
    assert rows(warehouse.read("countries_by_gdp"), "country", "gdp") == [
        ("Borvia", 50)
    ]


def test_car_models(run, warehouse, tmp_path):
    header = ",mpg,cyl,disp,hp,drat,wt,qsec,vs,am,gear,carb\n"
    csv_lines = (
        f"car,{','.join(str((n + 1) ** k % 41) for k in range(1, 12))}\n"
        for n in range(30)
    )
    (tmp_path / "cars.csv").write_text(header + "".join(csv_lines))
    assert run("car-models --cars @cars.csv --single-line") == 0
    table_names = ("car_predictions", "similar_cars", "car_segments", "segment_centres")
    assert [warehouse.read(name).count() for name in table_names] == [60, 90, 30, 5]


def test_build_database(spark, run, warehouse, tmp_path):
    write_tables(spark, tmp_path, **dict.fromkeys(TABLE_SCHEMAS, [(4,), (9,)]))
    assert run("build-database --data @") == 0
    assert warehouse.table_names() == sorted([*TABLE_SCHEMAS, "categories"])
    assert rows(warehouse.read("shippers")) == [(4, None, None), (9, None, None)]


@pytest.mark.parametrize("option, weather", [("", 5.0), ("--nearest", 7.0)])
def test_trip_weather(spark, run, warehouse, tmp_path, option, weather):
    trips_df = create_df(
        spark,
        "trip_id INT, started_at TIMESTAMP_NTZ, place_id INT",
        [(1, make_timestamp(1), 3)],
    )
    readings = [(1, make_timestamp(1.03), 5.0), (2, make_timestamp(0.99), 7.0)]
    readings_df = create_df(
        spark, "reading_id INT, measured_at TIMESTAMP_NTZ, weather DOUBLE", readings
    )
    trips_df.write.parquet(str(tmp_path / "trips"))
    readings_df.write.parquet(str(tmp_path / "readings"))
    assert run(f"trip-weather --trips @trips --readings @readings {option}") == 0
    assert rows(warehouse.read("trip_weather"), "trip_id", "weather") == [(1, weather)]
    assert rows(warehouse.read("hotspots")) == [(0, 1, 3, 1)]


def test_issue_alerts(spark, run, warehouse, tmp_path, capsys):
    # These posts are synthetic test data.
    posts = [
        (n, "Arvento", make_timestamp(0), "Awful, awful defects") for n in range(3)
    ]
    write_tables(spark, tmp_path, car_posts=posts)
    assert run("issue-alerts --posts @car_posts.parquet") == 0
    assert "Arvento" in capsys.readouterr().out
    assert rows(warehouse.read("word_clouds"), "word", "n") == [
        ("awful", 6),
        ("defects", 3),
    ]


def test_stream(spark, run, warehouse, tmp_path):
    (tmp_path / "inbox").mkdir()
    write_tables(spark, tmp_path / "inbox", car_specs=[(1, "a", 10.0), (2, "b", 20.0)])
    for _ in range(2):
        assert run("stream car_statistics --inbox @inbox") == 0
    assert rows(warehouse.read("car_statistics").filter("n > 0"), "n", "mean") == [
        (2, 15)
    ]
    assert run("stream daily_revenue --inbox @inbox") == 1


def test_query_does_not_overwrite_existing_output(spark, data_root, tmp_path):
    data_dir = str(data_root / "sf0.001")
    output_dir = str(tmp_path / "result")
    args = ["query", "total_revenue", "--data", data_dir, "--output", output_dir]
    assert [main(args), main(args)] == [0, 1]
    assert spark.read.parquet(output_dir).count() == 1


def test_unknown_query_exits_with_usage_error():
    with pytest.raises(SystemExit, match="2"):
        main(["query", "no_such_query", "--data", "tables"])
