"""Run statloom's jobs. The exit status is 0 on success, 1 on a failure and 2 on wrong usage.

An input whose path ends in .parquet is read as a table. Any other path names raw files: HTML
pages, saved answers, CSV or text logs.
"""

import argparse
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statloom.plans.cars import models
from statloom.plans.cars.table import read_car_csv
from statloom.plans.community.opinion import run_issue_alerts
from statloom.plans.community.scores import SCORE_TABLE, word_clouds
from statloom.plans.community.terms import build_english_lexicon
from statloom.plans.mobility import trips
from statloom.plans.regions import read_region_csv
from statloom.plans.service_gdp import jobs as service_jobs
from statloom.plans.stage_logs import events
from statloom.plans.table_profiles.report import run_profile
from statloom.plans.trading import database, sql_text
from statloom.plans.web_gdp import jobs as web_jobs
from statloom.plans.web_gdp import resume
from statloom.ready_made import discover_queries
from statloom.session import build_session
from statloom.sources.csv_files import read_csv
from statloom.sources.keyed_table import KeyedTable
from statloom.sources.landed_files import read_answer_files, read_page_files
from statloom.sources.stage_log import EXTRACT, StageLog, read_log_lines
from statloom.sources.tables import read_named_tables, read_tables
from statloom.sources.warehouse import Warehouse
from statloom.streaming import jobs as streams
from statloom.streaming.inbox import Inbox

Options = argparse.Namespace

# What a command has to show, by title.
Results = dict[str, DataFrame]

# Each streaming job, under the name of the table that it keeps, with its static input tables.
STREAMING_JOBS = {
    streams.REGION_REPORT: (streams.update_region_report, ["country_regions"]),
    streams.RUN_PROGRESS: (streams.update_run_progress, []),
    streams.STAGE_ALERTS: (streams.update_stage_alerts, []),
    streams.DAILY_REVENUE: (
        streams.update_daily_revenue,
        ["products", "customer_orders"],
    ),
    streams.CAR_STATISTICS: (streams.update_car_statistics, []),
}


def web_gdp(spark: SparkSession, options: Options) -> Results:
    """Load GDP tables from fetched web pages and report on them."""
    warehouse = Warehouse(spark, options.warehouse)
    with StageLog(warehouse, web_jobs.LOG).failures(EXTRACT):
        pages = _read_input(spark, options.pages, read_page_files)
        regions = _read_input(spark, options.regions, read_region_csv)
    if options.mode == "direct":
        return {"Reports": web_jobs.run_direct_reports(warehouse, pages, regions)}
    if options.mode == "current":
        return {
            "Current tables": web_jobs.update_current_table(warehouse, pages, regions)
        }
    web_jobs.run_etl(warehouse, pages, regions, strict=options.strict)
    return {
        "Above 100 billion": web_jobs.report_large_economies(warehouse).sort(
            "page_id", "index"
        ),
        "Top five per region": web_jobs.report_region_means(warehouse).sort(
            "page_id", "region"
        ),
    }


def resume_web_gdp(spark: SparkSession, options: Options) -> Results:
    """Add new pages to the GDP table, and finish what an earlier attempt left open."""
    warehouse = Warehouse(spark, options.warehouse)
    with StageLog(warehouse, web_jobs.LOG).failures(EXTRACT):
        pages = (
            _read_input(spark, options.pages, read_page_files)
            if options.pages
            else None
        )
        regions = _read_input(spark, options.regions, read_region_csv)
    resume.run_attempt(warehouse, regions, pages)
    return {
        "Pages": warehouse.read(resume.FINISHED_PAGES_TABLE)
        .groupBy("attempt", "status")
        .count()
    }


def service_gdp(spark: SparkSession, options: Options) -> Results:
    """Load indicators from saved service answers and report on them."""
    warehouse = Warehouse(spark, options.warehouse)
    with StageLog(warehouse, service_jobs.LOG_NAME).failures(EXTRACT):
        answers = _read_input(spark, options.answers, read_answer_files)
        regions = _read_input(spark, options.regions, read_region_csv)
    service_jobs.run_etl(warehouse, answers, regions, strict=options.strict)
    edition = service_jobs.EDITION_KEY
    return {
        "Above 100 billion": service_jobs.report_large_economies(warehouse).sort(
            *edition, "index"
        ),
        "Top five per region": service_jobs.report_region_means(warehouse).sort(
            *edition, "region"
        ),
    }


def indicators(spark: SparkSession, options: Options) -> Results:
    """Merge service answers into the latest values, or rebuild the history of revisions."""
    job = (
        service_jobs.rebuild_history
        if options.history
        else service_jobs.update_latest_values
    )
    answers = _read_input(spark, options.answers, read_answer_files)
    return {"Indicators": job(Warehouse(spark, options.warehouse), answers)}


def profile(spark: SparkSession, options: Options) -> Results:
    """Save the profile of a table or of CSV files with a header."""
    csv_options = {"row_number": options.order, "multi_line": options.multi_line}
    table = _read_input(spark, options.table, read_csv, **csv_options)
    order = options.order if options.order in table.columns else None
    warehouse = Warehouse(spark, options.warehouse)
    return run_profile(warehouse, table, order, options.categories, options.scatter)


def car_models(spark: SparkSession, options: Options) -> Results:
    """Store the cars' predicted performance, market segments and look-alikes."""
    warehouse = Warehouse(spark, options.warehouse)
    cars = _read_input(spark, options.cars, read_car_csv, multi_line=options.multi_line)
    warehouse.replace("car_predictions", models.run_performance_models(warehouse, cars))
    warehouse.replace("similar_cars", models.find_similar_cars(cars))
    models.run_market_segments(warehouse, cars)
    return {name: warehouse.read(name) for name in ("model_errors", "segment_centres")}


def build_database(spark: SparkSession, options: Options) -> Results:
    """Build the trading database afresh from its input tables."""
    inputs = read_named_tables(spark, options.data, *database.TABLE_SCHEMAS)
    warehouse = Warehouse(spark, options.warehouse)
    database.create_categories(warehouse)
    return {"Tables": database.build_database(warehouse, inputs)}


def sql(spark: SparkSession, options: Options) -> Results:
    """Run a SQL query over the warehouse's tables and any others, and store its result."""
    warehouse = Warehouse(spark, options.warehouse)
    tables = _load_tables(warehouse, options)
    return {
        options.into: sql_text.run_sql_report(
            warehouse, options.text, tables, options.into
        )
    }


def insert(spark: SparkSession, options: Options) -> Results:
    """Append the rows of a SQL query to a stored table, under new ids."""
    warehouse = Warehouse(spark, options.warehouse)
    rows = sql_text.run_sql_query(spark, options.text, _load_tables(warehouse, options))
    KeyedTable(warehouse, options.name).insert(rows, options.order)
    return {}


def update(spark: SparkSession, options: Options) -> Results:
    """Set columns of a stored table where a condition is true."""
    table = KeyedTable(Warehouse(spark, options.warehouse), options.name)
    table.update(
        F.expr(options.where), {name: F.expr(value) for name, value in options.set}
    )
    return {}


def delete(spark: SparkSession, options: Options) -> Results:
    """Delete the rows of a stored table where a condition is true."""
    KeyedTable(Warehouse(spark, options.warehouse), options.name).delete(
        F.expr(options.where)
    )
    return {}


def stage_logs(spark: SparkSession, options: Options) -> Results:
    """Store the events of stage logs, and report on runs and durations."""
    lines = _read_input(
        spark, options.logs, read_log_lines, by_folder=options.by_folder
    )
    stored = events.load_events(Warehouse(spark, options.warehouse), lines)
    return {
        "Runs": events.compute_run_outcomes(stored),
        "Durations": events.compute_stage_durations(stored),
    }


def trip_weather(spark: SparkSession, options: Options) -> Results:
    """Store trips with the weather at their start, and the busiest pickup places by hour."""
    warehouse = Warehouse(spark, options.warehouse)
    starts, readings = map(spark.read.parquet, (options.trips, options.readings))
    match = trips.with_nearest_weather if options.nearest else trips.with_hourly_weather
    tables = {
        "trip_weather": match(starts, readings),
        "hotspots": trips.find_pickup_hotspots(starts),
    }
    return {name: warehouse.replace(name, rows) for name, rows in tables.items()}


def issue_alerts(spark: SparkSession, options: Options) -> Results:
    """Score posts about car models, store their word clouds and list when opinion turned."""
    warehouse = Warehouse(spark, options.warehouse)
    posts = spark.read.parquet(options.posts)
    terms = (
        _read_input(spark, options.terms, read_csv)
        if options.terms
        else build_english_lexicon(spark)
    )
    days = run_issue_alerts(warehouse, posts, terms)
    warehouse.replace(
        "word_clouds", word_clouds(posts, warehouse.read(SCORE_TABLE), terms)
    )
    return {"Alerts": days.filter("alert").sort("day", ascending=False)}


def stream(spark: SparkSession, options: Options) -> Results:
    """Bring a table up to date with the files that have arrived in an inbox."""
    warehouse = Warehouse(spark, options.warehouse)
    job, static_inputs = STREAMING_JOBS[options.table]
    if static_inputs and not options.data:
        raise ValueError(
            f"--data must name the folder with {' and '.join(static_inputs)}"
        )
    job(
        warehouse,
        Inbox(options.inbox),
        *read_tables(spark, options.data, *static_inputs),
    )
    return (
        {options.table: warehouse.read(options.table)}
        if warehouse.exists(options.table)
        else {}
    )


def query(spark: SparkSession, options: Options) -> Results:
    """Run a ready-made query on a folder of input tables."""
    result = discover_queries()[options.name](spark, options.data)
    if options.output:
        result.write.parquet(options.output)
        return {}
    return {options.name: result}


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="statloom", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")
    pairs = {"action": "append", "default": [], "type": _name_and_value}

    def command(run: Callable, *paths: str) -> argparse.ArgumentParser:
        name = run.__name__.replace("_", "-")
        added = commands.add_parser(name, help=run.__doc__, description=run.__doc__)
        added.set_defaults(run=run)
        for path in paths:
            added.add_argument(f"--{path}", required=True, metavar="PATH")
        added.add_argument(
            "--conf", metavar="KEY=VALUE", help="a Spark setting", **pairs
        )
        added.add_argument(
            "--show", type=int, default=20, help="rows to print of each result"
        )
        return added

    def change_command(run: Callable) -> argparse.ArgumentParser:
        added = command(run, "warehouse")
        added.add_argument("name", help="a stored table whose first column is its id")
        return added

    def reading_csv(added: argparse.ArgumentParser) -> argparse.ArgumentParser:
        promise = (
            "no CSV value holds a line break, so large files can be split among tasks"
        )
        added.add_argument(
            "--single-line", dest="multi_line", action="store_false", help=promise
        )
        return added

    strict = {
        "action": "store_true",
        "help": "fail, and keep the earlier table, on any reject",
    }

    added = command(web_gdp, "warehouse", "pages", "regions")
    added.add_argument("--strict", **strict)
    added.add_argument(
        "--mode",
        choices=["load", "direct", "current"],
        default="load",
        help="replace the table and report; only report; or keep each address's newest page",
    )
    added = command(resume_web_gdp, "warehouse", "regions")
    added.add_argument(
        "--pages", metavar="PATH", help="without it, only saved snapshots are read"
    )
    added = command(service_gdp, "warehouse", "answers", "regions")
    added.add_argument("--strict", **strict)
    added = command(indicators, "warehouse", "answers")
    added.add_argument(
        "--history", action="store_true", help="rebuild the table of revisions"
    )
    added = reading_csv(command(profile, "warehouse", "table"))
    added.add_argument(
        "--order", default="row_no", help="a unique column; added to CSV if absent"
    )
    added.add_argument(
        "--categories", nargs=2, default=(), help="two columns to cross-tabulate"
    )
    added.add_argument(
        "--scatter", nargs=2, action="append", default=[], help="a chart's columns"
    )
    reading_csv(command(car_models, "warehouse", "cars"))
    command(build_database, "warehouse", "data")
    added = reading_csv(command(sql, "warehouse"))
    added.add_argument("text", help="a query in Spark SQL")
    added.add_argument("--table", metavar="NAME=PATH", help="one more table", **pairs)
    added.add_argument("--into", default="sql_report", help="the table for the result")
    added = reading_csv(change_command(insert))
    added.add_argument("text", help="a query whose columns are named like the table's")
    added.add_argument(
        "--order", required=True, help="its extra column that orders the new ids"
    )
    added.add_argument("--table", metavar="NAME=PATH", help="one more table", **pairs)
    added = change_command(update)
    added.add_argument("--set", metavar="COLUMN=EXPRESSION", required=True, **pairs)
    added.add_argument("--where", required=True, metavar="CONDITION")
    change_command(delete).add_argument("--where", required=True, metavar="CONDITION")
    added = command(stage_logs, "warehouse", "logs")
    added.add_argument(
        "--by-folder", action="store_true", help="a folder's files form one log"
    )
    added = command(trip_weather, "warehouse", "trips", "readings")
    added.add_argument(
        "--nearest", action="store_true", help="the nearest reading, not the hour's"
    )
    added = command(issue_alerts, "warehouse", "posts")
    added.add_argument(
        "--terms", metavar="PATH", help="word lists with the columns term and kind"
    )
    added = command(stream, "warehouse", "inbox")
    added.add_argument("table", choices=STREAMING_JOBS)
    added.add_argument(
        "--data", metavar="PATH", help="the folder with the job's static tables"
    )
    added = command(query, "data")
    added.add_argument(
        "name", choices=sorted(discover_queries()), metavar="NAME", help="%(choices)s"
    )
    added.add_argument(
        "--output", metavar="PATH", help="a new folder for the result as Parquet"
    )
    return parser


def main(arguments: Sequence[str] | None = None) -> int:
    options = build_parser().parse_args(arguments)
    spark = build_session(settings=dict(options.conf))
    try:
        for title, result in options.run(spark, options).items():
            print(title)
            result.show(options.show, truncate=False)
    except Exception:
        logging.getLogger("statloom").exception("The job failed")
        return 1
    return 0


def _read_input(
    spark: SparkSession, path: str, read_raw: Callable, **raw_options
) -> DataFrame:
    if path.rstrip("/").endswith(".parquet"):
        return spark.read.parquet(path)
    return read_raw(spark, path, **raw_options)


def _load_tables(warehouse: Warehouse, options: Options) -> dict[str, DataFrame]:
    stored = {name: warehouse.read(name) for name in warehouse.table_names()}
    return stored | {
        name: _read_input(
            warehouse.spark, path, read_csv, multi_line=options.multi_line
        )
        for name, path in options.table
    }


def _name_and_value(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"{text!r} has no '='")
    return name.strip(), value
