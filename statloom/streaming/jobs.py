"""Streaming jobs. Each run processes all new files in its inbox, so any schedule can be used."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statloom.operators.joins import semi_join_with_pushdown
from statloom.operators.layout import repartition_small_scan
from statloom.operators.statistics import moments
from statloom.plans.cars.table import MEASURE_COLUMNS
from statloom.plans.gdp_reports import compute_region_top_n_mean
from statloom.plans.service_gdp.decode import ENDPOINTS
from statloom.plans.stage_logs.events import extract_events
from statloom.plans.trading.revenue import aggregate_by_day_and_category
from statloom.plans.web_gdp.jobs import validate_batch
from statloom.plans.web_gdp.transform import PAGE_VERSION_COLUMNS
from statloom.sources.incremental import append_new, merge_batch, overwrite
from statloom.sources.scratch import checkpointed
from statloom.sources.stage_log import STATUSES
from statloom.sources.warehouse import Warehouse
from statloom.streaming.inbox import Inbox, drain
from statloom.streaming.newest_rows import LatestRowsSink

REGION_REPORT = "current_region_report"
RUN_PROGRESS = "run_progress"
READY_RUNS = "runs_ready_to_transform"
STAGE_ALERTS = "daily_stage_alerts"
DAILY_REVENUE = "daily_revenue"
CAR_STATISTICS = "car_statistics"

# Alert when a stage's daily failures reach both the minimum count and a rate of one per N starts.
ALERT_MIN_FAILURES = 3
ALERT_STARTS_PER_FAILURE = 5


def update_region_report(
    warehouse: Warehouse, inbox: Inbox, regions: DataFrame
) -> None:
    """Update the regional top-five report from each URL's latest valid page.

    Invalid pages are quarantined.
    """
    sink = LatestRowsSink(warehouse, REGION_REPORT, ["url"], PAGE_VERSION_COLUMNS)

    def write_batch(pages_df: DataFrame, _: int) -> None:
        valid_df = validate_batch(
            warehouse, repartition_small_scan(pages_df, "page_id"), regions
        )
        report_df = compute_region_top_n_mean(
            valid_df, ["url", "page_id", "fetched_at"], rank_by="gdp"
        ).select(
            "url",
            "region",
            "page_id",
            "fetched_at",
            "n_countries",
            "avg_gdp_usd_billion",
        )
        sink.add(report_df)

    drain(
        warehouse,
        inbox,
        REGION_REPORT,
        inbox.read(warehouse.spark, "gdp_pages"),
        write_batch,
    )
    sink.compact()


def update_run_progress(warehouse: Warehouse, inbox: Inbox) -> None:
    """Track the API responses received per extract run and record completed runs exactly once."""
    responses_df = (
        inbox.read(warehouse.spark, "api_payloads")
        .withColumn(
            "landed_at", F.when(F.col("payload").isNotNull(), F.col("fetched_at"))
        )
        .drop("payload", "url")
        .dropDuplicates(["payload_id"])
    )
    first_arrival_times = F.array(
        *(
            F.min(F.when(F.col("endpoint") == name, F.col("landed_at")))
            for name in ENDPOINTS
        )
    )
    is_complete = F.size(F.array_compact(first_arrival_times)) == len(ENDPOINTS)
    progress_df = responses_df.groupBy("run_id").agg(
        F.count("*").alias("n_payloads"),
        F.min("fetched_at").alias("started_at"),
        is_complete.alias("complete"),
        F.when(is_complete, F.array_max(first_arrival_times)).alias("completed_at"),
    )
    # n_payloads serves as the version because a run's row only changes when a new payload arrives.
    sink = LatestRowsSink(warehouse, RUN_PROGRESS, ["run_id"], version=["n_payloads"])

    def write_batch(updates_df: DataFrame, batch_id: int) -> None:
        updates_df = checkpointed(updates_df)
        sink.add(updates_df)
        ready_df = updates_df.filter("complete").selectExpr(
            "run_id", f"{batch_id}L AS batch_no"
        )
        append_new(warehouse, READY_RUNS, ready_df, ["run_id"])

    drain(
        warehouse,
        inbox,
        RUN_PROGRESS,
        progress_df,
        write_batch,
        "update",
        large_state=True,
    )
    sink.compact()


def update_stage_alerts(warehouse: Warehouse, inbox: Inbox) -> None:
    """Count events per day and stage across all logs, and flag days with high failure rates."""
    events_df = extract_events(inbox.read(warehouse.spark, "etl_log_lines"))
    counts = (
        F.count_if(F.col("status") == name).alias(f"n_{name.lower()}")
        for name in STATUSES
    )
    failure_count = F.col("n_failed")
    has_high_failure_rate = failure_count * ALERT_STARTS_PER_FAILURE >= F.col(
        "n_started"
    )
    alerts_df = (
        events_df.dropDuplicates(["log_name", "line_no"])
        .groupBy(F.col("ts").cast("date").alias("day"), "stage")
        .agg(*counts)
        .withColumn(
            "alert", (failure_count >= ALERT_MIN_FAILURES) & has_high_failure_rate
        )
    )

    def write_batch(snapshot_df: DataFrame, _: int) -> None:
        overwrite(warehouse, STAGE_ALERTS, snapshot_df)

    drain(
        warehouse,
        inbox,
        STAGE_ALERTS,
        alerts_df,
        write_batch,
        "complete",
        large_state=True,
    )


def update_daily_revenue(
    warehouse: Warehouse, inbox: Inbox, products: DataFrame, orders: DataFrame
) -> None:
    """Incrementally aggregate new order lines into revenue per order date and product category.

    The joins run as a batch job per micro-batch because Spark doesn't optimise skewed joins in
    stateful streaming queries. The totals record the last merged batch ID so that a retried
    batch is not double-counted.
    """

    def merge_totals(totals_df: DataFrame, batch_df: DataFrame) -> DataFrame:
        last_batch_id = totals_df.selectExpr("coalesce(max(batch_no), -1)").scalar()
        return (
            totals_df.unionByName(batch_df.filter(F.col("batch_no") > last_batch_id))
            .groupBy("day", "category_id")
            .agg(
                F.sum("n_lines").alias("n_lines"),
                F.sum("revenue").alias("revenue"),
                F.max("batch_no").alias("batch_no"),
            )
        )

    def write_batch(lines: DataFrame, batch_id: int) -> None:
        revenue_df = compute_batch_revenue(lines, products, orders)
        batch_df = revenue_df.selectExpr("*", f"{batch_id}L AS batch_no")
        merge_batch(warehouse, DAILY_REVENUE, batch_df, merge_totals)

    drain(
        warehouse,
        inbox,
        DAILY_REVENUE,
        inbox.read(warehouse.spark, "order_details"),
        write_batch,
    )


def compute_batch_revenue(
    lines: DataFrame, products: DataFrame, orders: DataFrame
) -> DataFrame:
    """Compute batch revenue per day and category, joining only referenced products and orders."""
    products = semi_join_with_pushdown(products, lines, "product_id")
    return aggregate_by_day_and_category(
        lines, products, semi_join_with_pushdown(orders, lines, "order_id")
    )


def update_car_statistics(warehouse: Warehouse, inbox: Inbox) -> None:
    """Update summary statistics for each measure, using a small, fixed amount of state."""
    stats_df = moments(inbox.read(warehouse.spark, "car_specs"), MEASURE_COLUMNS)

    def write_batch(snapshot_df: DataFrame, _: int) -> None:
        overwrite(warehouse, CAR_STATISTICS, snapshot_df)

    drain(warehouse, inbox, CAR_STATISTICS, stats_df, write_batch, "complete")
