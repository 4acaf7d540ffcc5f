"""Queries on stored operations for the dashboard and edit forms."""

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seamark.domain.columns import ALERT_TIME, OPERATION_KEY, OPERATION_FIELDS
from seamark.domain.store import read_stored
from seamark.functions import utc
from seamark.functions.text import clean_text, normalize_text, fold_constant
from seamark.operators.joins import build_key_predicate, lookup
from seamark.operators.ordering import top_rows
from seamark.operators.shape import union_all
from seamark.sources.folders import new_run_folder
from seamark.sources.tables import write_table

LABEL_SEPARATOR = " | "


def picker_label() -> Column:
    """Build an operation's display label from its id, alert date, centre and event, with placeholders for nulls."""
    alert_date = F.coalesce(utc.to_utc_date(ALERT_TIME).cast("string"), F.lit("NaT"))
    text_parts = (
        F.coalesce(column, F.lit("None")) for column in ("centre", "evenement")
    )
    return F.concat_ws(
        LABEL_SEPARATOR, F.col(OPERATION_KEY).cast("string"), alert_date, *text_parts
    ).alias("picker_label")


def fetch_by_label(labels: DataFrame, operations: DataFrame) -> DataFrame:
    """Add the id parsed from each row's `picker_label`, an `is_found` flag, and the matching operation's fields.

    The id filter is pushed down to the scan, so small lookups read only the parts of the table that could match.
    """
    labels_with_ids = labels.withColumn(
        OPERATION_KEY,
        F.substring_index("picker_label", LABEL_SEPARATOR, 1).try_cast("bigint"),
    )
    matched_operations = operations.filter(
        build_key_predicate(labels_with_ids, OPERATION_KEY)
    ).selectExpr(OPERATION_KEY, "true as is_found", *OPERATION_FIELDS)
    return lookup(labels_with_ids, matched_operations, [OPERATION_KEY]).fillna(
        {"is_found": False}
    )


def dashboard_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return summary metrics: the operation count, and the latest alert as a timestamp and a dd/MM/yyyy string."""
    totals = read_stored(spark, data_dir).agg(
        F.count("*").alias("n_operations"), F.max(ALERT_TIME).alias("last_alert")
    )
    formatted_date = F.date_format(utc.to_utc_date("last_alert"), "dd/MM/yyyy")
    return totals.withColumn(
        "last_alert_text", F.coalesce(formatted_date, F.lit("N/A"))
    )


def centre_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the operation count and share of all operations per raw centre name."""
    operations = read_stored(spark, data_dir)
    counts = operations.groupBy("centre").agg(F.count("*").alias("n_operations"))
    return counts.withColumn(
        "share", F.col("n_operations") / operations.selectExpr("count(*)").scalar()
    )


def dashboard_filter_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write summary metrics for every combination of year and cleaned centre, including the "all" totals."""
    aggregations = F.sum("n_operations").alias("n_operations"), F.max(
        "last_alert"
    ).alias("last_alert")
    operations = read_stored(spark, data_dir).selectExpr(
        "centre", "1L as n_operations", f"{ALERT_TIME} as last_alert"
    )
    raw_centre_totals = operations.groupBy(
        utc.year("last_alert").alias("alert_year"), "centre"
    ).agg(*aggregations)
    # A cube over empty input has no grand total, so add a zero-count placeholder row.
    cube_input = union_all(
        [
            raw_centre_totals.withColumn("centre", clean_text("centre")),
            spark.sql("select 0L as n_operations"),
        ]
    )
    grouping_flags = F.expr("grouping(alert_year) = 1 as all_years"), F.expr(
        "grouping(centre) = 1 as all_centres"
    )
    totals = cube_input.cube("alert_year", "centre").agg(*grouping_flags, *aggregations)
    totals = totals.select(
        "all_years", "all_centres", "alert_year", "centre", "n_operations", "last_alert"
    )
    totals = totals.filter("n_operations > 0 or all_years and all_centres")
    return write_table(totals, new_run_folder(spark, "dashboard"), "filter_totals")


def filter_year_centre(
    spark: SparkSession,
    data_dir: str,
    year: int = 2023,
    centres: Sequence[str] = ("Cap Brévane", "Île Sorlène"),
) -> DataFrame:
    """Filter operations by year and normalized centre name, using a timestamp range to allow predicate pushdown."""
    start, end = (
        utc.timestamp_literal(datetime(boundary_year, 1, 1, tzinfo=UTC))
        for boundary_year in (year, year + 1)
    )
    operations_in_year = read_stored(spark, data_dir).filter(
        (F.col(ALERT_TIME) >= start) & (F.col(ALERT_TIME) < end)
    )
    return operations_in_year.filter(
        normalize_text("centre").isin([*map(fold_constant, centres)])
    )


def operation_picker(
    spark: SparkSession, data_dir: str, count: int = 2000
) -> DataFrame:
    """Return the `count` operations with the highest ids, with their list position and display label for the forms."""
    top_operations = top_rows(
        read_stored(spark, data_dir), [F.desc(OPERATION_KEY)], count, "list_position"
    )
    return top_operations.select(
        OPERATION_KEY,
        "list_position",
        "evenement",
        "centre",
        ALERT_TIME,
        picker_label(),
    )


def next_operation_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the suggested id for a new operation: the maximum id plus one, or null on overflow."""
    return read_stored(spark, data_dir).selectExpr(
        f"try_add(coalesce(max({OPERATION_KEY}), 0), 1) as next_id"
    )
