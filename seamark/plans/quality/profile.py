"""Profile a delivery's data before loading it."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seamark.domain.columns import LINE_NO, TEXT_WIDTHS
from seamark.domain.delivery import union_source_reports, read_delivery
from seamark.functions.text import clean_text
from seamark.operators.dimensions import LABEL_KEY
from seamark.operators.profiling import (
    date_columns,
    estimate_cardinalities,
    find_length_violations,
    parse_dates,
    profile_columns,
)
from seamark.operators.shape import union_labelled, filter_without_recompute
from seamark.plans.warehouse.dimensions import extract_source_labels


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each source string column, counting missing values by kind and parseable values by type."""
    return union_source_reports(
        spark, data_dir, lambda lines, _: profile_columns(lines)
    )


def approx_column_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count values and estimate cardinality per source column, to distinguish dimensions from keys and free text."""
    return union_source_reports(
        spark, data_dir, lambda lines, _: estimate_cardinalities(lines.drop(LINE_NO))
    )


def overlong_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find source values that exceed their database column's maximum length, before they cause a load to fail."""
    return union_source_reports(
        spark,
        data_dir,
        lambda lines, _: find_length_violations(lines, TEXT_WIDTHS, [LINE_NO]),
    )


def parse_date_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse columns with date-like names as UTC timestamps, with a parse status for each value."""
    delivery = read_delivery(spark, data_dir)
    parsed = {
        source: parse_dates(lines, [LINE_NO])
        for source, lines in delivery.items()
        if date_columns(lines)
    }
    return union_labelled(parsed, "source_name")


def label_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find labels with multiple spellings, which the flat store merges but the warehouse treats as distinct."""
    spelling_counts = (
        extract_source_labels(read_delivery(spark, data_dir))
        .groupBy(LABEL_KEY)
        .agg(F.count("*").alias("n"))
    )
    spelling_counts = filter_without_recompute(
        spelling_counts.withColumn("cleaned_label", clean_text("libelle")),
        "cleaned_label is not null",
    )
    label_stats = spelling_counts.groupBy("dim_name", "cleaned_label").agg(
        F.count("*").alias("n_spellings"),
        F.sum("n").alias("n_lines"),
        F.expr("min_by(libelle, (-n, libelle)) as usual_spelling"),
        F.max("n").alias("n_usual"),
    )
    return label_stats.filter("n_spellings > 1")
