"""Streaming jobs that link incoming rows to their parent operation and upsert their labels into dimensions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from seamark.domain.columns import OPERATION_KEY, LINE_NO, OPERATIONS, PEOPLE, VESSELS
from seamark.domain.delivery import get_raw_schema, raw_table_name
from seamark.domain.dimensions import DIMENSIONS, LABELS_TABLE, read_labels
from seamark.functions.text import clean_text_columns
from seamark.operators.dedupe import first_per_key
from seamark.operators.dimensions import (
    LABEL_KEY,
    LABEL_SCHEMA,
    extract_labels,
    build_new_labels,
)
from seamark.operators.joins import lookup, with_parent, without_parent
from seamark.operators.shape import union_all
from seamark.session import run_concurrently
from seamark.streaming.job import StreamJob, kept


class LinkedPeople(StreamJob):
    """Joins the people stream to the operations stream, allowing either side to arrive arbitrarily late.

    Spark's stream-stream join would need a watermark, which drops late rows, and would send all rows of a hot key to
    one task. Instead, a row is written to `linked` once its operation has arrived. Until then it is buffered in `held`,
    where a release tombstone later cancels it. Both `parents` and `held` are read only for the IDs in the batch.
    """

    def __init__(self, spark: SparkSession, input_dir: str, output_dir: str):
        super().__init__(spark, input_dir, output_dir)
        parent_schema = f"{OPERATION_KEY} bigint, parent_line_no bigint, centre string"
        self.parents = self.merged(
            "parents", parent_schema, [OPERATION_KEY], _deduplicate_parents
        )
        self.linked = self.appended("linked", get_raw_schema(PEOPLE))
        self.held = self.merged(
            "held",
            f"{get_raw_schema(PEOPLE)}, is_released boolean",
            [OPERATION_KEY, LINE_NO],
            _drop_released_lines,
        )

    def stream(self) -> DataFrame:
        people, operations = (
            self.arrivals(raw_table_name(source), get_raw_schema(source))
            for source in (PEOPLE, OPERATIONS)
        )
        parents = operations.filter(f"{OPERATION_KEY} is not null").selectExpr(
            OPERATION_KEY, f"{LINE_NO} as parent_line_no", "centre"
        )
        return union_all([people, clean_text_columns(parents)])

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        with kept(batch_df) as cached_df:
            people = cached_df.filter("parent_line_no is null").drop(
                "parent_line_no", "centre"
            )
            operations = cached_df.filter("parent_line_no is not null").select(
                OPERATION_KEY, "parent_line_no", "centre"
            )
            batch_parents = self.parents.merge(
                batch_id, lambda: _deduplicate_parents(operations)
            )
            existing_parents = self.parents.read(before=batch_id, only=cached_df)
            new_parents = batch_parents.join(
                existing_parents, OPERATION_KEY, "left_anti"
            )
            parent_keys = existing_parents.select(OPERATION_KEY).union(
                batch_parents.select(OPERATION_KEY)
            )
            released = self.held.read(before=batch_id, only=new_parents).withColumn(
                "is_released", F.lit(True)
            )

            def build_linked_rows() -> DataFrame:
                return union_all(
                    [with_parent(people, parent_keys, OPERATION_KEY), released]
                )

            def build_buffer_updates() -> DataFrame:
                return (
                    without_parent(people, parent_keys, OPERATION_KEY)
                    .withColumn("is_released", F.lit(False))
                    .unionByName(released)
                )

            run_concurrently(
                self.spark,
                lambda: self.linked.add(batch_id, build_linked_rows),
                lambda: self.held.merge(batch_id, build_buffer_updates),
            )

    def result(self) -> DataFrame:
        parents = self.parents.read()
        linked = lookup(
            self.linked.read().selectExpr(LINE_NO, OPERATION_KEY, "true as is_linked"),
            parents,
            [OPERATION_KEY],
        )
        unmatched = without_parent(
            self.held.read().selectExpr(LINE_NO, OPERATION_KEY, "false as is_linked"),
            parents,
            OPERATION_KEY,
        )
        return union_all([linked, unmatched])


class VesselDimensions(StreamJob):
    """Adds new labels from vessel rows to the four vessel dimensions and counts the rows per label."""

    def __init__(self, spark: SparkSession, input_dir: str, output_dir: str):
        super().__init__(spark, input_dir, output_dir)
        self.labels = self.merged(
            LABELS_TABLE, f"{LABEL_SCHEMA}, is_new boolean", LABEL_KEY, lambda df: df
        )
        usage_schema = "dim_name string, libelle string, n_lines bigint"
        self.usage = self.merged(
            "label_usage", usage_schema, LABEL_KEY, _sum_line_counts
        )

    def start(self, **trigger) -> StreamingQuery:
        initial_labels = read_labels(self.spark, self.input_dir, DIMENSIONS[VESSELS])
        self.labels.start_from(
            lambda: initial_labels.withColumn("is_new", F.lit(False))
        )
        return super().start(**trigger)

    def stream(self) -> DataFrame:
        return self.arrivals(raw_table_name(VESSELS), get_raw_schema(VESSELS)).select(
            *DIMENSIONS[VESSELS]
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        labels = extract_labels(batch_df, DIMENSIONS[VESSELS]).withColumn(
            "n_lines", F.lit(1)
        )
        batch_usage = self.usage.merge(batch_id, lambda: _sum_line_counts(labels))
        self.labels.merge(
            batch_id,
            lambda: build_new_labels(batch_usage, self.labels.read()).withColumn(
                "is_new", F.lit(True)
            ),
        )

    def result(self) -> DataFrame:
        label_counts = self.labels.read().join(self.usage.read(), LABEL_KEY, "left")
        return label_counts.selectExpr(
            *LABEL_KEY, "dim_id", "is_new", "coalesce(n_lines, 0) as n_lines"
        )


def stream_link_people(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all available people rows, each left-joined to the first row of its operation."""
    return LinkedPeople.run_afresh(spark, data_dir)


def stream_dimension_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the vessel dimensions, with row counts per label, after processing all available vessel rows."""
    return VesselDimensions.run_afresh(spark, data_dir)


def _deduplicate_parents(parents: DataFrame) -> DataFrame:
    return first_per_key(parents, [OPERATION_KEY], ["parent_line_no"])


def _drop_released_lines(held: DataFrame) -> DataFrame:
    """Drop each released row together with its tombstone. A tombstone is retained while its row is in another part."""
    return (
        first_per_key(
            held, [OPERATION_KEY, LINE_NO], ["is_released"], F.count("*").alias("n")
        )
        .filter("n = 1")
        .drop("n")
    )


def _sum_line_counts(usage: DataFrame) -> DataFrame:
    return usage.groupBy(LABEL_KEY).agg(F.sum("n_lines").alias("n_lines"))
