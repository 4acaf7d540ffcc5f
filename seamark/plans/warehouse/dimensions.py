"""Load the warehouse dimensions. Loads are append-only, so surrogate keys never change once assigned."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seamark.domain.columns import (
    CALENDAR_ATTRIBUTES,
    CALENDAR_DOMAINS,
    CALENDAR_KEY,
    LINE_NO,
    STATS,
)
from seamark.domain.delivery import read_delivery, read_source
from seamark.domain.dimensions import (
    DIMENSIONS,
    LABELS_TABLE,
    REQUIRED_DIMENSIONS,
    STANDARD_FLAGS,
    read_labels,
)
from seamark.domain.schemas import WAREHOUSE_SCHEMAS
from seamark.domain.store import to_ddl_schema
from seamark.functions.sql_text import literals
from seamark.functions.text import normalize_text
from seamark.operators.dedupe import first_per_key
from seamark.operators.dimensions import (
    LABEL_KEY,
    LABEL_SCHEMA,
    extract_labels,
    build_new_labels,
)
from seamark.operators.joins import lookup
from seamark.operators.shape import union_all
from seamark.operators.validation import validate_rows
from seamark.sources.batches import AppendOnlyTable
from seamark.sources.folders import new_run_folder
from seamark.sources.resumable import ResumableOutput
from seamark.sources.tables import materialize, table_path, text_table

TIME_TABLE = "dim_temps"

_CALENDAR_COLUMNS = (*CALENDAR_KEY, *CALENDAR_ATTRIBUTES)
_CALENDAR = WAREHOUSE_SCHEMAS[STATS].only(_CALENDAR_COLUMNS)
_TIME_SCHEMA = to_ddl_schema(
    {
        "temps_id": "bigint",
        **{column: _CALENDAR.types[column] for column in _CALENDAR_COLUMNS},
    }
)

# Time key: yyyyMMdd followed by the phase index (0 if missing), so fact rows can derive it without a join.
TIME_ID_SQL = (
    "year(date_operation) * 100000L + month(date_operation) * 1000 + day(date_operation) * 10"
    f" + coalesce(array_position(array({literals(CALENDAR_DOMAINS['phase_journee'])}), phase_journee), 0) as temps_id"
)


def extract_source_labels(lines_by_source: Mapping[str, DataFrame]) -> DataFrame:
    """Return `line_no`, `dim_name` and `libelle` for every label occurrence in the given sources."""
    return union_all(
        extract_labels(df, DIMENSIONS[source], [LINE_NO])
        for source, df in lines_by_source.items()
    )


def load_labels(
    lines_by_source: Mapping[str, DataFrame],
    seed_labels: DataFrame,
    output: ResumableOutput,
) -> DataFrame:
    """Append new labels to the label table, seeded with `seed_labels` on the first load, and return the full table."""
    table = AppendOnlyTable(
        output.spark, table_path(output.folder, LABELS_TABLE), LABEL_SCHEMA
    )

    def build_batch() -> DataFrame:
        flag_labels = text_table(
            output.spark, LABEL_KEY, [("pavillon", flag) for flag in STANDARD_FLAGS]
        )
        labels = union_all([extract_source_labels(lines_by_source), flag_labels])
        if table.batch_ids():
            return build_new_labels(labels, table.read())
        return seed_labels.unionByName(build_new_labels(labels, seed_labels))

    table.add(output.load_id, build_batch)
    return table.read()


def load_time(stats_lines: DataFrame, output: ResumableOutput) -> DataFrame:
    """Append each new (date, phase) to the time dimension, using its first valid line, and return the full table."""
    table = AppendOnlyTable(
        output.spark, table_path(output.folder, TIME_TABLE), _TIME_SCHEMA
    )

    def build_batch() -> DataFrame:
        distinct_rows = stats_lines.groupBy(_CALENDAR.present_in(stats_lines)).agg(
            F.min(LINE_NO).alias(LINE_NO)
        )
        time_rows = first_per_key(
            validate_rows(distinct_rows, _CALENDAR).valid, CALENDAR_KEY, [LINE_NO]
        ).selectExpr("*", TIME_ID_SQL)
        return time_rows.join(table.read(), "temps_id", "left_anti")

    table.add(output.load_id, build_batch)
    return table.read()


def star_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the delivery's labels and return the rows of all 17 label dimensions, with new labels flagged."""
    output = ResumableOutput(spark, new_run_folder(spark, "warehouse"))
    seed_labels = read_labels(spark, data_dir)
    labels = load_labels(read_delivery(spark, data_dir), seed_labels, output)
    flagged = labels.join(
        seed_labels.selectExpr("dim_name", "dim_id", "true as is_old"),
        ["dim_name", "dim_id"],
        "left",
    )
    return flagged.selectExpr(
        *LABEL_KEY, "dim_id", "is_active", "is_old is null as is_new"
    )


def star_time_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and return the time dimension: one row per date and phase of day, with null treated as its own phase."""
    return load_time(
        read_source(spark, data_dir, STATS),
        ResumableOutput(spark, new_run_folder(spark, "warehouse")),
    )


def star_unmapped_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report labels missing from their dimension, whether a lookup would drop their lines, and any normalized match."""
    known_labels = read_labels(spark, data_dir)
    usage = (
        extract_source_labels(read_delivery(spark, data_dir))
        .groupBy(LABEL_KEY)
        .agg(F.count("*").alias("n_lines"), F.min(LINE_NO).alias("first_line_no"))
    )
    unmapped = usage.join(known_labels, LABEL_KEY, "left_anti").withColumns(
        {
            "drops_rows": F.expr(f"dim_name in ({literals(REQUIRED_DIMENSIONS)})"),
            "folded": normalize_text("libelle"),
        }
    )
    candidates = known_labels.withColumn("folded", normalize_text("libelle")).groupBy(
        "dim_name", "folded"
    )
    candidates = candidates.agg(F.min("dim_id").alias("similar_dim_id"))
    return lookup(
        materialize(unmapped, "unmapped"),
        candidates,
        ["dim_name", "folded"],
        expect_few=True,
    ).drop("folded")
