"""Delivery integrity checks: duplicate keys, orphan rows, and differences between flat and warehouse validation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seamark.domain.columns import (
    CHILD_TABLES,
    OPERATION_KEY,
    LINE_NO,
    OPERATIONS,
    SOURCES,
    STATS,
)
from seamark.domain.delivery import (
    union_source_reports,
    read_delivery,
    read_source,
    try_each_source,
)
from seamark.domain.schemas import FLAT_SCHEMAS, WAREHOUSE_SCHEMAS
from seamark.functions.sql_text import literal, names
from seamark.functions.text import clean_text_columns
from seamark.operators.dedupe import first_per_key
from seamark.operators.joins import lookup, with_parent
from seamark.operators.shape import union_labelled
from seamark.operators.validation import validate_status_only
from seamark.session import map_concurrently
from seamark.sources.tables import materialize

# Below this row count, a table is more likely a test extract than a full delivery.
SMALL_VOLUME = 1000


def integrity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each source's row count, column count and volume status, plus orphan counts for child tables.

    A source that cannot be read has a volume of 'missing' or 'unreadable' and null metrics. If the operations source
    cannot be read, orphans are not counted.
    """

    def summarize_source(lines: DataFrame, source: str) -> tuple[DataFrame, str]:
        # Scan the ids eagerly so that a corrupt file is caught here instead of failing the report for all sources.
        n_rows, _ = lines.agg(F.count("*"), F.max(OPERATION_KEY)).first()
        return (
            lines.select(OPERATION_KEY),
            f"{n_rows}L as n_rows, {len(lines.columns) - 1} as n_columns, string(null) as problem",
        )

    summaries, read_errors = try_each_source(spark, data_dir, summarize_source)
    metric_exprs = {source: sql for source, (_, sql) in summaries.items()}
    for source, error in read_errors.items():
        metric_exprs[source] = (
            f"bigint(null) as n_rows, int(null) as n_columns, {literal(error)} as problem"
        )

    orphan_counts = spark.range(1)
    child_tables = [
        child for child in CHILD_TABLES if {OPERATIONS, child} <= summaries.keys()
    ]
    if child_tables:
        source_ids = union_labelled(
            {source: ids for source, (ids, _) in summaries.items()}, "source_name"
        )
        id_counts = source_ids.groupBy(OPERATION_KEY).agg(
            *(
                F.expr(f"count_if(source_name = '{name}') as {name}")
                for name in summaries
            )
        )
        orphan_ids = id_counts.filter(f"{OPERATION_KEY} is null or {OPERATIONS} = 0")
        orphan_counts = orphan_ids.selectExpr(
            *(f"coalesce(sum({child}), 0) as {child}" for child in child_tables)
        )
    orphan_count_exprs = dict.fromkeys(SOURCES, "bigint(null)") | {
        child: child for child in child_tables
    }
    row_exprs = (
        f"struct('{name}' as source_name, {metric_exprs[name]}, {orphan_count_exprs[name]} as n_orphans)"
        for name in SOURCES
    )
    volume_expr = f"case when n_rows = 0 then 'empty' when n_rows < {SMALL_VOLUME} then 'small' else 'ok' end"
    return orphan_counts.selectExpr(
        f"inline(array({', '.join(row_exprs)}))"
    ).selectExpr(
        "source_name",
        "n_rows",
        "n_columns",
        f"coalesce(problem, {volume_expr}) as volume",
        "n_orphans",
        "cast((2000 * n_orphans + n_rows) div nullif(2 * n_rows, 0) * 0.1 as decimal(4, 1)) as orphan_pct",
    )


def orphan_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find child rows with no valid parent operation, with the cause: null id, unknown parent or rejected parent."""
    delivery = read_delivery(spark, data_dir)
    validated = validate_status_only(
        delivery[OPERATIONS], FLAT_SCHEMAS[OPERATIONS].row_by_row(), [OPERATION_KEY]
    ).rows
    parents = validated.groupBy(OPERATION_KEY).agg(
        F.expr("count(*) = 1 and every(is_valid) as is_loadable")
    )
    children = union_labelled(
        {
            child: delivery[child].select(LINE_NO, OPERATION_KEY)
            for child in CHILD_TABLES
        },
        "source_name",
    )
    cause_expr = f"if({OPERATION_KEY} is null, 'no_id', if(is_loadable is null, 'unknown_parent', 'rejected_parent')) as cause"
    return (
        lookup(children, parents, [OPERATION_KEY])
        .filter("is_loadable is not true")
        .selectExpr(*children.columns, cause_expr)
    )


def dedupe_first_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate operations by id, keeping the first delivered row unchanged and adding the row count per id."""
    return first_per_key(
        read_source(spark, data_dir, OPERATIONS),
        [OPERATION_KEY],
        [LINE_NO],
        F.count("*").alias("n_lines"),
    )


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate ids in sources that require unique keys, with the number of distinct row variants per id."""
    delivery = read_delivery(spark, data_dir, (OPERATIONS, STATS))
    return union_labelled(
        map_concurrently(
            spark, delivery, lambda source: _find_duplicate_ids(delivery[source])
        ),
        "source_name",
    )


def schema_verdicts_compared(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows per source that the flat and warehouse schemas both accept, both reject or disagree on."""

    def compare_validation_results(lines: DataFrame, source: str) -> DataFrame:
        with_flat_inputs = lines.selectExpr(
            "*",
            f"struct({names(FLAT_SCHEMAS[source].decisive().present_in(lines))}) as for_flat",
        )
        warehouse_results = validate_status_only(
            with_flat_inputs, WAREHOUSE_SCHEMAS[source], [LINE_NO, "for_flat"]
        ).rows
        warehouse_results = warehouse_results.selectExpr(
            LINE_NO, "is_valid as is_conforming", "for_flat.*"
        )
        combined_results = validate_status_only(
            warehouse_results,
            FLAT_SCHEMAS[source],
            [LINE_NO, "is_conforming"],
            keys_from=lines,
        ).rows
        return combined_results.groupBy("is_valid", "is_conforming").agg(
            F.count("*").alias("n_lines"), F.min(LINE_NO).alias("first_line_no")
        )

    return union_source_reports(spark, data_dir, compare_validation_results)


def _find_duplicate_ids(lines: DataFrame) -> DataFrame:
    """Find duplicate ids from the key and line number first, so that only their rows are cleaned and compared."""
    id_stats = (
        lines.filter(f"{OPERATION_KEY} is not null")
        .groupBy(OPERATION_KEY)
        .agg(
            F.count("*").alias("n_lines"),
            F.min(LINE_NO).alias("first_line_no"),
            F.max(LINE_NO).alias("last_line_no"),
        )
    )
    duplicate_ids = materialize(id_stats.filter("n_lines > 1"), "repeated_ids")
    duplicate_rows = clean_text_columns(
        with_parent(lines, duplicate_ids, OPERATION_KEY).drop(LINE_NO)
    )
    variant_counts = (
        duplicate_rows.distinct()
        .groupBy(OPERATION_KEY)
        .agg(F.count("*").alias("n_variants"))
    )
    return duplicate_ids.join(variant_counts, OPERATION_KEY).select(
        OPERATION_KEY, "n_lines", "n_variants", "first_line_no", "last_line_no"
    )
