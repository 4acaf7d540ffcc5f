"""Full load of the flat store: validate a delivery and overwrite the tables, parents before children."""

import logging
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seamark.domain.audit_log import (
    OPERATION_STRUCT,
    append_to_log,
    inherit_log,
    build_load_entries,
    read_log,
)
from seamark.domain.columns import (
    CHILD_TABLES,
    OPERATION_KEY,
    LINE_NO,
    OPERATIONS,
    PEOPLE,
    STATS,
    VESSELS,
)
from seamark.domain.delivery import read_delivery, read_source
from seamark.domain.schemas import FLAT_SCHEMAS
from seamark.domain.store import PRIMARY_KEYS, STORED_TYPES, replacing_tables
from seamark.functions.images import parse_row_image
from seamark.operators.joins import disable_broadcast, with_parent, without_parent
from seamark.operators.ordering import get_max_id, number_rows
from seamark.operators.shape import count_rows_wide, union_all, union_labelled
from seamark.operators.validation import (
    ValidationResult,
    validate_rows,
    validate_status_only,
)
from seamark.plans.flat.normalize import normalize
from seamark.plans.flat.validate import (
    Rejects,
    check_source,
    quarantine,
    valid_operation_ids,
)
from seamark.session import (
    UNSORTED_WRITES,
    map_concurrently,
    shared,
    run_concurrently,
    using,
)
from seamark.sources.folders import new_run_folder
from seamark.sources.resumable import ResumableOutput
from seamark.sources.tables import materialize

logger = logging.getLogger(__name__)


class LoadResult(NamedTuple):
    """The validation results and tables written by a load, keyed by source."""

    checked: dict[str, ValidationResult]
    tables: dict[str, DataFrame]


def load_store(
    spark: SparkSession,
    delivery_dir: str,
    store_dir: str,
    load_id: str | None = None,
    *,
    children: Sequence[str] = CHILD_TABLES,
    user: str | None = None,
) -> LoadResult:
    """Overwrite the operations and `children` tables with a delivery's valid rows, dropping orphaned child rows.

    Rejected rows go to the store's rejects folder. One INSERT per operation is appended to the existing audit log.
    Rerunning with the same `load_id` resumes the load, skipping completed steps. Reading the store raises an error
    until the load completes, so readers never see a mix of old and new tables.
    """
    output = ResumableOutput(spark, store_dir, load_id)
    raw_dfs = read_delivery(spark, delivery_dir, (OPERATIONS, *children))
    get_validation = shared(
        lambda source: check_source(raw_dfs[source], source, output)
    )

    def load_tables() -> dict[str, DataFrame]:
        # Read every source in full before overwriting any table.
        valid_dfs = map_concurrently(
            spark, raw_dfs, lambda source: get_validation(source).valid
        )

        def load_table(source: str) -> DataFrame:
            return store_table(
                valid_dfs[source],
                source,
                output,
                None if source == OPERATIONS else valid_dfs[OPERATIONS],
            )

        with replacing_tables(spark, store_dir, output.load_id):
            return run_concurrently(
                spark,
                lambda: {OPERATIONS: load_table(OPERATIONS)}
                | map_concurrently(spark, children, load_table),
                lambda: write_load_audit(
                    valid_dfs[OPERATIONS], read_log(spark, store_dir), output, user
                ),
            )[0]

    def quarantine_rejects(source: str) -> Rejects:
        return quarantine(get_validation(source), source, output)

    with using(spark, UNSORTED_WRITES):
        tables, _ = run_concurrently(
            spark,
            load_tables,
            lambda: map_concurrently(spark, raw_dfs, quarantine_rejects),
        )
    return LoadResult({source: get_validation(source) for source in raw_dfs}, tables)


def store_table(
    valid_df: DataFrame,
    source: str,
    output: ResumableOutput,
    parent_df: DataFrame | None = None,
) -> DataFrame:
    """Overwrite a table with valid rows, dropping orphans if `parent_df` is given. Surrogate keys follow file order."""

    def build_table() -> DataFrame:
        df = (
            valid_df
            if parent_df is None
            else with_parent(valid_df, parent_df, OPERATION_KEY)
        )
        if PRIMARY_KEYS[source] != OPERATION_KEY:
            df = number_rows(df, [LINE_NO], PRIMARY_KEYS[source], like=valid_df)
        return df.selectExpr(*STORED_TYPES[source])

    loaded_df = output.table(source, build_table)
    if logger.isEnabledFor(logging.INFO):
        logger.info("%s: %d rows loaded", source, loaded_df.count())
    return loaded_df


def write_load_audit(
    operations: DataFrame,
    audit_log: DataFrame,
    output: ResumableOutput,
    user: str | None = None,
) -> DataFrame:
    """Append an INSERT audit entry for each valid operation, continuing from the highest id in `audit_log`."""
    inserts = operations.selectExpr(
        LINE_NO, OPERATION_KEY, f"{OPERATION_STRUCT} as new"
    )
    return append_to_log(
        output,
        lambda: build_load_entries(
            inserts, operations, get_max_id(audit_log, "audit_id"), user
        ),
    )


def reconcile_line_counts(load_result: LoadResult, audit_log: DataFrame) -> DataFrame:
    """Count the input, rejected, orphaned and loaded rows and the audit entries for each source."""
    operations = load_result.tables[OPERATIONS]

    def count_source_rows(source: str, validation: ValidationResult) -> DataFrame:
        return count_rows_wide(
            n_lines=validation.rows,
            n_rejected=validation.rejected,
            n_orphans=without_parent(
                validation.valid.select(OPERATION_KEY), operations, OPERATION_KEY
            ),
            n_loaded=load_result.tables[source],
            n_audit=audit_log if source == OPERATIONS else audit_log.limit(0),
        )

    return union_labelled(
        {
            source: count_source_rows(source, validation)
            for source, validation in load_result.checked.items()
        },
        "source_name",
    )


def summarize_store(
    tables: dict[str, DataFrame],
    stats_columns: Sequence[str] = ("nombre_personnes_impliquees",),
) -> DataFrame:
    """Return each operation with its vessel count, people row count, total people and selected statistics columns."""
    child_rows = union_all(
        [
            tables[VESSELS].selectExpr(OPERATION_KEY, "1 as vessel"),
            tables[PEOPLE].selectExpr(OPERATION_KEY, "1 as people_row", "nombre"),
            tables[STATS].selectExpr(OPERATION_KEY, "1 as stats_row", *stats_columns),
        ]
    )
    child_aggregates = child_rows.groupBy(OPERATION_KEY).agg(
        F.count("vessel").alias("n_flotteurs"),
        F.count("people_row").alias("n_people_rows"),
        F.sum("nombre").alias("n_people"),
        (F.count("stats_row") > 0).alias("has_stats"),
        *(F.max(column).alias(column) for column in stats_columns),
    )
    fill_values = {
        "n_flotteurs": 0,
        "n_people_rows": 0,
        "n_people": 0,
        "has_stats": False,
    }
    return (
        tables[OPERATIONS]
        .join(disable_broadcast(child_aggregates), OPERATION_KEY, "left")
        .fillna(fill_values)
    )


def load_sample(
    spark: SparkSession,
    delivery_dir: str,
    store_dir: str,
    n_operations: int = 1000,
    n_children: int = 2000,
) -> DataFrame:
    """Load a demo store with the first `n_operations` valid operations and their first `n_children` valid rows per child table.

    Returns the `source_name`, `line_no` and `operation_id` of the sampled rows. Child rows are validated only for the
    sampled operations; this includes every row that shares an id with one of them.
    """
    output = ResumableOutput(spark, store_dir)
    raw_dfs = read_delivery(spark, delivery_dir)
    validation = validate_status_only(
        raw_dfs[OPERATIONS], FLAT_SCHEMAS[OPERATIONS], [LINE_NO]
    )
    sampled_ids = materialize(
        validation.valid.select(LINE_NO, OPERATION_KEY)
        .orderBy(LINE_NO)
        .limit(n_operations),
        "chosen",
    )

    def sample_source(source: str) -> DataFrame:
        valid_df = validate_rows(
            with_parent(raw_dfs[source], sampled_ids, OPERATION_KEY),
            FLAT_SCHEMAS[source],
        ).valid
        return materialize(
            (
                valid_df
                if source == OPERATIONS
                else valid_df.orderBy(LINE_NO).limit(n_children)
            ),
            source,
        )

    samples = map_concurrently(spark, raw_dfs, sample_source)
    store_table(samples[OPERATIONS], OPERATIONS, output)
    map_concurrently(
        spark, CHILD_TABLES, lambda child: store_table(samples[child], child, output)
    )
    return union_labelled(
        {source: df.select(LINE_NO, OPERATION_KEY) for source, df in samples.items()},
        "source_name",
    )


def flat_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load a new store from the delivery and return a summary of each operation."""
    return summarize_store(
        load_store(spark, data_dir, new_run_folder(spark, "store")).tables
    )


def flat_load_from_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the normalized delivery as CSV files and load from them. The result matches `flat_load`."""
    normalized_dir = new_run_folder(spark, "normalized")
    normalize(spark, data_dir, normalized_dir)
    return flat_load(spark, normalized_dir)


def flat_load_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a partial load of operations and vessels, resume it, and reconcile the row counts against the delivery."""
    store_dir = new_run_folder(spark, "store")
    load_store(spark, data_dir, store_dir, load_id="first", children=[VESSELS])
    return reconcile_line_counts(
        load_store(spark, data_dir, store_dir, load_id="first"),
        read_log(spark, store_dir),
    )


def flat_load_flotteurs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load only the vessel table, keeping valid rows of valid operations and assigning surrogate keys in file order."""
    output = ResumableOutput(spark, new_run_folder(spark, "store"))
    operation_ids, vessel_validation = run_concurrently(
        spark,
        lambda: valid_operation_ids(read_source(spark, data_dir, OPERATIONS)),
        lambda: check_source(read_source(spark, data_dir, VESSELS), VESSELS, output),
    )
    return store_table(vessel_validation.valid, VESSELS, output, operation_ids)


def flat_reload_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reload the operations into a store that inherits the audit log, and summarize the resulting log per operation."""
    output = ResumableOutput(spark, new_run_folder(spark, "store"))
    old_log = read_log(spark, data_dir)

    def reload_operations() -> DataFrame:
        valid_df = check_source(
            read_source(spark, data_dir, OPERATIONS), OPERATIONS, output
        ).valid
        steps = (
            lambda: store_table(valid_df, OPERATIONS, output),
            lambda: write_load_audit(valid_df, old_log, output),
        )
        return run_concurrently(spark, *steps)[1]

    _, new_entries = run_concurrently(
        spark, lambda: inherit_log(spark, data_dir, output.folder), reload_operations
    )
    action_counts = (
        read_log(spark, output.folder)
        .groupBy(OPERATION_KEY)
        .agg(
            F.count("*").alias("n_rows"),
            F.expr("count_if(audit_action = 'INSERT') as n_inserts"),
            F.expr("count_if(audit_action = 'UPDATE') as n_updates"),
            F.expr("count_if(audit_action = 'DELETE') as n_deletes"),
        )
    )
    new_entries = new_entries.selectExpr(
        OPERATION_KEY,
        f"{parse_row_image('new_row', {'centre': 'string', 'evenement': 'string'})} as image",
    )
    return action_counts.join(new_entries, OPERATION_KEY, "left").selectExpr(
        "* except (image)", "image is not null as reloaded", "image.*"
    )


def linked_sample_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the first 1000 valid operations with their child rows, and list the sampled rows."""
    return load_sample(spark, data_dir, new_run_folder(spark, "sample"))
