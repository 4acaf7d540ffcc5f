"""Apply all edit requests in order, with cascading deletes and an audit trail."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seamark.domain.audit_log import (
    LOG_COLUMNS,
    OPERATION_STRUCT,
    append_to_log,
    inherit_log,
    read_log,
    with_row_images,
)
from seamark.domain.columns import (
    ALERT_TIME,
    CHILD_TABLES,
    OPERATION_KEY,
    OPERATION_FIELDS,
    OPERATIONS,
)
from seamark.domain.requests import EDIT_ORDER, FORM_FIELDS, read_requests
from seamark.domain.store import HANDLED_REQUESTS_TABLE, read_store, read_stored
from seamark.functions.sql_text import names, struct
from seamark.operators.changes import apply_changes, evaluate_requests, get_net_changes
from seamark.operators.joins import lookup, bitmap_prefilter, without_parent
from seamark.operators.ordering import KeyOrder, get_max_id, number_rows
from seamark.operators.shape import union_all
from seamark.operators.sizing import fits_broadcast
from seamark.session import map_concurrently, run_concurrently
from seamark.sources.folders import new_run_folder
from seamark.sources.resumable import ResumableOutput
from seamark.sources.tables import has_table, read_table, materialize

_FORM_STRUCT = f"struct({names(FORM_FIELDS)})"


class EditedStore(NamedTuple):
    """The new store's four tables, and every request with its outcome."""

    tables: dict[str, DataFrame]
    outcomes: DataFrame


def resolve_outcomes(requests: DataFrame, operations: DataFrame) -> DataFrame:
    """Deduplicate the requests and determine each outcome from the stored operations and all earlier requests."""
    return evaluate_requests(
        requests.distinct(),
        operations,
        OPERATION_KEY,
        "edit_type",
        EDIT_ORDER,
        like=requests,
    )


def build_audit_trail(
    outcomes: DataFrame, operations: DataFrame, max_audit_id: int
) -> DataFrame:
    """Build an audit entry for each applied request, with the before and after rows as `old` and `new`.

    Ids are assigned in edit order from `max_audit_id` + 1. Row images are added last, so only narrow rows are sorted.
    """
    applied = outcomes.filter("outcome = 'applied'")
    with_previous_form = KeyOrder(applied, [OPERATION_KEY], EDIT_ORDER).scan(
        applied, before={"last_form": _FORM_STRUCT}
    )
    with_audit_ids = number_rows(
        with_previous_form, EDIT_ORDER, "audit_id", after=max_audit_id, like=applied
    )
    lookup_df = (
        operations
        if fits_broadcast(operations)
        else bitmap_prefilter(operations, applied, OPERATION_KEY)
    )
    changes = lookup(
        with_audit_ids,
        lookup_df.selectExpr(OPERATION_KEY, f"{OPERATION_STRUCT} as stored"),
        [OPERATION_KEY],
        like=applied,
    )
    base_exprs = {
        field: f"if(on_stored_row, stored.{field}, null)" for field in OPERATION_FIELDS
    }
    old_exprs = base_exprs | {
        field: f"if(last_form is null, stored.{field}, last_form.{field})"
        for field in FORM_FIELDS
    }
    new_exprs = base_exprs | {field: field for field in FORM_FIELDS}
    return with_row_images(
        changes.selectExpr(
            "edit_id",
            "audit_id",
            OPERATION_KEY,
            "edit_type as audit_action",
            "submitted_at as changed_at",
            "lower(submitted_by) as changed_by",
            f"if(edit_type = 'INSERT', null, {struct({OPERATION_KEY: OPERATION_KEY} | old_exprs)}) as old",
            f"if(edit_type = 'DELETE', null, {struct({OPERATION_KEY: OPERATION_KEY} | new_exprs)}) as new",
        )
    )


def apply_requests(
    requests: DataFrame, store_dir: str, new_store_dir: str, run_id: str | None = None
) -> EditedStore:
    """Apply the requests and write the result as a new store, leaving the source store unchanged.

    The new store inherits the audit log and appends one entry per applied request. Rejected requests go to
    `refused_requests`, and requests already processed by the source store are skipped. Rerunning with the same
    `run_id` resumes the run, skipping completed steps.
    """
    spark = requests.sparkSession
    output = ResumableOutput(spark, new_store_dir, run_id).claim()
    store = read_store(spark, store_dir)
    audit_log = read_log(spark, store_dir)
    handled = (
        read_table(spark, store_dir, HANDLED_REQUESTS_TABLE)
        if has_table(spark, store_dir, HANDLED_REQUESTS_TABLE)
        else requests.limit(0)
    )
    pending = requests.join(handled, "edit_id", "left_anti")

    def write_edited_store() -> EditedStore:
        outcomes = output.table(
            "edit_outcomes", lambda: resolve_outcomes(pending, store[OPERATIONS])
        )
        tables, *_ = run_concurrently(
            spark,
            lambda: map_concurrently(
                spark,
                store,
                lambda table: output.table(
                    table, lambda: _apply_edits(store, table, outcomes)
                ),
            ),
            lambda: append_to_log(
                output,
                lambda: build_audit_trail(
                    outcomes, store[OPERATIONS], get_max_id(audit_log, "audit_id")
                ),
            ),
            lambda: output.table(
                "refused_requests", lambda: outcomes.filter("outcome != 'applied'")
            ),
            lambda: output.table(
                HANDLED_REQUESTS_TABLE,
                lambda: handled.select("edit_id").union(outcomes.select("edit_id")),
            ),
        )
        return EditedStore(tables, outcomes)

    return run_concurrently(
        spark, write_edited_store, lambda: inherit_log(spark, store_dir, new_store_dir)
    )[0]


def apply_edit_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all requests and return each operation with its remaining child row count."""
    tables = apply_requests(
        read_requests(spark, data_dir), data_dir, new_run_folder(spark, "store")
    ).tables
    child_keys = union_all(
        tables[child].select(OPERATION_KEY) for child in CHILD_TABLES
    )
    child_counts = child_keys.groupBy(OPERATION_KEY).agg(
        F.count("*").alias("n_children")
    )
    return (
        tables[OPERATIONS]
        .join(child_counts, OPERATION_KEY, "left")
        .fillna({"n_children": 0})
    )


def edit_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request's outcome and whether its operation exists afterwards."""
    outcomes = resolve_outcomes(
        read_requests(spark, data_dir).select(OPERATION_KEY, "edit_type", *EDIT_ORDER),
        read_stored(spark, data_dir),
    )
    return outcomes.select(
        "edit_id", OPERATION_KEY, "edit_type", "outcome", "exists_after"
    )


def edit_audit_trail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append audit entries for the applied requests to a new store's log, and return them with their form values."""
    output = ResumableOutput(spark, new_run_folder(spark, "store"))
    operations = read_stored(spark, data_dir)
    audit_log = read_log(spark, data_dir)
    field_aliases = {"evenement": "evenement", "centre": "centre", ALERT_TIME: "alert"}
    form_exprs = [
        f"{image}.{field} {image}_{alias}"
        for field, alias in field_aliases.items()
        for image in ("old", "new")
    ]

    def append_audit_trail() -> DataFrame:
        outcomes = materialize(
            resolve_outcomes(read_requests(spark, data_dir), operations),
            "edit_outcomes",
        )
        audit_trail = build_audit_trail(
            outcomes, operations, get_max_id(audit_log, "audit_id")
        )
        audit_trail = materialize(
            audit_trail.selectExpr("edit_id", *LOG_COLUMNS, *form_exprs), "trail"
        )
        append_to_log(output, lambda: audit_trail)
        return audit_trail

    return run_concurrently(
        spark, append_audit_trail, lambda: inherit_log(spark, data_dir, output.folder)
    )[0]


def _apply_edits(
    store: dict[str, DataFrame], table: str, outcomes: DataFrame
) -> DataFrame:
    """Apply the net changes to the operations table, or cascade the applied deletes to a child table."""
    if table == OPERATIONS:
        return apply_changes(
            store[table],
            get_net_changes(outcomes, OPERATION_KEY, EDIT_ORDER),
            OPERATION_KEY,
            FORM_FIELDS,
        )
    deleted_ids = (
        outcomes.filter("outcome = 'applied' and edit_type = 'DELETE'")
        .select(OPERATION_KEY)
        .distinct()
    )
    return without_parent(store[table], deleted_ids, OPERATION_KEY)
