"""Change streams: form edit requests applied to operations, and tables maintained from the audit log."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from seamark.domain.audit_log import (
    IS_VALID_ENTRY,
    IS_NOT_DELETED,
    LOG_ORDER,
    LOG_SCHEMA,
    get_latest_entries,
)
from seamark.domain.columns import ALERT_TIME, OPERATION_KEY, OPERATIONS
from seamark.domain.requests import (
    EDIT_ORDER,
    EDIT_SCHEMA,
    EDITS_TABLE,
    FORM_FIELDS,
    to_edit_requests,
)
from seamark.domain.store import (
    FIELD_TYPES,
    AUDIT_LOG_TABLE,
    STORED_TYPES,
    to_ddl_schema,
    get_log_dirs,
    read_stored,
)
from seamark.functions import utc
from seamark.functions.images import parse_row_image
from seamark.functions.text import clean_text
from seamark.operators.changes import apply_changes, evaluate_requests, get_net_changes
from seamark.operators.dedupe import last_per_key
from seamark.operators.joins import lookup
from seamark.operators.shape import union_all
from seamark.sources.batches import filter_by_keys
from seamark.sources.tables import empty_table, materialize
from seamark.streaming.job import StreamJob


class EditedOperations(StreamJob):
    """Applies form requests to a copy of the operations table in edit order, handling late and duplicate requests.

    A late request can change the outcome of later ones, so each batch recomputes the affected operations from their
    stored row and the requests that are still relevant: the last UPDATE, the last DELETE and all INSERTs.
    """

    _REQUEST_KEY = (OPERATION_KEY, "edit_type", "insert_id")

    def __init__(self, spark: SparkSession, input_dir: str, output_dir: str):
        super().__init__(spark, input_dir, output_dir)
        request_schema = self._keyed(empty_table(spark, EDIT_SCHEMA)).schema
        self.requests = self.merged(
            "requests", request_schema, self._REQUEST_KEY, self._that_matter
        )
        row_schema = f"{to_ddl_schema(STORED_TYPES[OPERATIONS])}, edit_id bigint, is_live boolean, batch_id bigint"
        self.operations = self.merged(
            OPERATIONS,
            row_schema,
            [OPERATION_KEY],
            _latest([OPERATION_KEY], ["batch_id"]),
        )

    def start(self, **trigger) -> StreamingQuery:
        self._stored()
        return super().start(**trigger)

    def stream(self) -> DataFrame:
        return self._keyed(self.arrivals(EDITS_TABLE, EDIT_SCHEMA))

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_requests = self.requests.merge(
            batch_id, lambda: self._that_matter(batch_df)
        )

        def build_changed_rows() -> DataFrame:
            stored = filter_by_keys(self._stored(), batch_requests, OPERATION_KEY)
            requests = self.requests.read(before=batch_id + 1, only=batch_requests)
            evaluated = evaluate_requests(
                requests, stored, OPERATION_KEY, "edit_type", EDIT_ORDER, like=requests
            )
            changes = materialize(
                get_net_changes(evaluated, OPERATION_KEY, EDIT_ORDER), "net_changes"
            )
            live_rows = apply_changes(
                stored, changes, OPERATION_KEY, [*FORM_FIELDS, "edit_id"]
            ).withColumn("is_live", F.lit(True))
            tombstones = changes.filter("not exists_after").selectExpr(
                OPERATION_KEY, "false as is_live"
            )
            return union_all([live_rows, tombstones]).withColumn(
                "batch_id", F.lit(batch_id).cast("bigint")
            )

        self.operations.merge(batch_id, build_changed_rows)

    def result(self) -> DataFrame:
        return self.operations.read().filter("is_live").drop("is_live", "batch_id")

    def _stored(self) -> DataFrame:
        initial_exprs = "bigint(null) as edit_id", "true as is_live", "-1L as batch_id"
        return self.operations.start_from(
            lambda: read_stored(self.spark, self.input_dir).selectExpr(
                "*", *initial_exprs
            )
        )

    @staticmethod
    def _keyed(edits: DataFrame) -> DataFrame:
        return to_edit_requests(edits).selectExpr(
            "*", "if(edit_type = 'INSERT', edit_id, 0) as insert_id"
        )

    def _that_matter(self, requests: DataFrame) -> DataFrame:
        return last_per_key(requests, self._REQUEST_KEY, EDIT_ORDER)


class AuditReplica(StreamJob):
    """Replicates each operation's latest state from the audit log. Tombstones stop late entries undoing a delete."""

    fields = FIELD_TYPES

    def __init__(self, spark: SparkSession, input_dir: str, output_dir: str):
        super().__init__(spark, input_dir, output_dir)
        schema = f"{OPERATION_KEY} bigint, {to_ddl_schema(self.fields)}, audit_id bigint, changed_at timestamp, is_live boolean"
        self.states = self.merged(
            OPERATIONS, schema, [OPERATION_KEY], _latest([OPERATION_KEY], LOG_ORDER)
        )

    def stream(self) -> DataFrame:
        return (
            _read_log_stream(self).filter(IS_VALID_ENTRY).drop("changed_by", "old_row")
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        self.states.merge(batch_id, lambda: self._last_states(batch_df))

    def result(self) -> DataFrame:
        return self.states.read().filter("is_live").drop("is_live")

    def _last_states(self, batch_df: DataFrame) -> DataFrame:
        image_expr = f"{parse_row_image('new_row', self.fields)} as image"
        return (
            get_latest_entries(batch_df)
            .selectExpr(
                OPERATION_KEY, *LOG_ORDER, f"{IS_NOT_DELETED} as is_live", image_expr
            )
            .select("*", "image.*")
        )


class LiveDashboard(AuditReplica):
    """Maintains the operation count and latest alert per cleaned centre, replicating only centre and alert time.

    Each batch compares its operations' old and new states and incrementally updates the affected centres. A maximum
    cannot be retracted incrementally, so when a centre loses its latest alert, its operations are rescanned.
    """

    fields = {"centre": "string", ALERT_TIME: "timestamp"}

    def __init__(self, spark: SparkSession, input_dir: str, output_dir: str):
        super().__init__(spark, input_dir, output_dir)
        schema = (
            "centre string, n_operations bigint, last_alert timestamp, batch_id bigint"
        )
        self.figures = self.merged(
            "figures", schema, ["centre"], _latest(["centre"], ["batch_id"])
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_states = self.states.merge(
            batch_id,
            lambda: self._last_states(batch_df).withColumn(
                "centre", clean_text("centre")
            ),
        )
        self.figures.merge(batch_id, lambda: self._corrected(batch_states, batch_id))

    def result(self) -> DataFrame:
        return self.figures.read().filter("n_operations > 0").drop("batch_id")

    def _corrected(self, batch_states: DataFrame, batch_id: int) -> DataFrame:
        old_states = self.states.read(before=batch_id, only=batch_states)
        new_states = last_per_key(
            old_states.unionByName(batch_states), [OPERATION_KEY], LOG_ORDER
        )
        agg_inputs = [
            old_states.filter("is_live").selectExpr(
                "centre", "-1L as n_operations", f"{ALERT_TIME} as lost"
            ),
            new_states.filter("is_live").selectExpr(
                "centre", "1L as n_operations", f"{ALERT_TIME} as gained"
            ),
            self.figures.read(before=batch_id),
        ]
        centres = (
            union_all(agg_inputs)
            .groupBy(F.struct("centre").alias("place"))
            .agg(
                F.expr("sum(n_operations) as n_operations"),
                F.expr("greatest(max(last_alert), max(gained)) as last_alert"),
                F.expr(
                    "(max(lost) = max(last_alert) and (max(gained) >= max(lost)) is not true) is true as is_unsure"
                ),
                F.expr("any(batch_id is null) as is_touched"),
            )
        )
        centres = materialize(centres.filter("is_touched"), "centres")
        stale_centres = centres.filter("is_unsure").drop("last_alert")
        if not stale_centres.isEmpty():
            operations = (
                super().result().select(F.struct("centre").alias("place"), ALERT_TIME)
            )
            alerts = lookup(operations, stale_centres, ["place"], "left_semi").groupBy(
                "place"
            )
            recomputed = stale_centres.join(
                alerts.agg(F.max(ALERT_TIME).alias("last_alert")), "place", "left"
            )
            centres = centres.filter("not is_unsure").unionByName(recomputed)
        return centres.selectExpr(
            "place.centre", "n_operations", "last_alert", f"{batch_id}L as batch_id"
        )


class HourlyChanges(StreamJob):
    """Counts log rows and distinct users per hour and action.

    Each batch merges its counts per hour, action and user into a table, then re-aggregates the affected hours.
    Spark's state store is not used, so no watermark is needed and rows may arrive arbitrarily late.
    """

    _HOUR = ["hour_no", "audit_action"]

    def __init__(self, spark: SparkSession, input_dir: str, output_dir: str):
        super().__init__(spark, input_dir, output_dir)
        counts_schema = "hour_no bigint, audit_action string, n_rows bigint"
        self.users = self.merged(
            "users",
            f"{counts_schema}, user_name string",
            [*self._HOUR, "user_name"],
            self._per_user,
        )
        # Counts increase monotonically, so an hour's latest row across batches is the one with the highest count.
        self.hours = self.merged(
            "hours",
            f"{counts_schema}, n_users bigint",
            self._HOUR,
            _latest(self._HOUR, ["n_rows"]),
        )

    def stream(self) -> DataFrame:
        hour_col = utc.to_epoch_hour("changed_at").alias("hour_no")
        user_col = F.lower("changed_by").alias("user_name")
        return _read_log_stream(self).select(
            hour_col, "audit_action", user_col, F.expr("1L as n_rows")
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        user_counts = self.users.read(
            before=batch_id + 1,
            only=self.users.merge(batch_id, lambda: self._per_user(batch_df)),
        )
        agg_exprs = F.sum("n_rows").alias("n_rows"), F.count("*").alias("n_users")
        self.hours.merge(
            batch_id, lambda: user_counts.groupBy(self._HOUR).agg(*agg_exprs)
        )

    def result(self) -> DataFrame:
        return (
            self.hours.read()
            .select(utc.from_epoch_hour(F.col("hour_no")).alias("hour_start"), "*")
            .drop("hour_no")
        )

    def _per_user(self, counts: DataFrame) -> DataFrame:
        return counts.groupBy(*self._HOUR, "user_name").agg(
            F.sum("n_rows").alias("n_rows")
        )


def stream_apply_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all available edit requests and return the operations, each with the ID of its last applied request."""
    return EditedOperations.run_afresh(spark, data_dir)


def stream_audit_replica(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all available audit entries and return the current state of the operations."""
    return AuditReplica.run_afresh(spark, data_dir)


def stream_live_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dashboard metrics per centre after processing all available audit entries."""
    return LiveDashboard.run_afresh(spark, data_dir)


def stream_hourly_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count audit log rows and distinct users per hour and action."""
    return HourlyChanges.run_afresh(spark, data_dir)


def _read_log_stream(job: StreamJob) -> DataFrame:
    """Read a store's audit log as a stream, including rows from earlier versions of the store."""
    store_dirs = get_log_dirs(job.spark, job.input_dir) or [job.input_dir]
    return union_all(
        job.arrivals(AUDIT_LOG_TABLE, LOG_SCHEMA, store_dir) for store_dir in store_dirs
    )


def _latest(
    keys: Sequence[str], order_by: Sequence[str]
) -> Callable[[DataFrame], DataFrame]:
    return lambda df: last_per_key(df, keys, order_by)
