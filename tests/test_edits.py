import json
from datetime import UTC, datetime, time

from seamark.domain.audit_log import read_log
from seamark.domain.columns import (
    ALERT_TIME,
    END_TIME,
    OPERATION_FIELDS,
    OPERATIONS,
    PEOPLE,
    SOURCES,
)
from seamark.domain.requests import EDITS_TABLE, read_requests
from seamark.domain.store import AUDIT_LOG_TABLE, read_stored
from seamark.plans.edits import by_action, duckdb_sql, edit_log
from seamark.sources.tables import read_table
from tests.support.cases import parametrize_queries
from tests.support.stops import stopping_before_finishing
from tests.support.tables import assert_same_rows, to_dicts


@parametrize_queries(
    duckdb_sql,
    edit_log.apply_edit_log,
    edit_log.edit_outcomes,
    by_action.apply_inserts,
    by_action.apply_updates,
    by_action.cascade_delete,
)
def test_query_matches_duckdb(assert_matches_everywhere, query, sql):
    assert_matches_everywhere(query, sql)


def replay_edits_sequentially(tables):
    """Yield the expected audit entries by applying edit requests in order to an in-memory store."""
    store = {
        row["operation_id"]: {
            field: value if value == value else None for field, value in row.items()
        }
        for row in tables.rows(OPERATIONS)
    }
    audit_id = max((row["audit_id"] for row in tables.rows(AUDIT_LOG_TABLE)), default=0)
    requests = {
        request["edit_id"]: request for request in tables.rows(EDITS_TABLE)
    }.values()
    for request in sorted(
        requests, key=lambda request: (request["submitted_at"], request["edit_id"])
    ):
        key = request["operation_id"]
        action = request["edit_type"]
        alert_date = request["alert_date"]
        old_row = store.get(key)
        if action not in (("UPDATE", "DELETE") if old_row else ("INSERT",)):
            continue
        alert_time = alert_date and datetime.combine(alert_date, time(), UTC)
        updates = {
            "evenement": request["evenement"],
            "centre": request["centre"],
            ALERT_TIME: alert_time,
        }
        empty_row = {"operation_id": key} | dict.fromkeys(OPERATION_FIELDS)
        store[key] = None if action == "DELETE" else (old_row or empty_row) | updates
        audit_id += 1
        entry = {
            "edit_id": request["edit_id"],
            "audit_id": audit_id,
            "operation_id": key,
            "audit_action": action,
        }
        entry |= {
            "changed_at": request["submitted_at"],
            "changed_by": request["submitted_by"].lower(),
        }
        for prefix, row in (("old", old_row), ("new", store[key])):
            entry[f"{prefix}_row"] = row
            entry |= {
                f"{prefix}_{'alert' if field == ALERT_TIME else field}": row
                and row[field]
                for field in updates
            }
        yield entry


def test_audit_trail_matches_sequential_replay(tables):
    def parse_image(image):
        row = image and json.loads(image)
        return row and row | {
            field: row[field] and datetime.fromisoformat(row[field])
            for field in (ALERT_TIME, END_TIME)
        }

    entries = to_dicts(tables.run(edit_log.edit_audit_trail))
    entries = [
        entry
        | {column: parse_image(entry[column]) for column in ("old_row", "new_row")}
        for entry in entries
    ]
    assert_same_rows(entries, replay_edits_sequentially(tables))


def test_apply_requests_is_idempotent_after_crash_or_redelivery(small, tmp_path):
    spark = small.spark
    requests_df = small.run(read_requests)
    first_dir = tmp_path / "once"
    second_dir = tmp_path / "twice"
    with stopping_before_finishing(PEOPLE):
        edit_log.apply_requests(requests_df, small.folder, first_dir, "january")
    outcomes_df = edit_log.apply_requests(
        requests_df, small.folder, first_dir, "january"
    ).outcomes
    assert read_log(spark, first_dir).count() == len(small.rows(AUDIT_LOG_TABLE)) + len(
        list(replay_edits_sequentially(small))
    )
    assert small.run(read_log).exceptAll(read_log(spark, first_dir)).isEmpty()
    assert_same_rows(
        read_table(spark, first_dir, "refused_requests"),
        outcomes_df.filter("outcome != 'applied'"),
    )

    assert edit_log.apply_requests(
        requests_df, first_dir, second_dir
    ).outcomes.isEmpty()
    for table in (*SOURCES, AUDIT_LOG_TABLE):
        assert_same_rows(
            read_stored(spark, second_dir, table), read_stored(spark, first_dir, table)
        )


def test_rejected_inserts_and_updates_are_recorded(small, tmp_path):
    operations_df = small.run(read_stored)
    requests_df = small.run(read_requests)

    def collect_edit_ids(df):
        return {row["edit_id"] for row in to_dicts(df)} - {None}

    accepted_ids = collect_edit_ids(
        by_action.insert_operations(operations_df, requests_df, tmp_path)
    )
    rejected_ids = collect_edit_ids(
        read_table(small.spark, tmp_path, "refused_requests")
    )
    assert (
        rejected_ids
        == collect_edit_ids(requests_df.filter("edit_type = 'INSERT'")) - accepted_ids
    )

    by_action.update_operations(operations_df, requests_df, tmp_path)
    unmatched_df = requests_df.filter("edit_type = 'UPDATE'").join(
        operations_df, "operation_id", "left_anti"
    )
    assert (
        collect_edit_ids(read_table(small.spark, tmp_path, "refused_requests"))
        == collect_edit_ids(unmatched_df)
        != set()
    )
