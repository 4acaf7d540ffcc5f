from datetime import UTC, datetime

import pytest

from seamark.domain.audit_log import LOG_SCHEMA
from seamark.domain.store import AUDIT_LOG_TABLE
from seamark.plans.audit import checks
from seamark.sources.tables import read_table
from tests.support.tables import Tables, write_table, to_sorted_tuples


def make_timestamp(day):
    return datetime(2024, 1, day, tzinfo=UTC)


@pytest.fixture
def story(spark, tmp_path):
    """Audit log for one operation: insert, no-op update, late-arriving update, delete, update, and second delete."""
    north = '{"centre": "n", "vent_force": 3}'
    north_reformatted = '{"vent_force":3.0,"centre":"n"}'
    south = '{"centre": "s"}'
    entries = [
        (1, "INSERT", 1, None, north),
        (2, "UPDATE", 2, north, north_reformatted),
        (9, "UPDATE", 3, north, south),
        (4, "DELETE", 4, north, None),
        (5, "UPDATE", 5, south, south),
        (6, "DELETE", 5, None, north),
    ]
    columns = ("audit_id", "audit_action", "changed_at", "old_row", "new_row")
    common_fields = {"operation_id": 1, "changed_by": "a"}
    rows = [
        dict(zip(columns, entry))
        | common_fields
        | {"changed_at": make_timestamp(entry[2])}
        for entry in entries
    ]
    write_table(tmp_path, AUDIT_LOG_TABLE, LOG_SCHEMA, rows)
    return Tables(spark, tmp_path)


def test_audit_chain_breaks_ignore_json_formatting(story):
    assert to_sorted_tuples(story.run(checks.audit_chain_breaks)) == [
        (4, 1, 9, "image_gap"),
        (5, 1, 4, "not_live"),
        (6, 1, 5, "image_gap"),
    ]
