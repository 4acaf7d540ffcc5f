from decimal import Decimal

from seamark.domain.delivery import get_raw_schema
from seamark.plans.quality import (
    consistency,
    custom_rules,
    duckdb_sql,
    integrity,
    profile,
)
from tests.support.cases import parametrize_queries
from tests.support.tables import write_table, to_dicts, to_sorted_tuples


@parametrize_queries(
    duckdb_sql,
    profile.column_profile,
    profile.overlong_values,
    profile.parse_date_columns,
    profile.label_spellings,
    integrity.integrity_report,
    integrity.orphan_lines,
    integrity.dedupe_first_line,
    integrity.duplicate_keys,
    integrity.schema_verdicts_compared,
    consistency.store_violations,
    consistency.stats_reconciliation,
    consistency.calendar_consistency,
    consistency.calendar_key_conflicts,
    custom_rules.custom_rules_lineitem,
)
def test_query_matches_duckdb(assert_matches_everywhere, query, sql):
    assert_matches_everywhere(query, sql)


def test_cardinalities_are_within_five_percent(tables):
    estimates = to_sorted_tuples(tables.run(profile.approx_column_cardinality))
    exact = sorted(
        tuple(row.values()) for row in to_dicts(tables.sql(duckdb_sql.DISTINCT_VALUES))
    )
    assert [row[:3] for row in estimates] == [row[:3] for row in exact]
    for (*_, estimate), (*_, n_distinct) in zip(estimates, exact):
        assert abs(estimate - n_distinct) <= 0.05 * n_distinct


def test_integrity_report_handles_missing_and_unreadable_tables(spark, tmp_path):
    operations = [{"line_no": n, "operation_id": 1} for n in (1, 2)]
    write_table(tmp_path, "raw_operations", get_raw_schema("operations"), operations)
    vessels = [{"line_no": n, "operation_id": 1 if n else None} for n in range(2000)]
    write_table(tmp_path, "raw_flotteurs", get_raw_schema("flotteurs"), vessels)
    (tmp_path / "raw_resultats_humain.parquet").write_text("made up: this is no table")
    assert to_sorted_tuples(integrity.integrity_report(spark, tmp_path)) == [
        ("flotteurs", 2000, 7, "ok", 1, Decimal("0.1")),
        ("operations", 2, 26, "small", None, None),
        ("operations_stats", None, None, "missing", None, None),
        ("resultats_humain", None, None, "unreadable", None, None),
    ]
