import csv
from bisect import bisect_left, bisect_right

import pytest
from seamark.domain.columns import OPERATIONS
from seamark.domain.store import read_stored
from seamark.plans.reports import analysis, dashboard, duckdb_sql
from tests.support.tables import (
    assert_same_rows,
    create_df,
    write_table,
    to_dicts,
    to_sorted_tuples,
)


def test_duration_quantiles_are_observed_values_within_rank_tolerance(tables):
    groups = to_dicts(tables.sql(duckdb_sql.SORTED_DURATIONS))
    durations = {
        (row["centre"], row["categorie_evenement"]): row["seconds"] for row in groups
    }
    estimates = to_dicts(tables.run(analysis.approx_duration_quantiles))
    assert len(estimates) == len(durations)
    for row in estimates:
        seconds = durations[row["centre"], row["categorie_evenement"]]
        assert row["n_operations"] == len(seconds)
        for percentile in (50, 90, 99):
            value = row[f"p{percentile}_seconds"]
            ranks = range(
                bisect_left(seconds, value) + 1, bisect_right(seconds, value) + 1
            )
            assert (
                min(abs(rank - percentile / 100 * len(seconds)) for rank in ranks)
                <= len(seconds) / 100 + 1
            )


@pytest.mark.parametrize(
    ("highest", "expected"), [(2**53, 2**53 + 1), (-5, -4), (2**63 - 1, None)]
)
def test_next_operation_id_is_exact_or_null_on_overflow(
    spark, tmp_path, highest, expected
):
    write_table(
        tmp_path,
        OPERATIONS,
        "operation_id bigint",
        [{"operation_id": -9}, {"operation_id": highest}],
    )
    assert dashboard.next_operation_id(spark, tmp_path).first().next_id == expected


def test_picker_label_resolves_to_its_operation(rough):
    operations_df = rough.run(read_stored)
    unmatched_df = create_df(
        rough.spark,
        "picker_label string",
        [("-1 | NaT | a | b | c",), ("no id | here",), (None,)],
    )
    labels_df = (
        rough.run(dashboard.operation_picker).select("picker_label").union(unmatched_df)
    )
    result_df = dashboard.fetch_by_label(labels_df, operations_df)
    assert_same_rows(
        result_df.filter("is_found").select(operations_df.columns), operations_df
    )
    assert to_sorted_tuples(
        result_df.filter("not is_found").select("operation_id")
    ) == [(None,), (None,), (-1,)]


def test_year_filter_is_pushed_down(small, capsys):
    small.run(dashboard.filter_year_centre).explain("formatted")
    assert "GreaterThanOrEqual(date_heure_reception_alerte" in capsys.readouterr().out


def test_small_picker_label_lookup_pushes_down_id_filter(small, capsys):
    labels_df = create_df(
        small.spark, "picker_label string", [("7 | NaT | a | b",), ("9 | NaT | a | b",)]
    )
    dashboard.fetch_by_label(labels_df, small.run(read_stored)).explain("formatted")
    assert "In(operation_id, [7,9])" in capsys.readouterr().out
