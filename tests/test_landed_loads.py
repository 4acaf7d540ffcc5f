"""Test loads from landed files against Python's CSV reader and the DuckDB reference validation rules."""

from collections import Counter, defaultdict

import pytest

from seamark.domain import duckdb_sql
from seamark.domain.columns import (
    ALERT_TIME,
    END_TIME,
    OPERATION_KEY,
    OPERATIONS,
    PEOPLE,
    SOURCE_COLUMNS,
    SOURCES,
    STATS,
    VESSELS,
)
from seamark.domain.delivery import get_raw_schema
from seamark.functions.text import fold_constant
from seamark.plans.landing import daily_load
from seamark.plans.landing.files import LANDED_TABLE
from seamark.plans.landing.ingest import ingest
from seamark.plans.warehouse import history
from tests.support.tables import Tables, assert_same_rows, write_table, to_dicts
from tests.test_landing import parse, nullify_missing_marker, parse_integer


def cleaned(text):
    return nullify_missing_marker(fold_constant(nullify_missing_marker(text) or ""))


def write_raw_tables(
    files_by_source: dict[str, list[dict]], folder, clean_id
) -> dict[int, dict]:
    """Write each source's records to a raw table and return a mapping from line number to source file."""
    file_by_line = {}
    for source in SOURCES:
        rows = []
        for file in sorted(files_by_source[source], key=lambda file: file["file_id"]):
            header, records = parse(file["csv_text"]) or ([], [])
            for record in records:
                fields = dict(
                    reversed(
                        [
                            (name.replace("_m999", ""), value)
                            for name, value in zip(header, record)
                        ]
                    )
                )
                fields.setdefault(ALERT_TIME, fields.get("date_operation"))
                fields["date_operation"] = fields.get(
                    "date", fields.get("date_operation")
                )
                row = {column: fields.get(column) for column in SOURCE_COLUMNS[source]}
                rows.append(
                    row
                    | {
                        "line_no": len(file_by_line),
                        OPERATION_KEY: parse_integer(clean_id(row[OPERATION_KEY]), 64),
                    }
                )
                file_by_line[len(file_by_line)] = file
        write_table(folder, f"raw_{source}", get_raw_schema(source), rows)
    return file_by_line


def summarise_operations(
    rows_by_source: dict[str, dict[int, list[dict]]], stats_columns: list[str]
):
    for key, (operation, *_) in rows_by_source[OPERATIONS].items():
        stats = rows_by_source[STATS][key][0] if rows_by_source[STATS][key] else {}
        counts = {
            "n_flotteurs": len(rows_by_source[VESSELS][key]),
            "n_people_rows": len(rows_by_source[PEOPLE][key]),
        }
        counts["n_people"] = sum(row["nombre"] for row in rows_by_source[PEOPLE][key])
        yield operation, counts | {
            column: stats.get(column) for column in stats_columns
        }


def compute_expected_daily_rows(tables, folder) -> list[dict]:
    selected_files = {source: {} for source in SOURCES}
    for file in sorted(
        tables.rows(LANDED_TABLE),
        key=lambda file: (-len(file["title"]), file["landed_at"], file["file_id"]),
    ):
        for source in SOURCES:
            if file["csv_text"] is not None and file["title"] in (
                f"{source}.csv",
                f"{source}_validated.csv",
            ):
                selected_files[source][file["landed_at"].date()] = file
    file_by_line = write_raw_tables(
        {source: list(by_day.values()) for source, by_day in selected_files.items()},
        folder,
        cleaned,
    )
    delivery = Tables(tables.spark, folder)
    latest_rows = {}
    n_days = {}
    for source in SOURCES:
        failures = to_dicts(
            delivery.sql(
                f"from {duckdb_sql.select_flat_failures(source)} where rule_name != 'unique'"
            )
        )
        failed_lines, typed_rows = {row["line_no"] for row in failures}, to_dicts(
            delivery.sql(duckdb_sql.select_flat_typed(source))
        )
        key_counts = Counter(
            (file_by_line[row["line_no"]]["file_id"], row[OPERATION_KEY])
            for row in typed_rows
        )
        rows_by_key_and_day = defaultdict(lambda: defaultdict(list))
        for row in typed_rows:
            file = file_by_line[line_no := row.pop("line_no")]
            if line_no not in failed_lines and (
                source in (VESSELS, PEOPLE)
                or key_counts[file["file_id"], row[OPERATION_KEY]] == 1
            ):
                day = file["landed_at"].date()
                rows_by_key_and_day[row[OPERATION_KEY]][day].append(
                    row | {"landing_day": day, "file_id": file["file_id"]}
                )
        latest_rows[source] = defaultdict(
            list,
            {key: by_day[max(by_day)] for key, by_day in rows_by_key_and_day.items()},
        )
        n_days[source] = {
            key: len(by_day) for key, by_day in rows_by_key_and_day.items()
        }
    return [
        row
        | metrics
        | {
            "n_days": n_days[OPERATIONS][row[OPERATION_KEY]],
            "has_stats": bool(latest_rows[STATS][row[OPERATION_KEY]]),
        }
        for row, metrics in summarise_operations(
            latest_rows, ["date_operation", "nombre_personnes_impliquees"]
        )
    ]


def test_daily_load_keeps_latest_day_per_operation(ordinary, tmp_path):
    assert_same_rows(
        ordinary.run(daily_load.load_landed_days),
        compute_expected_daily_rows(ordinary, tmp_path),
    )


def test_yearly_deliveries_are_appended_to_warehouse(small, tmp_path):
    deliveries = {None: small}
    facts = {source: defaultdict(list) for source in SOURCES}
    for year in sorted({file["landed_at"].year for file in small.rows(LANDED_TABLE)}):
        files = [
            file for file in small.rows(LANDED_TABLE) if file["landed_at"].year == year
        ]
        files_by_source = {
            source: [file for file in files if file["title"] == f"{source}.csv"]
            for source in SOURCES
        }
        write_raw_tables(files_by_source, tmp_path / str(year), lambda text: text)
        deliveries[year] = Tables(small.spark, tmp_path / str(year))
    for year, delivery in deliveries.items():
        for source in SOURCES:
            for row in to_dicts(
                delivery.sql(
                    f"from {duckdb_sql.select_conforming(source)} order by line_no"
                )
            ):
                if source == OPERATIONS or row[OPERATION_KEY] in facts[OPERATIONS]:
                    facts[source][row[OPERATION_KEY]].append(
                        row | {"delivery_year": year}
                    )
    output_columns = (
        OPERATION_KEY,
        "delivery_year",
        "centre",
        "evenement",
        ALERT_TIME,
        END_TIME,
    )
    expected = summarise_operations(
        facts, ["date_operation", "phase_journee", "maree_port"]
    )
    expected = [
        {column: row[column] for column in output_columns} | metrics
        for row, metrics in expected
    ]
    assert_same_rows(small.run(history.star_append_deliveries), expected)


@pytest.mark.parametrize(
    "query", [daily_load.load_landed_days, history.star_append_deliveries]
)
def test_empty_input_loads_no_rows(empty, query):
    assert to_dicts(empty.run(query)) == []
