"""Test the landed-file jobs, using Python's CSV reader as the reference implementation."""

import csv
import io
import random
import re
from concurrent.futures import ThreadPoolExecutor
from datetime import UTC, datetime
from functools import cache

import pytest

from seamark.domain.columns import (
    FILE_RENAMES,
    OPERATIONS,
    PEOPLE,
    SOURCE_COLUMNS,
    SOURCES,
    VESSELS,
)
from seamark.domain.delivery import read_source
from seamark.functions.text import MISSING_MARKERS, fold_constant
from seamark.plans.landing import duckdb_sql, ingest, records
from seamark.plans.landing.files import LANDED_TABLE, LANDED_SCHEMA, read_landed
from seamark.sources.csv_files import MalformedCsvError, read_csv_as_text
from seamark.sources.tables import read_table
from seamark.streaming.deliveries import stream_landed_vessels
from tests.support.tables import (
    Tables,
    assert_same_rows,
    write_table,
    to_dicts,
    to_sorted_tuples,
)


@pytest.fixture(scope="module")
def garbled(spark, tmp_path_factory):
    """Fuzzed CSV files with header drift and random combinations of values, quotes and line endings."""
    rng = random.Random(3)
    values = [
        "",
        "1",
        "2.0",
        " 3",
        "-1",
        "NA",
        '""',
        '"NA"',
        '"a,""b""\r\n"',
        'x"y',
        "é\\",
        " ",
        '"\n\n"',
    ]
    extra_columns = [
        "date_operation",
        "date",
        "nombre_m999",
        '"nombre"',
        "Centre",
        "",
        '"a,b"',
    ]
    large_csv = "operation_id,pavillon\n" + '7,"a""b"\n' * 20_000
    texts = [(VESSELS, text) for text in (None, "", "\ufeff\n", large_csv)]
    for source in rng.choices(SOURCES, k=600):
        columns = [*SOURCE_COLUMNS[source][:7], *extra_columns]
        header = rng.sample(columns, rng.randint(len(columns) - 3, len(columns)))
        body = [
            rng.choices(values, k=rng.randint(0, len(header)))
            for _ in range(rng.randrange(5))
        ]
        text = "".join(
            ",".join(line) + rng.choice(["\n", "\r\n", "\r", "\n\n"])
            for line in [header, *body]
        )
        offset = rng.randrange(len(text))
        corrupted_texts = [
            text[:offset],
            text[:offset] + rng.choice('",') + text[offset:],
        ]
        texts.append(
            (source, rng.choice([text, "\ufeff" + text, "\n" + text, *corrupted_texts]))
        )
    files = [
        {"file_id": n, "title": f"{source}.csv", "csv_text": text}
        for n, (source, text) in enumerate(texts)
    ]
    folder = tmp_path_factory.mktemp("garbled")
    write_table(
        folder,
        LANDED_TABLE,
        LANDED_SCHEMA,
        (file | {"landed_at": datetime(2024, 1, 1, tzinfo=UTC)} for file in files),
    )
    return Tables(spark, folder)


@pytest.fixture(params=["ordinary", "garbled", "empty"])
def landed(request):
    return request.getfixturevalue(request.param)


def parse(text):
    """Parse CSV text into a header and None-padded records, or return None if it is empty or malformed."""
    file = io.StringIO((text or "").removeprefix("\ufeff"), newline="")
    try:
        header, *rows = filter(None, csv.reader(file, strict=True))
    except (csv.Error, ValueError):
        return None
    if all(len(row) <= len(header) for row in rows):
        return header, [row + [None] * (len(header) - len(row)) for row in rows]


def read_source_records(tables, source):
    """Yield the key (file_id, record_no) and the fields by name for each record in a source's readable files."""
    for file in tables.rows(LANDED_TABLE):
        if file["title"] == f"{source}.csv" and (parsed := parse(file["csv_text"])):
            for record_no, row in enumerate(parsed[1], start=1):
                yield {"file_id": file["file_id"], "record_no": record_no}, dict(
                    reversed([*zip(parsed[0], row)])
                )


def nullify_missing_marker(text):
    return None if text in MISSING_MARKERS else text


def parse_integer(text, bits):
    if text is not None and re.fullmatch(r" *[+-]?[0-9]{1,18}(\.0{1,18})? *", text):
        number = int(text.partition(".")[0])
        return number if -(2 ** (bits - 1)) <= number < 2 ** (bits - 1) else None


def test_manifest_lists_selected_files_per_day(tables):
    tables.assert_matches(ingest.ingest_manifest, duckdb_sql.INGEST_MANIFEST)


def test_ingest_writes_selected_files_as_daily_delivery_partitions(small, tmp_path):
    manifest_df = ingest.ingest(read_landed(small.spark, small.folder), tmp_path)
    expected_df = manifest_df.join(read_landed(small.spark, small.folder), "file_id")
    for selected_file in to_dicts(expected_df):
        partition_dir = (
            tmp_path / "files" / f"landing_day={selected_file['landing_day']}"
        )
        [file] = partition_dir.glob(
            f"source_name={selected_file['source_name']}/part-*"
        )
        assert file.read_bytes() == selected_file["csv_text"].encode() + b"\n"
        if parsed := parse(selected_file["csv_text"]):
            readable_source = (
                partition_dir,
                selected_file["source_name"],
                len(parsed[1]),
            )
    assert read_source(small.spark, *readable_source[:2]).count() == readable_source[2]


def test_read_csv_as_text_matches_reference_parser(garbled, tmp_path):
    def assert_matches_reference(file):
        path = tmp_path / f"{file['file_id']}.csv"
        path.write_bytes(file["csv_text"].encode())
        if not (parsed := parse(file["csv_text"])):
            with pytest.raises(MalformedCsvError):
                read_csv_as_text(garbled.spark, str(path), "line_no")
            return
        header, rows = parsed
        row_dicts = [
            {
                name: value or None
                for name, value in reversed([*zip(header, row)])
                if name
            }
            for row in rows
        ]
        expected = [
            fields | {"line_no": line_no}
            for line_no, fields in enumerate(row_dicts, start=1)
        ]
        assert_same_rows(
            read_csv_as_text(garbled.spark, str(path), "line_no"), expected
        )

    with ThreadPoolExecutor(4) as pool:
        list(pool.map(assert_matches_reference, garbled.rows(LANDED_TABLE)[1:40]))


def test_staging_matches_columns_by_name(landed):
    def to_staged_row(fields):
        fields.setdefault("date_heure_reception_alerte", fields.get("date_operation"))
        return {
            column: fields.get(column) or None for column in SOURCE_COLUMNS[OPERATIONS]
        }

    expected = [
        record_key | to_staged_row(fields)
        for record_key, fields in read_source_records(landed, OPERATIONS)
    ]
    assert_same_rows(landed.run(records.stage_landed_operations), expected)


def test_staging_lists_unreadable_files(garbled, tmp_path):
    records.stage_source(read_landed(garbled.spark, garbled.folder), VESSELS, tmp_path)
    files = [
        file
        for file in garbled.rows(LANDED_TABLE)
        if file["title"] == "flotteurs.csv" and not parse(file["csv_text"])
    ]
    unreadable_df = read_table(garbled.spark, tmp_path, "flotteurs_unreadable").select(
        "file_id"
    )
    assert to_sorted_tuples(unreadable_df) == sorted(
        (file["file_id"],) for file in files
    )


def test_parquet_conversion_reports_counts_per_file(landed):
    expected = []
    for file in landed.rows(LANDED_TABLE):
        if title_match := re.fullmatch(
            rf"({'|'.join(SOURCES)})(_validated)?\.csv", file["title"]
        ):
            parsed = parse(file["csv_text"])
            counts = dict.fromkeys(["n_columns", "n_records", "n_missing"])
            if parsed:
                n_missing = sum(
                    nullify_missing_marker(field) is None
                    for row in parsed[1]
                    for field in row
                )
                counts = {
                    "n_columns": len(parsed[0]),
                    "n_records": len(parsed[1]),
                    "n_missing": n_missing,
                }
            expected.append(
                {
                    "file_id": file["file_id"],
                    "source_name": title_match[1],
                    "is_readable": bool(parsed),
                }
                | counts
            )
    assert_same_rows(landed.run(records.convert_landed_to_parquet), expected)


def test_parquet_conversion_preserves_all_columns(garbled, tmp_path):
    def drop_missing(fields):
        return {
            column: value
            for column, value in fields.items()
            if nullify_missing_marker(value) is not None
        }

    records.convert_to_parquet(read_landed(garbled.spark, garbled.folder), tmp_path)
    written_rows = to_dicts(
        read_table(garbled.spark, tmp_path, PEOPLE).drop("n_values")
    )
    extra_fields = [dict(row.pop("other_columns")) for row in written_rows]
    expected = [
        record_key | drop_missing(fields)
        for record_key, fields in read_source_records(garbled, PEOPLE)
    ]
    assert_same_rows(
        [drop_missing(row | extra) for row, extra in zip(written_rows, extra_fields)],
        expected,
    )


def test_people_files_are_validated_at_record_and_file_level(landed):
    expected = []
    for record_key, fields in read_source_records(landed, PEOPLE):
        row = {
            column: nullify_missing_marker(fields.get(column))
            for column in SOURCE_COLUMNS[PEOPLE]
        }
        bit_widths = {"operation_id": 64, "nombre": 32, "dont_nombre_blesse": 32}
        numbers = {
            column: parse_integer(row[column], bits)
            for column, bits in bit_widths.items()
        }
        is_valid = (
            None not in numbers.values()
            and 0 <= numbers["dont_nombre_blesse"] <= numbers["nombre"]
        )
        verdict = (
            "file_rejected"
            if row.keys() - fields.keys()
            else "valid" if is_valid else "rejected"
        )
        expected.append(record_key | row | numbers | {"verdict": verdict})
    assert_same_rows(landed.run(records.process_landed_people), expected)


def test_header_drift_is_detected_after_applying_known_renames(landed):
    expected = []
    for file in landed.rows(LANDED_TABLE):
        source = file["title"].removesuffix(".csv")
        if source in SOURCES and (parsed := parse(file["csv_text"])):
            actual_columns = {column.replace("_m999", "") for column in parsed[0]}
            for old_name, new_name in FILE_RENAMES[source].items():
                if old_name in actual_columns and new_name not in actual_columns:
                    actual_columns ^= {old_name, new_name}
            expected_columns = {
                "date" if column == "date_operation" else column
                for column in SOURCE_COLUMNS[source]
            }
            for column in actual_columns ^ expected_columns:
                problem = "unexpected" if column in actual_columns else "missing"
                column_key = {"file_id": file["file_id"], "column_name": column}
                expected.append(
                    column_key | {"source_name": source, "problem": problem}
                )
    assert_same_rows(landed.run(ingest.header_drift_report), expected)


def test_vessel_stream_keeps_cleaned_valid_records(landed):
    expected = []
    normalize_cached = cache(fold_constant)
    for record_key, fields in read_source_records(landed, VESSELS):
        raw_values = {
            column: nullify_missing_marker(fields.get(column)) or ""
            for column in SOURCE_COLUMNS[VESSELS]
        }
        row = {
            column: nullify_missing_marker(normalize_cached(text))
            for column, text in raw_values.items()
        }
        operation_id = parse_integer(row["operation_id"], 64)
        sequence_no = row["numero_ordre"]
        if operation_id is not None and re.fullmatch(
            r"[+-]?[0-9]{1,18}(\.[0-9]{1,18})?", sequence_no or "0"
        ):
            expected.append(
                record_key
                | row
                | {
                    "operation_id": operation_id,
                    "numero_ordre": sequence_no and float(sequence_no),
                }
            )
    assert_same_rows(landed.run(stream_landed_vessels), expected)
