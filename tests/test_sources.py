import csv
import random
from datetime import UTC, datetime

import pytest
from pyspark.sql import functions as F

from seamark.domain.columns import ALERT_TIME, OPERATIONS, STATS
from seamark.domain.delivery import MissingSourceError, read_source
from seamark.operators.shape import text_columns
from seamark.operators.sizing import MIN_SLICE_SETTING
from seamark.sources import folders
from seamark.sources.batches import AppendOnlyTable, MergeOnReadTable
from seamark.sources.csv_files import MalformedCsvError, read_csv_as_text, write_csv
from seamark.sources.database import Database, DatabaseError, embedded_database_url
from seamark.sources.resumable import ResumableOutput
from tests.support.plans import get_executed_plan, watching_writes
from tests.support.rough_tables import EDGE_CASE_STRINGS
from tests.support.tables import (
    assert_same_rows,
    create_df,
    to_dicts,
    count_scanned_rows,
    to_sorted_tuples,
)


def generate_csv_special_text(rng: random.Random) -> str:
    """Generate a random string from characters that need special handling in CSV."""
    return "".join(rng.choices(",\"\\\n\r \t#'aé\ufeff\x00", k=rng.randint(1, 6)))


def test_csv_round_trip_preserves_values(strained, tmp_path):
    rng = random.Random(2)
    texts = [text for text in EDGE_CASE_STRINGS if text] + [
        generate_csv_special_text(rng) for _ in range(3000)
    ]
    timestamps = [
        datetime(year, 3, 1, 1, 2, 3, 456789, tzinfo=UTC)
        for year in (1, 1582, 1899, 1969, 2024, 9999)
    ]
    numbers = [0.1 + 0.2, 1e300, -0.0, float("inf"), float("-inf"), None]
    data = [
        (text, rng.choice(numbers), rng.choice(timestamps), rng.choice([*texts, None]))
        for text in texts
    ]
    data = create_df(
        strained, "first string, number double, at timestamp, last string", data
    )
    assert_same_rows(write_csv(data, str(tmp_path / "rows.csv")), data)


@pytest.mark.parametrize("line_end", ["\n", "\r\n", "\r"])
def test_csv_records_are_numbered_by_file_name_and_position(spark, tmp_path, line_end):
    texts = [f'{i}, "quoted"\nback\\slash ' for i in range(60)]
    for file_name, chunk in {
        "a.csv": texts[:5],
        "b.csv": texts[5:50],
        "c.csv": [],
        "d.csv": texts[50:],
    }.items():
        with open(tmp_path / file_name, "w", newline="", encoding="utf-8-sig") as file:
            csv.writer(file, lineterminator=line_end).writerows(zip(["text", *chunk]))
    result_df = read_csv_as_text(spark, str(tmp_path), "line_no").select(
        "line_no", "text"
    )
    assert to_sorted_tuples(result_df) == list(enumerate(texts, start=1))


@pytest.mark.parametrize("line_end", ["\n", "\r\n", "\r"])
def test_large_multiline_csv_is_parsed_correctly_across_splits(
    spark, tmp_path, line_end
):
    session = spark.newSession()
    session.conf.set(MIN_SLICE_SETTING, "50")
    session.conf.set("spark.sql.files.maxPartitionBytes", "3000")
    rng = random.Random(8)
    records = [
        (generate_csv_special_text(rng), generate_csv_special_text(rng))
        for _ in range(1500)
    ]
    for file_name, chunk in {"a.csv": records[:100], "b.csv": records[100:]}.items():
        with open(tmp_path / file_name, "w", newline="", encoding="utf-8-sig") as file:
            csv.writer(file, lineterminator=line_end).writerows(
                [("one", "other"), *chunk, ()]
            )
            file.write('a 5" gun,last')
    expected = [
        *records[:100],
        ('a 5" gun', "last"),
        *records[100:],
        ('a 5" gun', "last"),
    ]
    actual = to_sorted_tuples(read_csv_as_text(session, str(tmp_path), "line_no"))
    assert actual == [
        (line_no, *record) for line_no, record in enumerate(expected, start=1)
    ]


def test_long_multiline_record_is_read_without_windowing_text_columns(spark, tmp_path):
    records = [
        (line_no, "long\n" * 5000 if line_no == 7 else f"{line_no}, quoted")
        for line_no in range(1, 500)
    ]
    with open(tmp_path / "a.csv", "w", newline="") as file:
        csv.writer(file).writerows(
            [
                ("line_no", "text"),
                *records,
                *((line_no, "plain") for line_no in range(500, 5000)),
            ]
        )
    with watching_writes() as written_dfs:
        actual = to_sorted_tuples(read_csv_as_text(spark, str(tmp_path), "line_no"))
    assert actual == records + [(line_no, "plain") for line_no in range(500, 5000)]
    assert {
        "Window" in get_executed_plan(df) for df in written_dfs if text_columns(df)
    } == {False}


def test_csv_reader_accepts_mixed_line_endings_and_keeps_first_duplicate_column(
    spark, tmp_path
):
    (tmp_path / "a b.csv").write_bytes(
        b'\ra,b,a\r\n1,"x\ry",9\n\n2\r3,"\r\n\n"\r\r\n4,'
    )
    result_df = read_csv_as_text(spark, str(tmp_path / "a b.csv"), "line_no")
    assert result_df.columns == ["line_no", "a", "b"]
    assert to_sorted_tuples(result_df) == [
        (1, "1", "x\ry"),
        (2, "2", None),
        (3, "3", "\r\n\n"),
        (4, "4", None),
    ]


# Intentionally malformed CSV files.
@pytest.mark.parametrize(
    ("text", "problem"),
    [
        ('a,b\n1,2\n3,"cut off\n4,5\n', "record 2 of .* leaves a quote open"),
        ('a,b\n"1"x,2\n', "record 1 of .* has text after a closing quote"),
        ("a,b\n1,2\n1,2,3\n", "record 2 of .* has more fields than the header"),
        ('a,b\n1,"' + "long\n" * 30 + '"\n', "record 1 of .* is too long"),
        ("\n\n", "no header"),
    ],
    ids=["open quote", "text after quote", "extra field", "runaway record", "blank"],
)
def test_malformed_csv_error_identifies_invalid_record(spark, tmp_path, text, problem):
    (tmp_path / "a.csv").write_text(text)
    with pytest.raises(MalformedCsvError, match=problem):
        read_csv_as_text(spark, str(tmp_path), "line_no", max_record_bytes=100)


def test_read_source_preserves_raw_text_of_unparseable_id(spark, tmp_path):
    (tmp_path / "operations.csv").write_text(f"operation_id\nabc\n{2**63 - 1}\n")
    assert to_sorted_tuples(read_source(spark, tmp_path, OPERATIONS)) == [
        (1, None, "abc"),
        (2, 2**63 - 1, None),
    ]


def test_read_source_treats_column_names_as_case_sensitive(spark, tmp_path):
    (tmp_path / "operations.csv").write_text(
        "Centre,centre,operation_id\nother,own,1\n"
    )
    assert to_sorted_tuples(
        read_source(spark, tmp_path, OPERATIONS).select("centre", "Centre_1")
    ) == [("own", "other")]


def test_read_source_resolves_file_aliases_and_renames_legacy_columns(spark, tmp_path):
    (tmp_path / "operations_validated.csv").write_text(
        "cross_m999,date_operation,operation_id\nEst,2024-01-01,7.0\n"
    )
    (tmp_path / "operations_stats.csv").write_text(
        "date,nombre_personnes_decedees_naturellement_sans_clandestins\n"
    )
    assert to_dicts(read_source(spark, tmp_path, OPERATIONS)) == [
        {"line_no": 1, "centre": "Est", ALERT_TIME: "2024-01-01", "operation_id": 7}
    ]
    assert read_source(spark, tmp_path, STATS).columns == [
        "line_no",
        "date_operation",
        "nombre_sans_clan_deces_nat",
        "operation_id",
    ]
    (tmp_path / "operations.csv").write_text("operation_id\n8\n")
    assert to_sorted_tuples(read_source(spark, tmp_path, OPERATIONS)) == [(1, 8)]
    with pytest.raises(MissingSourceError):
        read_source(spark, tmp_path, "flotteurs")


def test_run_folders_are_unique_and_under_shared_folder(spark):
    first = folders.new_run_folder(spark, "trial")
    second = folders.new_run_folder(spark, "trial")
    shared_dir = (
        spark.conf.get(folders.SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert first != second and first.startswith(shared_dir)


def test_table_is_complete_only_for_the_load_that_last_wrote_it(spark, tmp_path):
    first = ResumableOutput(spark, tmp_path, "first")
    second = ResumableOutput(spark, tmp_path, "second")
    assert first.table("rows", lambda: spark.range(1)).count() == 1
    assert first.table("rows", lambda: spark.range(2)).count() == 1
    assert second.table("rows", lambda: spark.range(3)).count() == 3
    assert not first.has_table("rows")
    with pytest.raises(ValueError, match="load id"):
        ResumableOutput(spark, tmp_path, "../elsewhere")


def test_claimed_folder_can_only_be_resumed_with_same_load_id(spark, tmp_path):
    ResumableOutput(spark, tmp_path / "new", "first").claim()
    ResumableOutput(spark, tmp_path / "new", "first").claim()
    with pytest.raises(FileExistsError):
        ResumableOutput(spark, tmp_path / "new", "second").claim()


def test_append_only_table_is_idempotent_and_ignores_uncommitted_batches(
    spark, tmp_path
):
    table = AppendOnlyTable(spark, str(tmp_path), "id bigint")
    table.add(0, lambda: spark.range(2))
    table.add(0, lambda: spark.range(5))
    table.add(1, lambda: spark.range(7, 8))
    (tmp_path / "batch=1" / "_SUCCESS").unlink()
    assert to_sorted_tuples(table.read()) == [(0,), (1,)]
    table.add(1, lambda: spark.range(9, 10))
    assert to_sorted_tuples(table.read()) == [(0,), (1,), (9,)]


def test_merge_on_read_table_is_consistent_across_compactions(spark, tmp_path):
    def sum_by_id(df):
        return df.groupBy("id").agg(F.sum("n").alias("n"))

    table = MergeOnReadTable(
        spark, str(tmp_path), "id bigint, n bigint", ["id"], sum_by_id, fan_in=2
    )
    for batch_id in (0, 1, 2, 2, 3, 4):
        table.merge(
            batch_id,
            lambda: create_df(spark, "id bigint, n bigint", [(batch_id, 1), (9, 1)]),
        )
    assert to_sorted_tuples(table.read()) == [
        (0, 1),
        (1, 1),
        (2, 1),
        (3, 1),
        (4, 1),
        (9, 5),
    ]
    assert to_sorted_tuples(table.read(before=4, only=spark.range(2, 10))) == [
        (2, 1),
        (3, 1),
        (9, 4),
    ]


def test_merge_on_read_point_lookup_scans_one_page_after_many_batches(spark, tmp_path):
    table = MergeOnReadTable(
        spark, str(tmp_path), "id bigint", ["id"], lambda df: df.distinct(), fan_in=6
    )
    for batch_id in range(36):
        table.merge(batch_id, lambda: spark.range(batch_id, 360_000, 36, 1))
    table.merge(36, lambda: spark.range(0))
    result_df = table.read(before=36, only=spark.range(123_456, 123_457))
    assert result_df.collect() == [(123_456,)] and count_scanned_rows(result_df) <= 2000


@pytest.mark.parametrize(
    "url", [None, "jdbc:nothing:here", "jdbc:derby:memory:never_created"]
)
def test_missing_or_invalid_database_url_fails_fast(spark, url):
    embedded_database_url(spark, "quiet log")
    with pytest.raises(DatabaseError):
        Database(spark, url)


def test_rows_are_written_once_without_truncation_when_task_retries_after_commit(
    spark, monkeypatch, caplog
):
    database = Database(spark, embedded_database_url(spark, "replacing"))
    rows = [(1, "é" * 70_000, float("nan")), (2, None, 1.5), (3, "", float("inf"))]
    df = create_df(spark, "id bigint, text string, number double", rows)
    original_insert = Database._insert

    def insert_subset_twice(self, table, missing_df):
        monkeypatch.undo()
        for _ in range(2):
            original_insert(self, table, missing_df.filter("id = 1"))

    database.create_table("notes", df, "id")
    monkeypatch.setattr(Database, "_insert", insert_subset_twice)
    database.add_missing("notes", df, "id")
    assert to_sorted_tuples(database.read("notes", "id")) == [
        (1, "é" * 70_000, None),
        (2, None, 1.5),
        (3, "", None),
    ]
    assert "notes.number: 1 infinite values" in caplog.text
