"""Test how much data the CSV export and repair merge scan, and how they handle invalid rows."""

from pathlib import Path

from seamark.domain.columns import OPERATION_KEY, OPERATIONS, PEOPLE, VESSELS
from seamark.domain.delivery import get_raw_schema
from seamark.domain.store import read_stored
from seamark.plans.flat import load, repairs, validate
from seamark.sources.csv_files import write_csv
from tests.support.plans import get_executed_plan, watching_counts, watching_writes
from tests.support.tables import write_table, count_scanned_rows, to_sorted_tuples


def write_dirty_delivery(folder: Path) -> Path:
    """Write synthetic raw tables with unparseable values, duplicate and null IDs, and an empty people table."""
    operation_values = enumerate(
        [(1, "0"), (2, "north"), (3, "0"), (3, "1"), (None, None)], start=1
    )
    operations = [
        {"line_no": line_no, OPERATION_KEY: key, "latitude": text, "longitude": "0"}
        for line_no, (key, text) in operation_values
    ]
    vessel_values = enumerate(
        [(3, "1"), (1, "2"), (2, "3"), (1, "fourth"), (None, "")], start=1
    )
    vessels = [
        {"line_no": line_no, OPERATION_KEY: key, "numero_ordre": text}
        for line_no, (key, text) in vessel_values
    ]
    for source, rows in {OPERATIONS: operations, VESSELS: vessels, PEOPLE: []}.items():
        write_table(folder, f"raw_{source}", get_raw_schema(source), rows)
    return folder


def test_each_csv_output_scans_only_its_own_rows(spark, tmp_path, monkeypatch):
    scanned_row_counts = {}

    def write_csv_spy(df, path):
        df.collect()
        scanned_row_counts[Path(path).stem] = count_scanned_rows(df)
        return write_csv(df, path)

    monkeypatch.setattr(validate, "write_csv", write_csv_spy)
    report_df = validate.validate_to_csv(
        spark, write_dirty_delivery(tmp_path / "delivery"), tmp_path / "checked"
    )
    assert to_sorted_tuples(report_df) == [
        (VESSELS, 3, 2, 2),
        (OPERATIONS, 1, 4, 5),
        (PEOPLE, 0, 0, 0),
    ]
    (empty_people_csv,) = (tmp_path / "checked" / f"{PEOPLE}_validated.csv").glob(
        "*.csv"
    )
    assert empty_people_csv.read_text().endswith(",nombre,dont_nombre_blesse\n")
    assert [
        scanned_row_counts[f"{VESSELS}_{suffix}"]
        for suffix in ("validated", "rejected", "reasons")
    ] == [3, 2, 2]


def test_successive_repair_merges_handle_invalid_rows_and_scan_loaded_rows_once(
    strained, tmp_path
):
    store_dir = tmp_path / "store"
    load.load_store(strained, write_dirty_delivery(tmp_path / "delivery"), store_dir)

    def apply_repairs(batch_name, operations_csv, vessels_csv):
        (tmp_path / batch_name).mkdir()
        (tmp_path / batch_name / "operations.csv").write_text(
            f"line_no,operation_id,latitude,longitude\n{operations_csv}"
        )
        (tmp_path / batch_name / "flotteurs.csv").write_text(
            f"line_no,operation_id,numero_ordre\n{vessels_csv}"
        )
        repairs.merge_repairs(strained, tmp_path / batch_name, store_dir)
        return to_sorted_tuples(
            read_stored(strained, store_dir, VESSELS).select(
                "flotteur_id", OPERATION_KEY, "numero_ordre"
            )
        )

    with watching_counts(strained) as counted_dfs, watching_writes() as written_dfs:
        first_result = apply_repairs(
            "first", "2,2,45,0\n3,3,0,0\n4,3,1,0\n5,,0,0\n", "4,1,4\n5,,5\n"
        )
    second_result = apply_repairs(
        "second", "1,1,9,0\n9,2,9,0\n4,3,1,0\n", "1,3,9\n4,1,9\n5,3,5\n"
    )

    assert first_result == [(1, 1, 2), (3, 2, 3), (4, 1, 4)]
    assert second_result == [(1, 1, 2), (2, 3, 1), (3, 2, 3), (4, 1, 4), (5, 3, 5)]
    assert to_sorted_tuples(
        read_stored(strained, store_dir).select(OPERATION_KEY, "latitude")
    ) == [(1, 0), (2, 45), (3, 1)]
    assert not any("Join" in get_executed_plan(df) for df in counted_dfs)
    assert (
        sum(
            any(f"checked/{OPERATIONS}.parquet" in file for file in df.inputFiles())
            for df in written_dfs
        )
        == 1
    )
