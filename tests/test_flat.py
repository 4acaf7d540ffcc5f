import csv
import json
import shutil
from pathlib import Path

import pytest

from seamark.domain.audit_log import read_log
from seamark.domain.columns import OPERATIONS, PEOPLE, SOURCES, STATS, VESSELS
from seamark.domain.delivery import (
    MissingSourceError,
    UnreadableSourceError,
    try_each_source,
)
from seamark.domain.duckdb_sql import select_loadable
from seamark.domain.store import read_stored
from seamark.plans.flat import duckdb_sql, load, merge, normalize, repairs, validate
from seamark.plans.warehouse.load import WarehouseLoad
from seamark.sources.resumable import ResumableOutput
from seamark.sources.tables import read_table, write_table
from tests.support.cases import parametrize_queries
from tests.support.tables import assert_same_rows, to_dicts, to_sorted_tuples


@parametrize_queries(
    duckdb_sql,
    normalize.normalize_delivery,
    normalize.fold_documents,
    validate.validate_delivery,
    validate.validate_operations,
    validate.validate_flotteurs,
    validate.validate_resultats_humain,
    validate.validate_operations_stats,
    validate.rejected_operations,
    validate.reject_reasons,
    load.flat_load,
    load.flat_load_from_csv,
    load.flat_load_restart,
    load.flat_load_flotteurs,
    load.flat_reload_audit,
    load.linked_sample_load,
    merge.merge_delivery,
    merge.merge_delivery_people,
    merge.merge_whole_delivery,
)
def test_query_matches_duckdb(assert_matches_everywhere, query, sql):
    assert_matches_everywhere(query, sql)


@pytest.fixture
def partial_delivery(small, tmp_path):
    """Delivery with intact operations, a corrupt vessels file, a people file missing a column, and no statistics."""
    delivery_dir = tmp_path / "delivery"
    delivery_dir.mkdir()
    shutil.copy(Path(small.folder) / "raw_operations.parquet", delivery_dir)
    (delivery_dir / "raw_flotteurs.parquet").write_text("this is no table")
    people_csv = (
        "operation_id,nombre,dont_nombre_blesse,resultat_humain,note\n1,2,0,,É\n"
    )
    (delivery_dir / "resultats_humain.csv").write_text(people_csv, encoding="utf-8")
    return delivery_dir


def test_load_without_operations_fails_before_writing(spark, tmp_path):
    with pytest.raises(MissingSourceError):
        load.load_store(spark, tmp_path, tmp_path / "store")
    assert not (tmp_path / "store").exists()


def test_validation_tolerates_missing_sources_and_columns(
    spark, partial_delivery, tmp_path, caplog
):
    report = {
        row[0]: row[1:]
        for row in to_sorted_tuples(
            validate.validate(spark, partial_delivery, tmp_path / "out")
        )
    }
    assert report[OPERATIONS][0] > 0 and report[PEOPLE] == (1, 1, 0, 0)
    assert report[VESSELS] == report[STATS] == (None,) * 4
    assert (
        read_table(spark, tmp_path / "out", f"checked/{PEOPLE}").first()["note"] == "e"
    )
    assert to_sorted_tuples(read_table(spark, tmp_path / "out", "input_problems")) == [
        (VESSELS, "unreadable", None),
        (STATS, "missing", None),
        (PEOPLE, "missing_column", "categorie_personne"),
    ]
    for message in (
        "holds no operations_stats",
        "flotteurs could not be processed",
        "columns categorie_personne",
    ):
        assert message in caplog.text


def test_validation_enables_concurrent_writers_and_restores_config(
    spark, partial_delivery, tmp_path, monkeypatch
):
    session = spark.newSession()
    config_key = "spark.sql.maxConcurrentOutputFileWriters"
    writer_limits = []
    session.conf.set(config_key, "0")
    original_write = ResumableOutput.partitioned_table

    def spy_on_write(*args):
        writer_limits.append(int(session.conf.get(config_key)))
        return original_write(*args)

    monkeypatch.setattr(ResumableOutput, "partitioned_table", spy_on_write)
    validate.validate(session, partial_delivery, tmp_path / "out")
    assert min(writer_limits) > 2 and session.conf.get(config_key) == "0"


def test_normalize_skips_missing_and_unreadable_sources(
    spark, partial_delivery, tmp_path
):
    assert list(normalize.normalize(spark, partial_delivery, tmp_path / "out")) == [
        OPERATIONS,
        PEOPLE,
    ]


def test_load_rejects_normalized_delivery_with_unreadable_source(
    spark, partial_delivery, tmp_path
):
    normalize.normalize(spark, partial_delivery, tmp_path / "out")
    problems = to_sorted_tuples(read_table(spark, tmp_path / "out", "input_problems"))
    assert problems == [(VESSELS, "unreadable", None), (STATS, "missing", None)]
    with pytest.raises(UnreadableSourceError):
        load.flat_load(spark, tmp_path / "out")


def test_write_failure_is_not_treated_as_input_error(small, tmp_path):
    (tmp_path / "a file").touch()
    with pytest.raises(Exception, match="a file"):
        try_each_source(
            small.spark,
            small.folder,
            lambda df, source: write_table(df, tmp_path / "a file", source),
        )


def test_row_counts_reconcile_with_mixed_line_endings(small, tmp_path):
    records = small.arrow("raw_operations").drop_columns("line_no").to_pylist()
    with open(tmp_path / "operations.csv", "w", newline="", encoding="utf-8") as file:
        for index, record in enumerate(
            [records[0].keys(), *(record.values() for record in records)]
        ):
            csv.writer(
                file, lineterminator=("\r\n", "\n", "\r")[index // 7 % 3]
            ).writerow(record)
    result = load.load_store(small.spark, tmp_path, tmp_path / "store", children=[])
    assert result.tables[OPERATIONS].count() == small.sql(duckdb_sql.FLAT_LOAD).num_rows
    assert result.tables[OPERATIONS].count() + result.checked[
        OPERATIONS
    ].rejected.count() == len(records)
    warehouse = WarehouseLoad.of_delivery(
        small.spark, tmp_path, tmp_path / "warehouse", [OPERATIONS]
    )
    assert warehouse.fact(OPERATIONS).count() + warehouse.quarantine(
        OPERATIONS
    ).count() == len(records)


def test_merge_repairs_is_idempotent_and_loads_previously_orphaned_rows(
    spark, tmp_path
):
    def write_csv_files(folder, **csv_by_source):
        (tmp_path / folder).mkdir()
        for source, text in csv_by_source.items():
            (tmp_path / folder / f"{source}.csv").write_text(text)
        return tmp_path / folder

    operations_csv = "operation_id,latitude,longitude,vent_force\n1,0,0,100000000000\n2,north,0,\n3,91,0,\n"
    delivery_dir = write_csv_files(
        "delivery",
        operations=operations_csv,
        flotteurs="operation_id,numero_ordre\n2,1\n1,1\n1,second\n3,1\n",
    )
    store_dir = tmp_path / "store"
    repaired_csv = (
        "line_no,operation_id,latitude,longitude\n2,2,45,0\n3,3,92,0\n9,1,5,5\n"
    )
    repairs_dir = write_csv_files(
        "repaired",
        operations=repaired_csv,
        flotteurs="line_no,operation_id,numero_ordre\n3,1,2\n",
    )

    report_df = validate.validate_to_csv(spark, delivery_dir, tmp_path / "checked")
    assert to_sorted_tuples(report_df) == [(VESSELS, 3, 1, 1), (OPERATIONS, 1, 2, 2)]
    load.load_store(spark, tmp_path / "checked", store_dir)
    for _ in range(2):
        repairs.merge_repairs(spark, repairs_dir, store_dir)
        assert to_sorted_tuples(
            read_stored(spark, store_dir).select("latitude", "vent_force")
        ) == [(0, 1e11), (45, None)]
        vessels_df = read_stored(spark, store_dir, VESSELS).select(
            "flotteur_id", "operation_id", "numero_ordre"
        )
        assert to_sorted_tuples(vessels_df) == [(1, 1, 1), (2, 2, 1), (4, 1, 2)]
        assert to_sorted_tuples(
            read_log(spark, store_dir).select("audit_id", "operation_id")
        ) == [(1, 1), (2, 2)]
    (reasons_path,) = store_dir.glob("repairs/*/*/rejects/operations_reasons.parquet")
    reasons = to_sorted_tuples(spark.read.parquet(str(reasons_path)))
    assert reasons == [
        (3, "latitude", "range", "92"),
        (9, "operation_id", "unique", "1"),
    ]


def test_normalize_is_idempotent(rough, tmp_path):
    first_pass = normalize.normalize(rough.spark, rough.folder, tmp_path / "once")
    second_pass = normalize.normalize(
        rough.spark, tmp_path / "once", tmp_path / "twice"
    )
    assert "date" in first_pass[STATS].columns
    for source in SOURCES:
        assert_same_rows(second_pass[source], first_pass[source])


def test_sample_limits_rows_per_table_and_has_no_orphans(small, tmp_path):
    sample = to_dicts(
        load.load_sample(
            small.spark, small.folder, tmp_path, n_operations=20, n_children=15
        )
    )
    ids = {
        source: [row["operation_id"] for row in sample if row["source_name"] == source]
        for source in SOURCES
    }
    assert [len(ids[source]) for source in SOURCES] == [20, 15, 15, 15]
    assert {row["operation_id"] for row in sample} == set(ids[OPERATIONS])
    assert read_stored(small.spark, tmp_path, PEOPLE).count() == 15
