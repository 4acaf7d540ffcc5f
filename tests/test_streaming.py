"""Test that streaming results are independent of input order, micro-batch boundaries and restarts."""

import random
import shutil
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from seamark.sources import folders
from seamark.sources.tables import materialize
from seamark.streaming import changes, deliveries, duckdb_sql, links
from seamark.streaming.job import BATCH_BYTES_SETTING
from tests.support.cases import parametrize_queries
from tests.support.tables import Tables, assert_same_rows, to_dicts


@parametrize_queries(
    duckdb_sql,
    deliveries.stream_validate_people,
    deliveries.stream_unique_operations,
    links.stream_link_people,
    links.stream_dimension_upsert,
    changes.stream_apply_edits,
    changes.stream_audit_replica,
    changes.stream_live_dashboard,
    changes.stream_hourly_changes,
)
def test_query_matches_duckdb(assert_matches_everywhere, query, sql):
    assert_matches_everywhere(query, sql)


@pytest.fixture
def in_pieces(spark, rough, tmp_path):
    """Provide a runner that feeds a job three shuffled chunks and returns the results after the second and third.

    Between runs, the second batch's checkpoint commit file is deleted to simulate a crash just before the commit.
    """
    session = spark.newSession()
    session.conf.set(BATCH_BYTES_SETTING, "1")
    session.conf.set("spark.sql.shuffle.partitions", "2")
    input_dir = tmp_path / "inbox"
    output_dir = tmp_path / "output"

    def write_chunk(table, chunk_index):
        arrow_table = rough.arrow(table)
        shuffled_indices = random.Random(4).sample(
            range(arrow_table.num_rows), arrow_table.num_rows
        )
        (input_dir / f"{table}.parquet").mkdir(parents=True, exist_ok=True)
        pq.write_table(
            arrow_table.take(shuffled_indices[chunk_index::3]),
            input_dir / f"{table}.parquet" / f"piece-{chunk_index}.parquet",
        )

    def run_with_restart(job, *streamed_tables):
        for table in streamed_tables:
            write_chunk(table, 0)
            write_chunk(table, 1)
        for table in ("operations", "dim_labels"):
            shutil.copy(Path(rough.folder) / f"{table}.parquet", input_dir)
        intermediate_rows = to_dicts(job(session, input_dir, output_dir).catch_up())
        for commit_file in (output_dir / "progress" / "commits").glob("*1*"):
            commit_file.unlink()
        for table in streamed_tables:
            write_chunk(table, 2)
        return intermediate_rows, to_dicts(
            job(session, input_dir, output_dir).catch_up()
        )

    return run_with_restart


@pytest.mark.parametrize(
    ("job", "streamed", "sql"),
    [
        (
            deliveries.ValidatedPeople,
            ["raw_resultats_humain"],
            duckdb_sql.STREAM_VALIDATE_PEOPLE,
        ),
        (
            links.LinkedPeople,
            ["raw_operations", "raw_resultats_humain"],
            duckdb_sql.STREAM_LINK_PEOPLE,
        ),
        (changes.EditedOperations, ["operation_edits"], duckdb_sql.STREAM_APPLY_EDITS),
        (changes.AuditReplica, ["audit_operations"], duckdb_sql.STREAM_AUDIT_REPLICA),
        (changes.LiveDashboard, ["audit_operations"], duckdb_sql.STREAM_LIVE_DASHBOARD),
        (changes.HourlyChanges, ["audit_operations"], duckdb_sql.STREAM_HOURLY_CHANGES),
    ],
    ids=["validation", "links", "edits", "replica", "dashboard", "hours"],
)
def test_result_is_independent_of_batching_and_restarts(
    in_pieces, rough, job, streamed, sql
):
    assert_same_rows(in_pieces(job, *streamed)[1], rough.sql(sql))


def test_operation_is_withdrawn_when_duplicate_id_arrives(in_pieces, rough, tmp_path):
    _, valid = in_pieces(deliveries.UniqueOperations, "raw_operations")
    assert_same_rows(valid, rough.sql(duckdb_sql.STREAM_UNIQUE_OPERATIONS))
    output_tables = Tables(rough.spark, tmp_path / "output")
    rejected = output_tables.rows("rejected")
    withdrawn = output_tables.rows("withdrawn")
    assert withdrawn
    line_numbers = sorted(row["line_no"] for row in valid + rejected + withdrawn)
    assert line_numbers == sorted(
        row["line_no"] for row in rough.rows("raw_operations")
    )


def test_each_vessel_file_is_appended_once(in_pieces, rough):
    _, records = in_pieces(deliveries.LandedVessels, "landed_files")
    assert_same_rows(records, rough.run(deliveries.stream_landed_vessels))


def test_dimension_upsert_assigns_stable_unique_ids(in_pieces, rough):
    def get_labels_by_id(rows):
        return {(row["dim_name"], row["dim_id"]): row["libelle"] for row in rows}

    intermediate_rows, final_rows = in_pieces(links.VesselDimensions, "raw_flotteurs")
    assert get_labels_by_id(intermediate_rows).items() < get_labels_by_id(
        final_rows
    ).items() and len(get_labels_by_id(final_rows)) == len(final_rows)
    expected = to_dicts(rough.sql(duckdb_sql.STREAM_DIMENSION_UPSERT))
    assert_same_rows(
        *(
            [row | {"dim_id": 0} if row["is_new"] else row for row in rows]
            for rows in (final_rows, expected)
        )
    )


def test_long_stream_uses_no_state_store_removes_temp_files_and_compacts_output(
    spark, small, tmp_path
):
    session = spark.newSession()
    audit_log = small.arrow("audit_operations")
    input_dir = tmp_path / "audit_operations.parquet"
    session.conf.set(BATCH_BYTES_SETTING, "1")
    session.conf.set("spark.sql.shuffle.partitions", "1")
    input_dir.mkdir()
    for chunk_index in range(34):
        pq.write_table(
            audit_log.take(list(range(chunk_index, audit_log.num_rows, 34))),
            input_dir / f"piece-{chunk_index}.parquet",
        )

    class MaterializingJob(changes.HourlyChanges):
        scratch = []

        def process(self, batch_df, batch_id):
            self.scratch += (batch_df := materialize(batch_df, "batch")).inputFiles()
            super().process(batch_df, batch_id)

    hourly_df = MaterializingJob(session, tmp_path, tmp_path / "out").catch_up()
    assert_same_rows(hourly_df, small.sql(duckdb_sql.STREAM_HOURLY_CHANGES))
    assert len(MaterializingJob.scratch) >= 34 and not any(
        folders.exists(spark, file) for file in MaterializingJob.scratch
    )
    assert not (tmp_path / "out" / "progress" / "state").exists()
    assert all(
        len(list(parts_dir.iterdir())) <= 12
        for parts_dir in (tmp_path / "out").glob("*/parts")
    )
