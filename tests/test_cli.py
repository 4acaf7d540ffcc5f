import pytest

from seamark import cli
from seamark.sources.database import DatabaseError
from seamark.streaming.changes import AuditReplica
from tests.support.tables import Tables, assert_same_rows


def test_load_edit_and_merge_preserve_referential_and_audit_log_integrity(
    small, tmp_path, capsys
):
    loaded_dir, edited_dir, merged_dir = (
        str(tmp_path / name) for name in ("loaded", "edited", "merged")
    )
    cli.main(["load", small.folder, loaded_dir, "--run-id", "first"])
    assert "operations_stats" in capsys.readouterr().out
    cli.main(["edit", small.folder, loaded_dir, edited_dir])
    assert "applied" in capsys.readouterr().out
    cli.main(["merge", small.folder, edited_dir, merged_dir])
    for report in ("audit_row_checks", "store_violations"):
        cli.main(["report", report, merged_dir, "--output-dir", str(tmp_path)])
    reports = Tables(small.spark, tmp_path)
    assert reports.rows("audit_row_checks") == []
    assert {row["rule_name"] for row in reports.rows("store_violations")} <= {"length"}
    audit_ids = [
        row["audit_id"]
        for row in Tables(small.spark, merged_dir).rows("audit_operations")
    ]
    assert len(set(audit_ids)) == len(audit_ids)

    cli.main(["stream", "replica", loaded_dir, str(tmp_path / "replica")])
    replica_df = AuditReplica(small.spark, loaded_dir, tmp_path / "replica").result()
    assert_same_rows(
        replica_df.drop("audit_id", "changed_at"),
        Tables(small.spark, loaded_dir).rows("operations"),
    )


@pytest.mark.parametrize(
    ("command", "shown"),
    [
        ("ingest", "n_found"),
        ("convert", "n_missing"),
        ("normalize", "n_rows"),
        ("export", "audit_operations"),
    ],
)
def test_command_writes_output_and_prints_summary(
    small, tmp_path, capsys, command, shown
):
    cli.main([command, small.folder, str(tmp_path)])
    assert shown in capsys.readouterr().out and any(tmp_path.iterdir())


def test_publish_requires_jdbc_url(small):
    with pytest.raises(DatabaseError, match="spark.seamark.jdbc.url"):
        cli.main(["publish", small.folder])


def test_unknown_report_exits_and_lists_available_reports(capsys):
    with pytest.raises(SystemExit):
        cli.main(["report", "weather", "anywhere"])
    assert "centre_share" in capsys.readouterr().err
