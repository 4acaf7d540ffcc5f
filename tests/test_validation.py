from dataclasses import replace

import pytest

from seamark.domain.columns import OPERATIONS, PEOPLE
from seamark.domain.delivery import get_raw_schema
from seamark.domain.schemas import FLAT_SCHEMAS, WAREHOUSE_SCHEMAS
from seamark.operators.rules import Field, ForeignKey, Rule, TableSchema, Unique
from seamark.operators.shape import rename_if_absent, strip_from_names
from seamark.operators.validation import SchemaMismatch, validate_rows, explode_failures
from tests.support.plans import get_executed_plan
from tests.support.tables import create_df, to_sorted_tuples

BOATS_SCHEMA = TableSchema(
    (
        Field("id", "int", required=True),
        Field("crew", "int", low=1, high=9),
        Field("name", max_chars=5),
    ),
    (Rule("even", "crew % 2 = 0", "crew"),),
)


def collect_rejection_reasons(result, key="id"):
    return dict(
        to_sorted_tuples(result.rows.selectExpr(key, "if(is_valid, null, reasons)"))
    )


def test_operations_require_coordinates_recent_alert_and_unique_id(spark):
    valid_values = {
        "latitude": "48.1",
        "longitude": "-4.5",
        "date_heure_reception_alerte": "2024-01-01 12:00:00",
    }
    cases = [
        ({}, None),
        (
            {"date_heure_reception_alerte": "1995-06-01"},
            "date_heure_reception_alerte:year",
        ),
        ({"date_heure_reception_alerte": "yesterday"}, None),
        ({"latitude": "NA", "longitude": "180.1"}, "latitude:required,longitude:range"),
        ({"latitude": "north"}, "latitude:type"),
        ({"operation_id": 100}, "operation_id:unique"),
        (
            {"operation_id": 100, "vent_force": "-1"},
            "operation_id:unique,vent_force:range",
        ),
        ({"operation_id": None}, "operation_id:required"),
        ({"operation_id": None}, "operation_id:required"),
    ]
    rows = [
        {"line_no": i, "operation_id": i} | valid_values | overrides
        for i, (overrides, _) in enumerate(cases)
    ]
    result = validate_rows(
        create_df(spark, get_raw_schema(OPERATIONS), rows), FLAT_SCHEMAS[OPERATIONS]
    )
    assert collect_rejection_reasons(result, "line_no") == {
        i: expected for i, (_, expected) in enumerate(cases)
    }


def test_flat_and_warehouse_schemas_validate_people_differently(spark):
    people = [
        (1, 1, "crew", "safe", "2", "5"),
        (2, 1, "", "NA", "40000", "0"),
        (3, 1, "crew", "safe", "NA", "-1"),
    ]
    people = create_df(spark, get_raw_schema(PEOPLE), people)
    assert collect_rejection_reasons(
        validate_rows(people, FLAT_SCHEMAS[PEOPLE]), "line_no"
    ) == {
        1: "dont_nombre_blesse:injured",
        2: None,
        3: "dont_nombre_blesse:range,nombre:required",
    }
    assert collect_rejection_reasons(
        validate_rows(people, WAREHOUSE_SCHEMAS[PEOPLE]), "line_no"
    ) == {
        1: "dont_nombre_blesse:injured",
        2: "categorie_personne:required,nombre:type",
        3: "dont_nombre_blesse:range,nombre:type",
    }


def test_valid_rows_are_cast_and_rejected_rows_keep_raw_values_and_all_failures(spark):
    rows = [
        ("1", "4.0", "Anna", "a"),
        ("2", "11", "Marianne", "b"),
        (None, "few", None, "c"),
    ]
    result = validate_rows(
        create_df(spark, "id string, crew string, name string, extra string", rows),
        BOATS_SCHEMA,
    )
    assert to_sorted_tuples(result.valid) == [(1, 4, "Anna", "a")]
    assert to_sorted_tuples(result.rejected.drop("reasons")) == [rows[2], rows[1]]
    assert to_sorted_tuples(explode_failures(result.rejected, ["extra"])) == [
        ("b", "crew", "even", "11"),
        ("b", "crew", "range", "11"),
        ("b", "name", "length", "Marianne"),
        ("c", "crew", "type", "few"),
        ("c", "id", "required", None),
    ]


def test_numeric_values_are_cast_only_when_lossless(spark):
    df = create_df(
        spark,
        "id int, crew double, name string",
        [(1, 4.0, ""), (2, 4.5, ""), (3, float("nan"), "")],
    )
    assert collect_rejection_reasons(validate_rows(df, BOATS_SCHEMA)) == {
        1: None,
        2: "crew:type",
        3: None,
    }


def test_missing_column_policy_logs_rejects_or_raises(spark, caplog):
    df = create_df(spark, "id string, crew string", [("1", "2")])
    assert collect_rejection_reasons(validate_rows(df, BOATS_SCHEMA)) == {1: None}
    assert "lacks the declared columns name" in caplog.text
    assert collect_rejection_reasons(
        validate_rows(df, replace(BOATS_SCHEMA, on_missing="reject"))
    ) == {1: "name:missing"}
    with pytest.raises(SchemaMismatch, match="missing columns: name"):
        validate_rows(df, replace(BOATS_SCHEMA, on_missing="raise"))


def test_closed_schema_raises_on_undeclared_columns(spark):
    with pytest.raises(SchemaMismatch, match="undeclared columns: flag"):
        validate_rows(
            create_df(spark, "id string, flag string", []),
            replace(BOATS_SCHEMA, closed=True),
        )


@pytest.mark.parametrize("session", ["spark", "strained"])
def test_enforces_unique_foreign_key_and_cross_table_rules(request, session):
    spark = request.getfixturevalue(session)
    ports_df = create_df(spark, "code string, berths int", [("a", 2), ("b", 99)])
    rules = (
        Unique("taken", ("port", "berth")),
        ForeignKey("port", ports_df, {"port": "code"}),
        Rule("exists", "berth <= berths"),
    )
    schema = TableSchema((), rules)
    duplicate_rows = [(i, "b", 1) for i in range(10, 60)]
    rows = [
        (1, "a", 1),
        (2, "a", 3),
        (3, "a", None),
        (4, "a", None),
        (5, "z", 7),
        (6, None, 1),
        *duplicate_rows,
    ]
    expected = {1: None, 2: "exists", 3: None, 4: None, 5: "port", 6: None} | {
        row[0]: "taken" for row in duplicate_rows
    }
    assert (
        collect_rejection_reasons(
            validate_rows(
                create_df(spark, "id bigint, port string, berth int", rows), schema
            )
        )
        == expected
    )


def test_unique_and_foreign_key_checks_share_one_shuffle_without_broadcast(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    ports_df = create_df(session, "code bigint", [(1,), (2,)])
    schema = TableSchema(
        (),
        (
            Unique("taken", ("berth", "port")),
            ForeignKey("port", ports_df, {"port": "code"}),
        ),
    )
    keys = [
        (1, 1),
        (1, 1),
        (2, 1),
        (1, None),
        (1, None),
        (None, 1),
        (None, 1),
        (9, 1),
        (9, 1),
    ]
    df = create_df(
        session,
        "id bigint, port bigint, berth int",
        [(i, *key) for i, key in enumerate(keys)],
    )
    result = validate_rows(df, schema)
    assert (
        get_executed_plan(result.rows).count("Exchange ")
        == get_executed_plan(result.rows).count("Sort [")
        == 2
    )
    assert (
        list(collect_rejection_reasons(result).values())
        == ["taken"] * 2 + [None] * 5 + ["port,taken"] * 2
    )


def test_unique_check_shuffles_only_candidate_duplicates(strained):
    schema = TableSchema((), (Unique("taken", ("boat",)),))
    boat_ids = [*range(-50, 50), *[7] * 40, 2**63 - 1, 2**63 - 1, None, None]
    result = validate_rows(
        create_df(strained, "id bigint, boat bigint", list(enumerate(boat_ids))), schema
    )
    expected = [
        (i, "taken" if boat_id in (7, 2**63 - 1) else "")
        for i, boat_id in enumerate(boat_ids)
    ]
    assert to_sorted_tuples(result.rows.select("id", "reasons")) == expected
    assert all(
        plan_node in get_executed_plan(result.rows)
        for plan_node in ("Union", "LeftSemi, BuildRight", "LeftAnti, BuildRight")
    )


def test_renames_do_not_create_duplicate_column_names(spark):
    df = create_df(spark, "old int, new int, a_x int, b_x int, b int", [])
    assert rename_if_absent(df, {"old": "new", "b": "c", "absent": "d"}).columns == [
        "old",
        "new",
        "a_x",
        "b_x",
        "c",
    ]
    assert strip_from_names(df, "_x").columns == ["old", "new", "a", "b_x", "b"]
