import json
import random
import unicodedata
from datetime import UTC, date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from seamark.functions import utc
from seamark.functions.images import (
    is_json_object,
    parse_row_image,
    serialize_row_image,
)
from seamark.functions.parsing import parse_as
from seamark.functions.sql_text import literal, name, without_codegen
from seamark.functions.text import clean_text_columns, normalize_text
from seamark.operators.shape import filter_without_recompute
from tests.support.rough_tables import EDGE_CASE_STRINGS
from tests.support.tables import create_df, to_dicts, to_sorted_tuples

IMAGE_TYPES = {
    "label": "string",
    "size": "double",
    "is_open": "boolean",
    "at": "timestamp",
}
NOON = datetime(2024, 3, 1, 12, tzinfo=UTC)


def evaluate_column(spark, texts, column):
    """Evaluate a column expression and return a mapping from each input string to its result."""
    df = create_df(spark, "text string", zip(texts)).withColumn("value", column)
    return {row["text"]: row["value"] for row in to_dicts(df)}


def test_normalize_text_lowercases_trims_and_removes_accents(spark):
    expected = {
        "  SAUVETAGE ": "sauvetage",
        "Côte d'Émeraude": "cote d'emeraude",
        "\tÇa gîte !\n": "ca gite !",
        "½ ﬁlet…": "12 filet...",
        "cœur Straße 海": "cur strae",
        "NA": "na",
        "": "",
        None: None,
    }
    assert evaluate_column(spark, expected, normalize_text("text")) == expected


def test_normalize_text_matches_unicodedata_and_is_idempotent(spark):
    characters = [chr(code) for code in range(0x20000) if not 0xD800 <= code < 0xE000]
    texts = [
        "".join(characters[start : start + 7]) for start in range(0, len(characters), 7)
    ] + characters[:256]
    ascii_chars = {
        text: filter(str.isascii, unicodedata.normalize("NFKD", text)) for text in texts
    }
    expected = {
        text: "".join(chars).lower().strip() for text, chars in ascii_chars.items()
    }
    assert evaluate_column(spark, texts, normalize_text("text")) == expected
    assert (
        evaluate_column(spark, texts, normalize_text(normalize_text("text")))
        == expected
    )


def test_ascii_folding_expansion_stays_within_length_check_bound():
    for character in (
        chr(code) for code in range(0x110000) if not 0xD800 <= code < 0xE000
    ):
        assert len(
            unicodedata.normalize("NFKD", character).encode("ascii", "ignore")
        ) < 2 * len(character.encode())


def test_clean_text_columns_nullifies_raw_and_normalized_markers_and_skips_other_types(
    spark,
):
    df = create_df(
        spark,
        "id int, text string",
        enumerate(["NA", "na", " NULL ", "None", "none", "海", " É "]),
    )
    assert to_sorted_tuples(clean_text_columns(df)) == list(
        enumerate([None, "na", None, None, "none", None, "e"])
    )


def test_without_codegen_excludes_projection_from_whole_stage_codegen(spark):
    def uses_codegen(expression):
        plan = (
            spark.range(3).selectExpr(expression)._jdf.queryExecution().executedPlan()
        )
        return plan.toString().startswith("*(1) Project")

    assert uses_codegen("id + 1") and not uses_codegen(without_codegen("id + 1"))


def test_filter_does_not_recompute_expensive_column(spark):
    df = filter_without_recompute(
        spark.range(3).selectExpr("sha2(string(id), 256) as costly"), "costly > '6'"
    )
    assert (
        df._jdf.queryExecution().optimizedPlan().toString().count("sha2(") == 1
        and df.count() == 2
    )


@pytest.mark.parametrize(
    ("kind", "readable", "unreadable"),
    [
        (
            "double",
            {"1.5": 1.5, " -3 ": -3.0, "+0.25": 0.25},
            ["1e3", ".5", "5.", "1,5", "NaN", "1d", "1\n", "０"],
        ),
        (
            "int",
            {"3.0": 3, "+7": 7, " 2147483647 ": 2**31 - 1, "0": 0},
            ["1.5", "2147483648", "", " ", "-", ".", "x"],
        ),
        ("smallint", {"-32768": -32768}, ["32768"]),
        ("bigint", {"9007199254740993.00": 2**53 + 1}, ["1234567890123456789"]),
        (
            "decimal(7,4)",
            {"12.34565": Decimal("12.3457"), "-0.00005": Decimal("-0.0001")},
            ["999.99995"],
        ),
        (
            "boolean",
            {"True": True, " on": True, "1": True, "N": False, "OFF": False},
            ["vrai", "1.0", "\ttrue"],
        ),
        (
            "timestamp",
            {
                "2024-03-01": NOON.replace(hour=0),
                "2024-03-01 12:00:00": NOON,
                "2024-03-01t12:00:00.25z": NOON.replace(microsecond=250000),
                " 2024-03-02T02:00:00+14 ": NOON,
                "2024-03-01 08:30:00-03:30": NOON,
            },
            ["2024", "2023-02-29", "01/03/2024", "1899-12-31"]
            + ["2024-03-01 12:00", "2024-03-01 24:00:00", "2024-03-01Z"],
        ),
        (
            "date",
            {
                "2024-03-01 23:30:00-01": date(2024, 3, 2),
                "1969-12-31 12:00:00": date(1969, 12, 31),
            },
            ["2024-3-1"],
        ),
    ],
)
def test_parse_as_converts_valid_text_and_nullifies_invalid_text(
    strained, kind, readable, unreadable
):
    expected = readable | dict.fromkeys([*unreadable, None])
    assert (
        evaluate_column(strained, expected, F.expr(parse_as("text", kind))) == expected
    )


def test_datetime_parts_use_utc_regardless_of_session_time_zone(strained):
    df = create_df(
        strained,
        "at timestamp",
        [(datetime(1969, 12, 31, 23, 59, 59, 500000, tzinfo=UTC),)],
    )
    hour = utc.from_epoch_hour(utc.to_epoch_hour("at"))
    parts_df = df.select(
        utc.to_utc_date("at"), utc.year("at"), hour, F.expr(utc.clock_text("at"))
    )
    expected_hour = datetime(1969, 12, 31, 23, tzinfo=UTC)
    assert to_sorted_tuples(parts_df) == [
        (expected_hour.date(), 1969, expected_hour, "1969-12-31 23:59:59")
    ]
    with pytest.raises(ValueError, match="no time zone"):
        utc.timestamp_literal(datetime(2024, 1, 1))


def test_sql_literals_and_identifiers_escape_special_characters(spark):
    texts = [*EDGE_CASE_STRINGS, "it's", "${env:HOME}"]
    assert (
        spark.sql(f"select array({', '.join(map(literal, texts))})").first()[0] == texts
    )
    assert spark.sql(f"select 1 as {name('a `b`.c')}").columns == ["a `b`.c"]


def test_parse_row_image_nullifies_only_fields_with_mismatched_types(strained):
    values = [
        None,
        3,
        2.5,
        "3",
        True,
        "true",
        "",
        ' "a\\',
        [1],
        {"label": "x"},
        "2024-03-01T13:00:00+01:00",
    ]
    rng = random.Random(1)
    objects = [
        {key: rng.choice(values) for key in rng.sample([*IMAGE_TYPES, "other"], 4)}
        for _ in range(400)
    ]
    texts = [
        json.dumps(fields, separators=rng.choice([(",", ":"), (" , ", " : ")]))
        for fields in objects
    ]
    for text, image in evaluate_column(
        strained, texts, F.expr(parse_row_image("text", IMAGE_TYPES))
    ).items():
        payload = json.loads(text)
        assert image == {
            "label": payload["label"] if type(payload.get("label")) is str else None,
            "size": (
                payload["size"] if type(payload.get("size")) in (int, float) else None
            ),
            "is_open": (
                payload["is_open"] if type(payload.get("is_open")) is bool else None
            ),
            "at": NOON if payload.get("at") == values[-1] else None,
        }


def test_parse_row_image_returns_null_fields_unless_input_is_single_json_object(spark):
    valid = '{"label": "x"}'
    invalid = [
        None,
        "",
        "null",
        "7",
        f"[{valid}]",
        valid[:-1],
        f"{valid} x",
        f"{valid},{valid}",
        "{'label': 'x'}",
    ]
    invalid += [f'{valid},{{"closed":true}}]', '{"label": "x",}', '{"size": NaN}']
    images = evaluate_column(
        spark, invalid, F.expr(parse_row_image("text", IMAGE_TYPES))
    )
    assert images == dict.fromkeys(invalid, dict.fromkeys(IMAGE_TYPES))
    expected = dict.fromkeys(invalid, False) | dict.fromkeys(
        [valid, " {}\n", '{"closed": 1}'], True
    )
    assert evaluate_column(spark, expected, F.expr(is_json_object("text"))) == expected


def test_row_images_round_trip_with_nulls_preserved_and_nan_as_null(strained):
    schema = "label string, size double, is_open boolean, at timestamp"
    rows = [
        (text, 1e-7, False, NOON.replace(microsecond=1)) for text in EDGE_CASE_STRINGS
    ]
    image_expr = f"{serialize_row_image('row', IMAGE_TYPES)} as text"
    serialized_df = (
        create_df(strained, schema, rows)
        .selectExpr("struct(*) as row")
        .selectExpr(image_expr)
    )
    assert to_sorted_tuples(
        serialized_df.selectExpr(
            f"{parse_row_image('text', IMAGE_TYPES)} as row"
        ).select("row.*")
    ) == sorted(rows)
    nulls_df = (
        create_df(strained, schema, [{"size": float("nan")}])
        .selectExpr("struct(*) as row")
        .selectExpr(image_expr)
    )
    assert json.loads(nulls_df.first()[0]) == dict.fromkeys(IMAGE_TYPES)
