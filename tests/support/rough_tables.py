"""Fuzzed and skewed copies of the test tables. All corrupted text in this module is synthetic test data."""

import json
import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

# Non-nullable columns per table. The first is the table's ID column and is never fuzzed.
NON_NULLABLE_COLUMNS = {
    "raw_operations": ["line_no"],
    "raw_flotteurs": ["line_no"],
    "raw_resultats_humain": ["line_no"],
    "raw_operations_stats": ["line_no"],
    "operations": ["operation_id"],
    "flotteurs": ["flotteur_id"],
    "resultats_humain": ["resultat_humain_id"],
    "operations_stats": ["operation_id"],
    "audit_operations": ["audit_id", "audit_action", "changed_at", "changed_by"],
    "operation_edits": [
        "edit_id",
        "edit_type",
        "operation_id",
        "submitted_at",
        "submitted_by",
    ],
    "dim_labels": ["dim_id", "dim_name", "is_active", "libelle"],
    "landed_files": ["file_id", "landed_at", "title"],
    "documents": ["doc_id"],
    "orders": ["o_orderkey"],
    "lineitem": ["l_partkey", "l_orderkey"],
}

EDGE_CASE_STRINGS = [
    "",
    " ",
    "NA",
    " NULL ",
    "None",
    "none",
    "N/A",
    "#n/a",
    "ＮａＮ",
    "海",
    "\u200b",
    "Œuf ½ ﬁn…",
    "e\u0301te\u0301",
    "a | b",
    'say "hi", twice',
    "back\\slash\\",
    "two\nlines",
    "carriage\rreturn",
    "both\r\nkinds",
    "\tpadded\x1f",
    "# hash",
    "long " * 60,
    "…" * 20,
    "3.0",
    " 7 ",
    "+5",
    "-0",
    "-1",
    "1.5",
    "1e3",
    ".5",
    "5.",
    "０",
    "12",
    "360",
    "32768",
    "2147483648",
    "1234567890123456789",
    "90.00005",
    "-180.00004",
    "999.99995",
    "Infinity",
    "on",
    "OFF",
    " Y ",
    "vrai",
    "2024",
    "2024-02-29",
    "2023-02-29",
    "31/12/2023",
    "1999-12-31 23:30:00-01",
    "2000-01-01t00:30:00.25+01:00",
    "2021-06-01T24:00:00",
    "2021-06-01 10:00:00+14:30",
    "1899-12-31",
    "2100-12-31 23:59:59.999999z",
    "Février",
    "LUNDI",
    "INSERT",
    "DELETE",
    "update",
    "Émile",
    "Cap Brévane",
    " ÎLE SORLÈNE",
    "operations.csv",
    "flotteurs_validated.csv",
]
EDGE_CASE_FLOATS = [
    float("nan"),
    0.0,
    -0.0,
    90.0,
    -180.0,
    180.0,
    90.5,
    1e300,
    -3.25,
    0.08,
]
EDGE_CASE_COUNTS = [0, -1, 13, 2**31 - 1]
EDGE_CASE_IDS = [0, -7, 2**53 + 1, 2**63 - 1, -(2**63)]
EDGE_CASE_TIMESTAMPS = [
    datetime(*day, tzinfo=UTC) + timedelta(microseconds=offset)
    for day in (
        (1969, 12, 31),
        (2020, 1, 1),
        (2023, 1, 1),
        (2024, 1, 1),
        (2024, 4, 1),
        (2024, 6, 30),
        (2024, 10, 1),
    )
    for offset in (-1, 0, 1)
]
EDGE_CASE_JSON_VALUES = [
    None,
    3,
    3.0,
    "3",
    True,
    "true",
    "",
    " x",
    'q"\\',
    [1],
    {"centre": "x"},
    "2024-03-01",
    "2024-13-01",
]


def write_fuzzed_tables(source_dir: Path, target_dir: Path, seed: int = 0) -> Path:
    """Copy the tables, injecting edge-case values and skewing a third of each child table onto one operation."""
    rng = random.Random(seed)
    operation_ids = pq.read_table(source_dir / "operations.parquet")[
        "operation_id"
    ].to_pylist()
    for table_name, non_nullable in NON_NULLABLE_COLUMNS.items():
        table = pq.read_table(source_dir / f"{table_name}.parquet")
        rows = table.to_pylist()
        if table_name == "operation_edits":
            rows = list({row["edit_id"]: row for row in rows}.values())
        for row in rows:
            _inject_key_skew(table_name, row, operation_ids, rng)
            for field in table.schema:
                if field.name != non_nullable[0] and rng.random() < 0.8 / len(
                    table.schema
                ):
                    is_null = field.name not in non_nullable and rng.random() < 0.25
                    row[field.name] = (
                        None if is_null else _fuzz_value(field, row[field.name], rng)
                    )
        if table_name in ("operation_edits", "lineitem"):
            rows += rng.sample(rows, len(rows) // 10)
        if table_name == "dim_labels":
            rows = list(
                {(row["dim_name"], row["libelle"]): row for row in rows}.values()
            )
        rng.shuffle(rows)
        pq.write_table(
            pa.Table.from_pylist(rows, table.schema),
            target_dir / f"{table_name}.parquet",
        )
    return target_dir


def write_empty_tables(source_dir: Path, target_dir: Path) -> Path:
    for table_name in NON_NULLABLE_COLUMNS:
        pq.write_table(
            pq.read_schema(source_dir / f"{table_name}.parquet").empty_table(),
            target_dir / f"{table_name}.parquet",
        )
    return target_dir


def _inject_key_skew(
    table_name: str, row: dict, operation_ids: list[int], rng: random.Random
) -> None:
    random_draw = rng.random()
    if table_name == "operations" and random_draw < 1 / 3:
        row["latitude"], row["longitude"] = (
            47 + rng.random() / 12,
            -3 + rng.random() / 12,
        )
        row["date_heure_reception_alerte"] = datetime(
            2023, 5, 1, *divmod(10 * rng.randrange(9), 60), tzinfo=UTC
        )
    elif table_name == "lineitem" and random_draw < 1 / 3:
        row["l_orderkey"] = 1
    elif (
        "operation_id" in row
        and table_name not in ("operations", "operations_stats")
        and random_draw < 1 / 2
    ):
        hot_key = (
            max(operation_ids)
            if table_name in ("raw_operations", "raw_operations_stats")
            else min(operation_ids)
        )
        if row["operation_id"] != min(operation_ids):
            row["operation_id"] = (
                hot_key
                if random_draw < 1 / 3
                else rng.choice(sorted(operation_ids)[1:20])
            )
    if "numero_immatriculation" in row and rng.random() < 1 / 3:
        row["numero_immatriculation"] = rng.choice(["AB 1", " ab 1"])
    for action_column in {"audit_action", "edit_type"} & row.keys():
        if rng.random() < 0.25:
            row[action_column] = rng.choice(["INSERT", "DELETE"])


def _fuzz_value(field: pa.Field, value, rng: random.Random):
    if field.name in ("old_row", "new_row"):
        return _fuzz_row_image(value or "{}", rng)
    if field.name == "csv_text":
        return (value or "")[: rng.randrange(400)]
    values_by_type = {
        "string": EDGE_CASE_STRINGS,
        "double": EDGE_CASE_FLOATS,
        "int32": EDGE_CASE_COUNTS,
        "int64": EDGE_CASE_IDS,
    }
    return rng.choice(
        EDGE_CASE_TIMESTAMPS
        if pa.types.is_timestamp(field.type)
        else values_by_type.get(str(field.type), [value])
    )


def _fuzz_row_image(row_json: str, rng: random.Random) -> str:
    fields = json.loads(row_json)
    mutated_fields = {
        key: rng.choice(EDGE_CASE_JSON_VALUES) if rng.random() < 0.3 else value
        for key, value in fields.items()
    }
    reformatted_json = json.dumps(
        {key: value for key, value in reversed(fields.items()) if value is not None},
        indent=1,
    )
    malformed_images = [
        "",
        "null",
        "7",
        '"text"',
        "{}",
        f"[{row_json}]",
        row_json[:-1],
        f"{row_json} x",
        f"{row_json},{row_json}",
    ]
    malformed_images.append(row_json.replace('"', "'"))
    return rng.choice(
        [json.dumps(mutated_fields), reformatted_json, rng.choice(malformed_images)]
    )
