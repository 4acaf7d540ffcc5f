"""Validate source lines and transform them into fact rows.

A single join on the operation key flags lines whose id is orphaned, already loaded or duplicated. One pass then casts
and validates the lines and writes them partitioned by `cause`. Only the few schema-valid lines with duplicate ids need
a second pass, to keep the first per id. Every input line becomes exactly one fact row or one rejected line.
"""

from dataclasses import replace
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seamark.domain.columns import (
    CALENDAR_ATTRIBUTES,
    CALENDAR_KEY,
    OPERATION_KEY,
    LINE_NO,
    PEOPLE,
    STATS,
    VESSELS,
)
from seamark.domain.dimensions import DIMENSIONS
from seamark.domain.schemas import WAREHOUSE_SCHEMAS
from seamark.functions.sql_text import name, struct
from seamark.operators.dedupe import flag_duplicates
from seamark.operators.dimensions import encode_labels
from seamark.operators.joins import lookup
from seamark.operators.ordering import ids_from_position
from seamark.operators.rules import Rule
from seamark.operators.shape import union_labelled
from seamark.operators.validation import validate_rows
from seamark.plans.warehouse.dimensions import TIME_ID_SQL
from seamark.sources.folders import new_scratch_folder
from seamark.sources.tables import write_table

# Surrogate key column of each fact table that has multiple rows per operation.
FACT_ROW_IDS = {VESSELS: "flotteur_id", PEOPLE: "row_id"}

# Fails for orphaned, already loaded or duplicated ids. Its name has no column prefix, so `bad_columns` ignores it.
_INTEGRITY_RULE = Rule("standing", "_standing is null")

_BAD_COLUMNS_SQL = "nullif(array_join(sort_array(array_distinct(regexp_extract_all(reasons, '([^,:]+):'))), ','), '')"


class SplitLines(NamedTuple):
    """Accepted lines with typed values, and rejected lines with their raw values, `cause` and `bad_columns`."""

    accepted: DataFrame
    refused: DataFrame


def fact_types(source: str) -> dict[str, str]:
    """Return the column names and data types of a source's fact table."""
    types = (
        {"temps_id": "bigint", LINE_NO: "bigint"}
        if source == STATS
        else {LINE_NO: "bigint"}
    )
    for column, dtype in WAREHOUSE_SCHEMAS[source].types.items():
        if column in DIMENSIONS[source]:
            types[f"{column}_id"] = "bigint"
        elif column not in (*CALENDAR_KEY, *CALENDAR_ATTRIBUTES):
            types[column] = dtype
    return types | ({FACT_ROW_IDS[source]: "bigint"} if source in FACT_ROW_IDS else {})


def validate_fact_lines(
    lines: DataFrame, source: str, parent_keys: DataFrame | None, existing: DataFrame
) -> DataFrame:
    """Return each line's `cause`, its typed values unless rejected, and the raw `line` if it fails any check.

    `parent_keys` holds the loaded operation ids, for a child source. `existing` holds the fact rows already loaded.
    """
    keys, conditions = {"lines": lines}, {}
    if parent_keys is not None:
        keys["parents"], conditions["orphan"] = (
            parent_keys,
            "count_if(part = 'parents') = 0",
        )
    if source not in FACT_ROW_IDS:
        keys["earlier"], conditions["duplicate"] = (
            existing,
            "count_if(part = 'earlier') > 0",
        )
        conditions["contested"] = "count_if(part = 'lines') > 1"
    violation_sql = f"case {' '.join(f'when {condition} then {cause!r}' for cause, condition in conditions.items())} end"
    keys = union_labelled(
        {origin: df.select(OPERATION_KEY) for origin, df in keys.items()}, "part"
    ).groupBy(OPERATION_KEY)
    key_violations = keys.agg(
        F.expr(f"if(any(part = 'lines'), {violation_sql}, null) as _standing")
    ).dropna()

    flagged = lookup(
        lines, key_violations, [OPERATION_KEY], like=lines, expect_few=True
    )

    # Validation keeps the raw text only for columns it casts. The others need copies to preserve empty strings.
    schema = WAREHOUSE_SCHEMAS[source]
    copy_columns = {column: name(f"_copy_{column}") for column in lines.columns}
    copy_exprs = (
        f"{name(column)} as {alias}" for column, alias in copy_columns.items()
    )
    flagged = flagged.selectExpr(
        LINE_NO, *schema.present_in(lines), "_standing", *copy_exprs
    )
    validated = validate_rows(
        flagged, replace(schema, rules=(*schema.rules, _INTEGRITY_RULE))
    ).rows
    cast_columns = validated.schema["delivered"].dataType.names
    raw_line_sql = struct(
        copy_columns
        | {
            column: f"delivered.{name(column)}"
            for column in copy_columns
            if column in cast_columns
        }
    )

    cause_sql = f"if(reasons in ('', '{_INTEGRITY_RULE.name}'), coalesce(_standing, 'none'), 'schema')"
    typed_columns = [
        LINE_NO,
        *(column for column in schema.types if column not in CALENDAR_ATTRIBUTES),
    ]
    return validated.selectExpr(
        *typed_columns,
        "reasons",
        f"if(is_valid, null, {raw_line_sql}) as line",
        f"{cause_sql} as cause",
    )


def split_fact_lines(
    lines: DataFrame,
    source: str,
    parent_keys: DataFrame | None,
    existing: DataFrame,
    for_facts: bool = True,
) -> SplitLines:
    """Validate lines once and split them into accepted and rejected (cause `schema`, `orphan` or `duplicate`).

    If `for_facts` is false, accepted lines keep only their line number and operation id.
    """
    validated = validate_fact_lines(lines, source, parent_keys, existing)
    if not for_facts:
        validated = validated.select(LINE_NO, OPERATION_KEY, "reasons", "line", "cause")
    validated = write_table(
        validated,
        new_scratch_folder(lines.sparkSession),
        source,
        partition_by=["cause"],
    )
    if source not in FACT_ROW_IDS:
        duplicates = validated.filter("cause = 'contested'")
        resolved = flag_duplicates(
            duplicates, OPERATION_KEY, LINE_NO, "is_repeat", among=duplicates
        )
        resolved = resolved.withColumn(
            "cause", F.expr("if(is_repeat, 'duplicate', 'none')")
        ).drop("is_repeat")
        validated = validated.filter("cause != 'contested'").unionByName(resolved)
    return SplitLines(
        validated.filter("cause = 'none'").drop("reasons", "line", "cause"),
        validated.filter("cause != 'none'").selectExpr(
            "line.*", "cause", f"{_BAD_COLUMNS_SQL} as bad_columns"
        ),
    )


def build_fact_rows(
    accepted: DataFrame,
    source: str,
    labels: DataFrame,
    lines: DataFrame,
    id_offset: int,
) -> DataFrame:
    """Map the accepted lines' labels and calendar values to dimension keys, and add surrogate keys above `id_offset`."""
    if source == STATS:
        accepted = accepted.selectExpr(TIME_ID_SQL, "*")
    if source in FACT_ROW_IDS:
        accepted = ids_from_position(
            accepted, LINE_NO, FACT_ROW_IDS[source], like=lines, after=id_offset
        )
    return encode_labels(accepted, labels, DIMENSIONS[source], like=lines)
