"""Parse entire CSV files stored in a string column, each with its own header.

Spark's CSV reader requires one schema for all files and tolerates malformed quoting. This module validates and
splits each file with possessive regexes, which run in the JVM in linear time and constant stack space.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from seamark.functions.sql_text import literal, name
from seamark.operators.shape import prevent_filter_pushdown

QUOTED_BODY_PATTERN = r'(?:[^"]++|"")*+'
FIELD_PATTERN = rf'(?:"{QUOTED_BODY_PATTERN}"|[^,"\r\n][^,\r\n]*+)?+'
_RECORD_PATTERN = literal(rf"(?=[^\r\n]){FIELD_PATTERN}(?:,{FIELD_PATTERN})*+")


def parse_headers(files_df: DataFrame, text_col: str = "csv_text") -> DataFrame:
    """Replace `text_col` with `body`, stripped of its byte order mark, and add `header` and `is_readable`.

    A file is unreadable if it is null, has no header, has an unclosed quote, has text after a closing quote or has a
    record with more fields than its header.
    """
    files_df = files_df.selectExpr("*", f"{strip_bom(name(text_col))} as body").drop(
        text_col
    )
    files_df = files_df.selectExpr(
        "*", f"nullif(regexp_extract(body, {_RECORD_PATTERN}, 0), '') as header_line"
    )
    files_df = files_df.selectExpr(
        "*", f"{split_fields('header_line')} as header"
    ).drop("header_line")
    pattern_prefix = literal(rf"\A(?:{FIELD_PATTERN}(?:,{FIELD_PATTERN}){{0,")
    pattern_suffix = literal(r"}+(?:[\r\n]++|\z))*+\z")
    is_readable = f"header is not null and body rlike concat({pattern_prefix}, string(array_size(header) - 1), {pattern_suffix})"
    return prevent_filter_pushdown(
        files_df.selectExpr("*", f"{is_readable} as is_readable"), "is_readable"
    )


def explode_records(
    files_df: DataFrame, keep_exprs: Sequence[str], outer: bool = False
) -> DataFrame:
    """Explode readable files from `parse_headers` into records with `keep_exprs`, a 1-based `record_no` and `fields`.

    If `outer` is true, a file that yields no records still produces one row, with a null `record_no`.
    """
    lines_expr = f"if(is_readable, regexp_extract_all(body, {_RECORD_PATTERN}, 0), null) as lines"
    files_df = files_df.selectExpr(*keep_exprs, lines_expr)
    passthrough_cols = [name(column) for column in files_df.columns[:-1]]
    explode_fn = "posexplode_outer" if outer else "posexplode"
    records_df = files_df.selectExpr(
        *passthrough_cols,
        f"{explode_fn}(slice(lines, 2, array_size(lines))) as (position, record)",
    )
    return records_df.selectExpr(
        *passthrough_cols,
        "position + 1L as record_no",
        f"{split_fields('record')} as fields",
    )


def parse_named_records(
    files_df: DataFrame, keep_exprs: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return records with `fields` and the given string `columns`, which are null if missing from the file or record.

    Column indexes are resolved once per file. Duplicate header names resolve to the first occurrence.
    """
    index_exprs = [
        f"int(array_position(header, {literal(column)})) - 1 as _at_{i}"
        for i, column in enumerate(columns)
    ]
    value_exprs = [
        f"get(fields, _at_{i}) as {name(column)}" for i, column in enumerate(columns)
    ]
    return explode_records(files_df, [*keep_exprs, *index_exprs]).selectExpr(
        *keep_exprs, "record_no", *value_exprs, "fields"
    )


def renamed_header(header: str, renames: Mapping[str, str]) -> str:
    """Build SQL that applies `renames` to a header, skipping any rename whose new name is already present."""
    if not renames:
        return header
    cases = " ".join(
        f"when title = {literal(old)} and not array_contains({header}, {literal(new)}) then {literal(new)}"
        for old, new in renames.items()
    )
    return f"transform({header}, title -> case {cases} else title end)"


def split_fields(record: str) -> str:
    """Build SQL that splits a well-formed record into unquoted fields."""
    raw_fields = f"regexp_extract_all(concat({record}, ','), {literal(rf'\G({FIELD_PATTERN}),')}, 1)"
    unquoted_field = """if(startswith(field, '"'), replace(substring(field, 2, length(field) - 2), '""', '"'), field)"""
    return f"""if(contains({record}, '"'), transform({raw_fields}, field -> {unquoted_field}), split({record}, ','))"""


def strip_bom(text: str) -> str:
    """Build SQL that strips one leading byte order mark (U+FEFF)."""
    return f"if(startswith({text}, '\\uFEFF'), substring({text}, 2), {text})"
