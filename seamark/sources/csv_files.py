"""Read and write CSV files with a header and RFC 4180 quoting: quotes are doubled and backslashes are literal."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seamark.functions.sql_text import literal, name, without_codegen
from seamark.operators.joins import lookup, without_parent
from seamark.operators.ordering import KeyOrder, number_rows
from seamark.operators.shape import nan_to_null
from seamark.sources import folders
from seamark.sources.csv_text import FIELD_PATTERN, QUOTED_BODY_PATTERN, split_fields
from seamark.sources.tables import materialize

MAX_RECORD_BYTES = 256 * 1024**2

_DIALECT = {"escape": '"', "timeZone": "UTC"}
_WRITE_OPTIONS = {
    **_DIALECT,
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}
# By default the parser uses NUL as charToEscapeQuoteEscaping, which drops NUL characters from quoted fields.
_READ_OPTIONS = {**_DIALECT, "multiLine": "true", "charToEscapeQuoteEscaping": '"'}

_UNCLOSED_QUOTE_PATTERN = literal(rf'\A(?:{FIELD_PATTERN},)*+"{QUOTED_BODY_PATTERN}\z')
_COMPLETE_RECORD_PATTERN = literal(rf"\A{FIELD_PATTERN}(?:,{FIELD_PATTERN})*+[\r\n]\z")
_LINE_FLAGS = ("opens", "stays_open", "is_blank")
_MAX_REPORTED_ERRORS = 10
_RUN_LINES = 4096


class MalformedCsvError(ValueError):
    """Raised when a CSV file is malformed and its records cannot be parsed unambiguously."""


def write_csv(df: DataFrame, path: str) -> DataFrame:
    """Overwrite a folder of CSV files and read it back with the same schema.

    All values round-trip, except that empty strings and NaN are written as null.
    """
    format_options = {"header": True, "lineSep": "\n"}
    nan_to_null(df).write.mode("overwrite").options(
        **_WRITE_OPTIONS, **format_options
    ).csv(path)
    return (
        df.sparkSession.read.schema(df.schema)
        .options(**_READ_OPTIONS, **format_options, mode="FAILFAST")
        .csv(path)
    )


def read_csv_as_text(
    spark: SparkSession,
    path: str,
    position_col: str,
    max_record_bytes: int = MAX_RECORD_BYTES,
) -> DataFrame:
    """Read a CSV file, or a folder of files with the same header, as string columns without schema inference.

    Any mix of LF, CRLF and CR line endings is accepted, and blank lines are skipped. Empty fields become null, short
    records are padded with nulls, and duplicate header names resolve to the first occurrence. Unless the files already
    contain `position_col`, it is added as a 1-based record number, ordered by file name and position within the file.

    Malformed records are never repaired or dropped. `MalformedCsvError` reports records that have an unclosed quote,
    text after a closing quote or more fields than the header, and multiline records larger than `max_record_bytes`.

    Files of any size are read in parallel. They are parsed once and materialized as Parquet, so downstream steps
    benefit from column pruning.
    """
    lines_df = _read_numbered_lines(spark, path)
    records_df = _records(lines_df, max_record_bytes)
    records_df = records_df.withColumn(
        "body", F.expr("substring(text, 1, length(text) - 1)")
    )
    records_df = records_df.withColumn("fields", F.expr(split_fields("body")))

    headers = (
        records_df.filter("line = header_line").select("fields").distinct().take(2)
    )
    if len(headers) != 1:
        raise MalformedCsvError(
            f"the files in {path} have {'different headers' if headers else 'no header'}"
        )
    header = headers[0].fields
    column_indexes = {column: header.index(column) for column in header if column}
    error_expr = f"""case when contains(text, '"') and text not rlike {_COMPLETE_RECORD_PATTERN} then 'has text after a closing quote'
        when size(fields) > {len(header)} then 'has more fields than the header' end"""
    value_exprs = [
        f"if(get(fields, {i}) = '', null, get(fields, {i})) as field_{i}"
        for i in column_indexes.values()
    ]
    records_df = materialize(
        records_df.selectExpr(
            "line",
            "header_line",
            f"{without_codegen(error_expr)} as problem",
            *value_exprs,
        ),
        "records",
    )
    _raise_on_malformed_records(records_df, records_df, lines_df)

    records_df = records_df.filter("line > header_line")
    column_exprs = [
        f"field_{i} as {name(column)}" for column, i in column_indexes.items()
    ]
    if position_col in header:
        position_field = f"field_{column_indexes[position_col]}"
        return records_df.withColumn(
            position_field, F.col(position_field).cast("bigint")
        ).selectExpr(*column_exprs)
    numbered_df = materialize(number_rows(records_df, ["line"], "record_no"), "records")
    return numbered_df.selectExpr(f"record_no as {position_col}", *column_exprs)


def _raise_on_malformed_records(
    checked_df: DataFrame, records_df: DataFrame, lines_df: DataFrame
) -> None:
    """Raise if any record has a `problem`, listing the first few by file and record number (0 for the header)."""
    errors_df = checked_df.filter("problem is not null").select(
        "header_line", "line", "problem"
    )
    if errors := errors_df.orderBy("line").take(_MAX_REPORTED_ERRORS):
        record_numbers_df = records_df.selectExpr(
            *(
                f"count_if(line >= {header_line} and line < {line})"
                for header_line, line, _ in errors
            )
        )
        file_by_line = dict(
            lines_df.filter(F.col("line").isin([row.line for row in errors]))
            .select("line", "file")
            .collect()
        )
        messages = (
            f"record {number} of {file_by_line[row.line]} {row.problem}"
            for number, row in zip(record_numbers_df.first(), errors)
        )
        raise MalformedCsvError("; ".join(messages))


def _lines(spark: SparkSession, path: str) -> DataFrame:
    """Split the files after every CR and LF, and tag each line with its `file`, `block` and `line_id`.

    Spark splits files on a single separator, detected here from the start of the first file. The choice affects only
    how evenly the work is distributed, because lines are then split on the other separator too.
    """
    head = folders.read_file_head(
        spark, min(spark.read.text(path).inputFiles(), default=None)
    )
    line_sep, other_sep = (
        ("\r", "\n") if b"\r" in head and b"\n" not in head else ("\n", "\r")
    )
    terminated_line = F.concat("value", F.lit(line_sep))
    split_lines = F.when(
        F.col("value").contains(other_sep),
        F.split(terminated_line, f"(?<={other_sep})"),
    ).otherwise(F.array(terminated_line))
    metadata_cols = F.col("_metadata.file_path").alias("file"), F.col(
        "_metadata.file_block_start"
    ).alias("block")
    lines_df = spark.read.text(path, lineSep=line_sep).select(
        *metadata_cols, F.explode(split_lines).alias("text")
    )
    return lines_df.withColumn("line_id", F.monotonically_increasing_id())


def _read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read each line's `file` and `text`, with a global `line` number and its file's `header_line`.

    `opens` is true if the line ends inside quotes when it starts outside them, and `stays_open` if it does so when it
    starts inside. IDs are consecutive within a block, so line numbers come from per-block offsets without shuffling text.
    """
    lines_df = _lines(spark, path).selectExpr(
        "*",
        f"""contains(text, '"') and text rlike {_UNCLOSED_QUOTE_PATTERN} as opens""",
        f"""not contains(text, '"') or concat('"', text) rlike {_UNCLOSED_QUOTE_PATTERN} as stays_open""",
        "octet_length(text) = 1 as is_blank",
        "xxhash64(file, block) as block_id",
    )
    lines_df = materialize(lines_df, "lines")
    agg_exprs = (
        "count(*) as size",
        "min(line_id) as first_id",
        "min(line_id) filter (where not is_blank) as filled_id",
    )
    blocks_df = lines_df.groupBy("block_id", "file", "block").agg(
        *map(F.expr, agg_exprs)
    )
    blocks_df = blocks_df.selectExpr(
        "*", "sum(size) over (order by file, block) - size - first_id as shift"
    )
    header_line_expr = "min(filled_id + shift) over (partition by file) as header_line"
    blocks_df = materialize(
        blocks_df.selectExpr("block_id", "shift", header_line_expr), "blocks"
    )
    joined_df = lines_df.join(F.broadcast(blocks_df), "block_id")
    return joined_df.selectExpr(
        "file", "line_id + shift as line", "header_line", "text", *_LINE_FLAGS
    )


def _records(lines_df: DataFrame, max_record_bytes: int) -> DataFrame:
    """Return each record's first `line`, `header_line` and `text`. Only multiline records need to be reassembled."""
    columns = ("line", "header_line", "text")
    non_blank_df = lines_df.filter("not is_blank")
    if lines_df.filter("opens").isEmpty():
        return non_blank_df.select(*columns)

    # Generate line numbers in chunks to keep array sizes bounded, even for an extremely long record.
    spans_df = _find_multiline_spans(lines_df).selectExpr(
        "first_line",
        "last_line is null as is_open",
        "nvl(last_line, first_line) as stop",
    )
    chunks_df = spans_df.selectExpr(
        "*", f"explode(sequence(first_line, stop, {_RUN_LINES}L)) as run"
    )
    line_expr = f"explode(sequence(run, least(run + {_RUN_LINES - 1}, stop))) as line"
    span_lines_df = materialize(
        chunks_df.selectExpr("first_line", "is_open", line_expr), "spanned"
    )
    single_line_df = without_parent(
        non_blank_df.select(*columns), span_lines_df, "line"
    )

    fragments = materialize(
        lookup(
            lines_df.select(*columns),
            span_lines_df,
            ["line"],
            "inner",
            count_first=True,
        ),
        "pieces",
    )
    fragments = fragments.withColumnRenamed("line", "piece").groupBy(
        F.col("first_line").alias("line"), "header_line"
    )
    error_expr = f"""case when bool_or(is_open) then 'leaves a quote open'
        when sum(octet_length(text)) > {max_record_bytes} then 'is too long' end as problem"""
    checked_df = fragments.agg(F.expr(error_expr))
    _raise_on_malformed_records(
        checked_df,
        single_line_df.select("line").union(checked_df.select("line")),
        lines_df,
    )
    return single_line_df.union(
        fragments.agg(
            F.expr(
                "array_join(sort_array(collect_list((piece, text))).text, '') as text"
            )
        )
    )


def _find_multiline_spans(lines_df: DataFrame) -> DataFrame:
    """Return the `first_line` and `last_line` of each multiline record. `last_line` is null for an unclosed quote.

    Whether a line ends inside quotes depends on its starting state. Most lines preserve that state and are ignored.
    Most others end in the same state however they start, which resets it for subsequent lines. The rest toggle it.
    """
    transitions_df = materialize(
        lines_df.filter("opens or not stays_open").select(
            "header_line", "line", "opens", "stays_open"
        ),
        "turns",
    )
    order = KeyOrder(transitions_df, ["header_line"], ["line"])
    toggle_expr = "int(opens and not stays_open)"
    transitions_df = order.prepared(
        order.scan(order.sliced(transitions_df), totals={"n_flips": toggle_expr})
    )
    reset_expr = "if(opens = stays_open, int(opens) + n_flips, null)"
    transitions_df = order.scan(
        transitions_df,
        before={"settled": reset_expr},
        after={"last_line": "if(stays_open, null, line)"},
    )
    starts_outside_quotes = f"(coalesce(settled, 0) + n_flips - {toggle_expr}) % 2 = 0"
    return transitions_df.filter(f"opens and {starts_outside_quotes}").selectExpr(
        "line as first_line", "last_line"
    )
