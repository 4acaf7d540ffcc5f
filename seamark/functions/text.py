"""Text normalization and missing-value handling.

Spark has no Unicode normalization, so it is done on Arrow batches. Labels have low cardinality, so each batch is
dictionary-encoded first and only its distinct non-ASCII values are processed in Python.
"""

import sys
import unicodedata
from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from seamark.functions import sql_text

# Pickle this module by value so the package does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Strings that data publishers and spreadsheet tools use to represent a missing value.
MISSING_MARKERS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# ASCII whitespace characters trimmed from both ends of a value.
TRIM_CHARS = "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f "


def normalize_text(text: Column | str) -> Column:
    """Apply NFKD normalization, drop non-ASCII characters, lowercase and trim whitespace."""
    return _apply_arrow_udf(_normalize_batch, text)


def clean_text(text: Column | str) -> Column:
    """Normalize text, returning null if it matches a missing-value marker before or after normalization."""
    return _apply_arrow_udf(_clean_batch, text)


def fold_constant(text: str) -> str:
    """Normalize a Python string, such as a parameter or label, using the same rules as `normalize_text`."""
    return _normalize_distinct(pa.array([text]))[0].as_py()


def clean_text_columns(rows: DataFrame) -> DataFrame:
    """Apply `clean_text` to every string column in one pass.

    This blocks column pruning and predicate pushdown, so select and filter first.
    """
    string_mask = [data_type == "string" for _, data_type in rows.dtypes]
    if not any(string_mask):
        return rows

    def clean_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = [
                _clean_batch(values) if is_string else values
                for values, is_string in zip(batch.columns, string_mask)
            ]
            yield pa.RecordBatch.from_arrays(columns, batch.schema.names)

    return rows.mapInArrow(clean_batches, rows.schema.toNullable())


def count_cleaned_values(df: DataFrame) -> DataFrame:
    """Compute value counts per column and Arrow batch for a DataFrame of strings.

    The output columns are `column_name`, `cleaned`, `is_empty` and `n_rows`. `is_empty` refers to the raw value
    and is null for null input.
    """

    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.concat_batches(
                map(_count_values, batch.schema.names, batch.columns)
            )

    return df.mapInArrow(
        count_batches,
        "column_name string, cleaned string, is_empty boolean, n_rows bigint",
    )


def unless_marker(text: str) -> str:
    """Return SQL that replaces exact missing-value markers with null and leaves other values unchanged."""
    return f"if({text} in ({sql_text.literals(MISSING_MARKERS)}), null, {text})"


def _apply_arrow_udf(
    batch_fn: Callable[[pa.Array], pa.Array], text: Column | str
) -> Column:
    def transform_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return map(batch_fn, batches)

    return F.arrow_udf(transform_batches, StringType())(text)


def _count_values(column: str, values: pa.Array) -> pa.RecordBatch:
    distinct, counts = pc.value_counts(values).flatten()
    names = pa.repeat(pa.scalar(column, values.type), len(distinct))
    columns = [names, _clean_batch(distinct), pc.equal(distinct, ""), counts]
    return pa.record_batch(columns, ["column_name", "cleaned", "is_empty", "n_rows"])


def _normalize_distinct(values: pa.Array) -> pa.Array:
    non_ascii_mask = pc.invert(pc.string_is_ascii(values))
    encoded = values.filter(non_ascii_mask).cast(pa.large_binary()).to_pylist()
    ascii_values = [
        unicodedata.normalize("NFKD", raw.decode(errors="ignore")).encode(
            "ascii", "ignore"
        )
        for raw in encoded
    ]
    if ascii_values:
        values = pc.replace_with_mask(
            values, non_ascii_mask, pa.array(ascii_values, values.type)
        )
    return pc.ascii_trim(pc.ascii_lower(values), TRIM_CHARS)


def _normalize_batch(values: pa.Array) -> pa.Array:
    encoded = pc.dictionary_encode(values)
    return _normalize_distinct(encoded.dictionary).take(encoded.indices)


def _clean_batch(values: pa.Array) -> pa.Array:
    encoded = pc.dictionary_encode(values)
    normalized = _normalize_distinct(encoded.dictionary)
    markers = pa.array(MISSING_MARKERS, values.type)
    is_missing = pc.or_(
        pc.is_in(encoded.dictionary, markers), pc.is_in(normalized, markers)
    )
    return pc.if_else(is_missing, None, normalized).take(encoded.indices)
