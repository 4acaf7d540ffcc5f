"""Helpers for adding computed columns to documents without column name collisions."""

from collections.abc import Callable, Mapping

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from seamark.functions.sql_text import name
from seamark.llm.words import iter_chunks

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def document_key() -> Column:
    """Build a join key that tolerates null or duplicate IDs. Only rows with the same ID and text share a key."""
    return F.struct("doc_id", F.xxhash64("text").alias("text_hash"))


def word_count() -> Column:
    """Count the whitespace-delimited words in a document."""
    return F.coalesce(F.regexp_count("text", F.lit(WORD_PATTERN)), F.lit(0)).cast(
        "bigint"
    )


def wrap_rows(df: DataFrame, **temp_columns: Column) -> DataFrame:
    """Nest the input columns in a `row` struct and add temporary columns alongside it, avoiding name collisions."""
    row_struct = F.struct(*map(name, df.columns)).alias("row")
    return df.select(
        row_struct, *(expr.alias(column) for column, expr in temp_columns.items())
    )


def unwrap_rows(wrapped_df: DataFrame, new_columns: Mapping[str, Column]) -> DataFrame:
    """Restore the columns nested by `wrap_rows`. New columns replace those with the same name or are appended."""
    columns = {
        column.lower(): F.col("row")[column].alias(column)
        for column in wrapped_df.schema["row"].dataType.names
    }
    columns |= {
        column.lower(): F.col(f"added_{i}").alias(column)
        for i, column in enumerate(new_columns)
    }
    # Use a separate projection so that references in the new expressions cannot resolve to the restored columns.
    computed_df = wrapped_df.select(
        "row",
        *(expr.alias(f"added_{i}") for i, expr in enumerate(new_columns.values())),
    )
    return computed_df.select(*columns.values())


def apply_text_udf(
    batch_fn: Callable[[pa.Array], Mapping], schema: str, text: Column | str = "text"
) -> Column:
    """Apply `batch_fn` to chunks of texts and return its output as a struct column. Only the text is sent to Python."""
    struct_type = StructType.fromDDL(schema)

    def process_batch(texts: pa.Array) -> pa.Array:
        results = (
            pa.record_batch(batch_fn(texts[chunk])).select(struct_type.names)
            for chunk in iter_chunks(texts)
        )
        return pa.concat_arrays([result.to_struct_array() for result in results])

    # The UDF is deterministic, but marking it nondeterministic stops a downstream filter from evaluating it twice.
    return F.arrow_udf(process_batch, struct_type).asNondeterministic()(text)


def annotate(
    docs: DataFrame, batch_fn: Callable[[pa.Array], Mapping], schema: str
) -> DataFrame:
    """Apply `batch_fn` to chunks of texts and add its output columns to the documents."""
    computed_df = wrap_rows(docs, result=apply_text_udf(batch_fn, schema))
    return unwrap_rows(
        computed_df,
        {
            column: F.col("result")[column]
            for column in computed_df.schema["result"].dataType.names
        },
    )


def filter_documents(
    docs: DataFrame, operator: Callable[[DataFrame], DataFrame], condition: Column | str
) -> DataFrame:
    """Filter documents by a condition on the output of `operator`, returning only the original columns."""
    return unwrap_rows(
        operator(wrap_rows(docs, doc_id=F.col("doc_id"), text=F.col("text"))).filter(
            condition
        ),
        {},
    )
