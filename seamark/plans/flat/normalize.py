"""Normalization stage: clean all text columns and write the rows as CSV so other tools can also read them."""

from pyspark.sql import DataFrame, SparkSession

from seamark.domain.columns import FILE_RENAMES, OPERATIONS
from seamark.domain.delivery import (
    get_raw_schema,
    try_each_source,
    write_input_problems,
)
from seamark.functions.text import clean_text_columns, normalize_text
from seamark.operators.shape import rename_if_absent
from seamark.operators.sizing import repartition_if_small
from seamark.sources import folders
from seamark.sources.csv_files import write_csv
from seamark.sources.tables import empty_table, read_table


def normalize(
    spark: SparkSession, delivery_dir: str, output_dir: str
) -> dict[str, DataFrame]:
    """Write `<source>_normalized.csv` for each source and return the DataFrames read back from those files.

    Missing or unreadable sources are recorded in the `input_problems` table, and the remaining sources are still
    processed. A load rejects a folder that lists an unreadable source.
    """

    def normalize_source(raw_df: DataFrame, source: str) -> DataFrame:
        cleaned_df = clean_text_columns(rename_if_absent(raw_df, FILE_RENAMES[source]))
        return write_csv(
            cleaned_df, folders.join(output_dir, f"{source}_normalized.csv")
        )

    normalized_dfs, input_problems = try_each_source(
        spark, delivery_dir, normalize_source
    )
    write_input_problems(spark, output_dir, input_problems)
    return normalized_dfs


def normalize_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize the four sources and return the operation rows as written."""
    normalized_dfs = normalize(
        spark, data_dir, folders.new_run_folder(spark, "normalized")
    )
    return (
        normalized_dfs[OPERATIONS]
        if OPERATIONS in normalized_dfs
        else empty_table(spark, get_raw_schema(OPERATIONS))
    )


def fold_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize long free text, returning each document's normalized text and whether it changed."""
    documents = repartition_if_small(
        read_table(spark, data_dir, "documents", "doc_id bigint, text string")
    )
    normalized_df = documents.withColumn("folded_text", normalize_text("text"))
    return normalized_df.selectExpr(
        "doc_id", "folded_text", "folded_text is distinct from text as is_changed"
    )
