"""Validate any table against user-defined rules, with order lines as a worked example."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seamark.operators.rules import Field, ForeignKey, Rule, TableSchema, Unique
from seamark.operators.validation import validate_and_save
from seamark.session import UNSORTED_WRITES, using
from seamark.sources.folders import new_run_folder
from seamark.sources.resumable import ResumableOutput
from seamark.sources.tables import read_table


def validate_table(
    df: DataFrame, schema: TableSchema, output_dir: str, table: str
) -> DataFrame:
    """Validate a table and return row counts per combination of failed rules (empty for valid rows).

    Valid rows are written to `<table>.parquet/is_valid=true`, and rejects with their `reasons` to a sibling partition.
    """
    with using(df.sparkSession, UNSORTED_WRITES):
        validation = validate_and_save(
            df, schema, ResumableOutput(df.sparkSession, output_dir), table
        )
    return validation.rows.groupBy("reasons").agg(F.count("*").alias("n_rows"))


def order_line_schema(orders: DataFrame) -> TableSchema:
    """Build a schema with one rule of each kind: not-null, range, set, composite key, foreign key and cross-table."""
    return TableSchema(
        fields=(Field("l_quantity", "double"), Field("l_discount", "double")),
        rules=(
            Rule("required", "l_quantity is not null and l_shipdate is not null"),
            Rule("discount_range", "l_discount between 0 and 0.08D"),
            Rule("flag_set", "l_returnflag in ('A', 'N', 'R')"),
            Unique("unique_line", ("l_orderkey", "l_linenumber")),
            ForeignKey(
                "has_order",
                orders.select("o_orderkey", "o_orderdate"),
                {"l_orderkey": "o_orderkey"},
            ),
            Rule("ships_after_order", "l_shipdate >= o_orderdate"),
        ),
    )


def custom_rules_lineitem(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the order lines and count them per combination of failed rules."""
    schema = order_line_schema(read_table(spark, data_dir, "orders"))
    order_lines = read_table(spark, data_dir, "lineitem")
    return validate_table(
        order_lines, schema, new_run_folder(spark, "validated"), "lineitem"
    )
