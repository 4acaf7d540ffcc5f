"""Label dimensions: surrogate keys for the distinct values of text columns.

All dimensions are stored in one long-format table and named after their source columns, so a single scan of a source
populates all its dimensions. Dirty data can make a dimension grow without bound, so none is assumed to be small.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seamark.functions.sql_text import literal, name
from seamark.operators.joins import lookup
from seamark.operators.ordering import KeyOrder
from seamark.operators.shape import unpivot_columns
from seamark.operators.sizing import fits_broadcast
from seamark.sources.tables import materialize

LABEL_SCHEMA = "dim_id bigint, dim_name string, libelle string, is_active boolean"
LABEL_KEY = ["dim_name", "libelle"]


def extract_labels(
    df: DataFrame, columns: Sequence[str], id_cols: Sequence[str] = ()
) -> DataFrame:
    """Unpivot `columns` into `dim_name` and `libelle`, retaining `id_cols` and dropping null or empty values."""
    return (
        unpivot_columns(df, columns, id_cols)
        .filter("value != ''")
        .toDF(*id_cols, *LABEL_KEY)
    )


def build_new_labels(labels: DataFrame, existing: DataFrame) -> DataFrame:
    """Build dimension rows for labels not in `existing`, assigning ids in label order after each dimension's max id."""
    new_labels = materialize(
        labels.select(LABEL_KEY).distinct().join(existing, LABEL_KEY, "left_anti"),
        "new_labels",
    )
    ranked = KeyOrder(new_labels, ["dim_name"], ["libelle"]).scan(
        new_labels, totals={"rank": "1L"}
    )
    max_ids = existing.groupBy("dim_name").agg(F.max("dim_id").alias("highest"))
    return lookup(
        ranked, max_ids, ["dim_name"], like=new_labels, expect_few=True
    ).selectExpr(
        "greatest(highest, 0) + rank as dim_id", *LABEL_KEY, "true as is_active"
    )


def encode_labels(
    df: DataFrame, dimensions: DataFrame, columns: Sequence[str], like: DataFrame
) -> DataFrame:
    """Replace each label column with `<column>_id`. `like` is a cheap-to-compute DataFrame with the same labels."""
    joined, id_exprs = _join_dimensions(
        df,
        like,
        dimensions,
        "libelle",
        "dim_id",
        {column: column for column in columns},
    )
    return joined.selectExpr(
        *(
            (
                f"{id_exprs[column]} as {name(f'{column}_id')}"
                if column in id_exprs
                else name(column)
            )
            for column in df.columns
        )
    )


def decode_labels(
    df: DataFrame, dimensions: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Look up each `<column>_id` and add its label as `<column>`."""
    join_keys = {column: f"{column}_id" for column in columns}
    joined, label_exprs = _join_dimensions(
        df, df, dimensions, "dim_id", "libelle", join_keys
    )
    return joined.selectExpr(
        *map(name, df.columns),
        *(f"{label_exprs[column]} as {name(column)}" for column in columns),
    )


def _join_dimensions(
    df: DataFrame,
    like: DataFrame,
    dimensions: DataFrame,
    key_col: str,
    value_col: str,
    join_keys: Mapping[str, str],
) -> tuple[DataFrame, dict[str, str]]:
    """Join each dimension on its column in `join_keys`. Return the result and a SQL value expression per dimension.

    If the combined dimensions fit within the broadcast threshold, the joins reuse one broadcast. Otherwise the join
    strategy is chosen per dimension based on its size.
    """
    agg_exprs = {
        dimension: f"min({value_col}) filter (where dim_name = {literal(dimension)})"
        for dimension in join_keys
    }
    if fits_broadcast(dimensions):
        lookup_df = dimensions.groupBy(key_col).agg(
            F.expr(f"array({', '.join(agg_exprs.values())})")
        )
        for index, key in enumerate(join_keys.values()):
            renamed = lookup_df.toDF(f"_key_{index}", f"_found_{index}")
            df = df.join(
                F.broadcast(renamed), F.expr(f"{name(key)} = _key_{index}"), "left"
            )
        return df, {
            dimension: f"_found_{index}[{index}]"
            for index, dimension in enumerate(join_keys)
        }

    for index, (dimension, key) in enumerate(join_keys.items()):
        lookup_df = (
            dimensions.filter(F.col("dim_name") == dimension)
            .groupBy(key_col)
            .agg(F.expr(agg_exprs[dimension]))
        )
        df = lookup(
            df,
            lookup_df.toDF(key, f"_found_{index}"),
            [key],
            like=like,
            expect_few=True,
        )
    return df, {
        dimension: f"_found_{index}" for index, dimension in enumerate(join_keys)
    }
