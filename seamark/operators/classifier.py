"""A log-linear classifier over categorical features, such as `centre=port` or binned wind force.

A class's score is the product of one factor per feature value in the row. The factors are learned by iterative
proportional fitting: each is updated in turn so that the expected class count for its feature value matches the
observed count. Factors are stored in tables and applied with joins, so any number of classes and values is supported.

Many rows have identical features. They are counted in one pass, and the model is fitted on the distinct rows weighted
by those counts, so the cost of a sweep does not depend on the size of the table.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seamark.functions.sql_text import name
from seamark.functions.text import clean_text_columns
from seamark.operators.joins import lookup
from seamark.sources.tables import materialize

_BAND_WIDTH = 2


@dataclass(frozen=True)
class FeatureColumns:
    """The feature columns: categorical `labels`, and numeric `levels`, which are grouped into bins of width two."""

    labels: Sequence[str]
    levels: Sequence[str] = ()

    @property
    def columns(self) -> list[str]:
        """The names of all input columns."""
        return [*self.labels, *self.levels]

    def of_row(self) -> Column:
        """Build an array of the row's feature values, one per column. Missing values form their own category."""
        bins = (
            f"string(floor(nanvl({name(column)}, null) / {_BAND_WIDTH}))"
            for column in self.levels
        )
        return F.array(
            *(
                F.expr(f"coalesce({value}, '')")
                for value in (*map(name, self.labels), *bins)
            )
        )


@dataclass(frozen=True)
class Classifier:
    """A fitted model: the prior (`share`) of each `class`, and one `factor` table per feature column."""

    traits: FeatureColumns
    shares: DataFrame
    factors: Sequence[DataFrame]

    def predict(self, df: DataFrame, **aggregations: Column) -> DataFrame:
        """Clean the text columns and add `aggregations` over each row's `class` probabilities (`chance`).

        The aggregated columns are null if there was no training data.
        """
        df = materialize(
            clean_text_columns(df).withColumn("traits", self.traits.of_row()),
            "described",
        )
        probabilities = _class_probabilities(
            _cross_join_classes(df, self.shares), self.factors
        ).groupBy("traits")
        predictions_df = probabilities.agg(
            *(expr.alias(column) for column, expr in aggregations.items())
        )
        return lookup(df, predictions_df, ["traits"], expect_few=True).drop("traits")


def fit_classifier(
    df: DataFrame,
    features: FeatureColumns,
    target: str,
    caution: float,
    sweeps: int = 2,
) -> Classifier:
    """Fit a classifier on the rows where `target` is not null, after cleaning the text columns.

    `caution` is a smoothing pseudocount, in rows, that shrinks factors toward 1 and matters less as the data grows.
    Each of the `sweeps` fits every column once. Stopping before convergence is intentional, as it adds regularization.
    """
    counts_df = clean_text_columns(
        df.groupBy(*features.columns, target).count()
    ).filter(F.col(target).isNotNull())
    examples = counts_df.groupBy(
        features.of_row().alias("traits"), F.col(target).alias("class")
    )
    examples = materialize(examples.agg(F.sum("count").alias("n_seen")), "examples")
    total = examples.agg(F.sum("n_seen")).first()[0] or 1
    priors_df = materialize(
        examples.groupBy("class").agg((F.sum("n_seen") / total).alias("share")),
        "shares",
    )

    cells_df = (
        _cross_join_classes(examples, priors_df)
        .join(examples, ["traits", "class"], "left")
        .fillna({"n_seen": 0})
    )
    cells_df = materialize(
        cells_df.withColumn(
            "n_rows", F.sum("n_seen").over(Window.partitionBy("traits"))
        ),
        "cells",
    )
    factors = []
    for step in range(sweeps * len(features.columns)):
        index = step % len(features.columns)
        old_factor = F.col(f"factor_{index}") if index < len(factors) else F.lit(1.0)
        new_factor = (F.sum("n_seen") + caution) / (
            F.sum(F.col("n_rows") * F.col("chance") / old_factor) + caution
        )
        by_feature = _class_probabilities(cells_df, factors).groupBy(
            F.col("traits")[index].alias("trait"), "class"
        )
        factors[index : index + 1] = [
            materialize(by_feature.agg(new_factor.alias("factor")), "factors")
        ]
    return Classifier(features, priors_df, factors)


def _cross_join_classes(df: DataFrame, priors_df: DataFrame) -> DataFrame:
    """Cross join the distinct `traits` with every `class` and its `share`, as any one feature may decide the class."""
    return df.select("traits").distinct().crossJoin(priors_df)


def _class_probabilities(
    cells_df: DataFrame, factors: Sequence[DataFrame]
) -> DataFrame:
    scored_df, score = cells_df, F.col("share")
    for index, factor_df in enumerate(factors):
        feature = {"trait": F.col("traits")[index]}
        factor_col = f"factor_{index}"
        factor_df = factor_df.withColumnRenamed("factor", factor_col)
        scored_df = lookup(
            scored_df.withColumns(feature),
            factor_df,
            ["trait", "class"],
            like=cells_df.withColumns(feature),
        )
        score *= F.coalesce(factor_col, F.lit(1.0))
    return scored_df.drop("trait").withColumn(
        "chance", score / F.sum(score).over(Window.partitionBy("traits"))
    )
