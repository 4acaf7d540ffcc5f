"""Classifiers trained on operations before a cutoff date and used to score later ones."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seamark.domain.columns import ALERT_TIME, OPERATION_KEY, STATS
from seamark.domain.store import read_stored
from seamark.functions import utc
from seamark.operators.classifier import FeatureColumns, fit_classifier

LEARN_BEFORE = datetime(2020, 1, 1, tzinfo=UTC)

# Operation type depends on the event and weather. Casualty risk also depends on sea state and distance from shore.
TYPE_TRAITS = FeatureColumns(
    labels=("categorie_evenement", "evenement"), levels=("vent_force",)
)
RISK_TRAITS = FeatureColumns(
    labels=("categorie_evenement", "type_operation", "zone_responsabilite"),
    levels=("mer_force",),
)


def predict_operation_type(
    spark: SparkSession, data_dir: str, learn_before: datetime = LEARN_BEFORE
) -> DataFrame:
    """Predict the most likely type for each operation that has no type or falls outside the training period."""
    is_before_cutoff = (F.col(ALERT_TIME) < utc.timestamp_literal(learn_before)).alias(
        "is_early"
    )
    operations_df = read_stored(spark, data_dir).select(
        OPERATION_KEY, "type_operation", *TYPE_TRAITS.columns, is_before_cutoff
    )
    classifier = fit_classifier(
        operations_df.filter("is_early"), TYPE_TRAITS, "type_operation", caution=1.0
    )
    scored_df = classifier.predict(
        operations_df,
        predicted_type=F.expr("min_by(class, struct(-round(chance, 9), class))"),
    )
    scored_df = scored_df.filter("is_early is not true or type_operation is null")
    return scored_df.selectExpr(
        OPERATION_KEY, "type_operation as actual_type", "predicted_type"
    )


def casualty_risk_score(
    spark: SparkSession, data_dir: str, learn_before: datetime = LEARN_BEFORE
) -> DataFrame:
    """Return the probability of a death or missing person, and the actual outcome, for each held-out operation."""
    outcomes_df = read_stored(spark, data_dir, STATS).selectExpr(
        OPERATION_KEY, "nombre_personnes_deces_disp > 0 as is_fatal"
    )
    operations_df = read_stored(spark, data_dir).join(
        outcomes_df, OPERATION_KEY, "left"
    )
    is_before_cutoff = F.col(ALERT_TIME) < utc.timestamp_literal(learn_before)
    classifier = fit_classifier(
        operations_df.filter(is_before_cutoff),
        RISK_TRAITS,
        "is_fatal",
        caution=2.0,
        sweeps=1,
    )
    holdout_df = operations_df.filter(~is_before_cutoff).select(
        OPERATION_KEY, "is_fatal", *RISK_TRAITS.columns
    )
    scored_df = classifier.predict(
        holdout_df, risk=F.expr("sum(chance) filter (where class)")
    )
    return scored_df.selectExpr(OPERATION_KEY, "is_fatal", "coalesce(risk, 0d) as risk")
