"""Evaluate model predictions on held-out rows and test label harmonization."""

from datetime import UTC, datetime

import pytest

from seamark.domain.columns import ALERT_TIME, OPERATIONS, STATS
from seamark.domain.duckdb_sql import clean
from seamark.domain.store import STORED_TYPES, to_ddl_schema
from seamark.operators.dimensions import LABEL_SCHEMA
from seamark.plans.insights import predictions, wording
from tests.support.tables import (
    Tables,
    create_df,
    write_table,
    to_dicts,
    to_sorted_tuples,
)

OPERATIONS_WITH_OUTCOMES = f"""
select operation_id, {clean("type_operation")} as kind, coalesce({clean("categorie_evenement")}, '') as category,
    year({ALERT_TIME}) < 2020 as is_early, (nombre_personnes_deces_disp > 0)::double as fatal
from operations left join operations_stats using (operation_id)"""


def load_labelled_operations(tables, condition):
    return (
        tables.sql(f"from ({OPERATIONS_WITH_OUTCOMES}) where {condition}")
        .to_pandas()
        .set_index("operation_id")
    )


def compute_roc_auc(scores, labels):
    n_positive = labels.sum()
    return (
        (scores.rank()[labels == 1].sum() - n_positive * (n_positive + 1) / 2)
        / n_positive
        / (len(labels) - n_positive)
    )


@pytest.fixture(params=["sf0.01", "sf0.1"])
def sizeable(request, spark, data_root):
    return Tables(spark, data_root / request.param)


def test_type_classifier_beats_per_category_majority_baseline(sizeable):
    training = load_labelled_operations(sizeable, "is_early and kind is not null")
    held_out = load_labelled_operations(
        sizeable, "is_early is not true and kind is not null"
    )
    baseline = held_out.category.map(
        training.groupby("category").kind.agg(lambda types: types.mode()[0])
    )
    predicted = (
        sizeable.run(predictions.predict_operation_type)
        .toPandas()
        .set_index("operation_id")
        .predicted_type
    )
    assert (predicted[held_out.index] == held_out.kind).mean() >= (
        baseline == held_out.kind
    ).mean() + 0.05


def test_risk_scores_match_baseline_auc_and_are_calibrated(sizeable):
    training = load_labelled_operations(sizeable, "is_early and fatal is not null")
    held_out = load_labelled_operations(sizeable, "not is_early and fatal is not null")
    baseline = held_out.category.map(training.groupby("category").fatal.mean()).fillna(
        training.fatal.mean()
    )
    risk = (
        sizeable.run(predictions.casualty_risk_score)
        .toPandas()
        .set_index("operation_id")
        .risk[held_out.index]
    )
    assert (
        compute_roc_auc(risk, held_out.fatal)
        >= compute_roc_auc(baseline, held_out.fatal) - 0.02
    )
    assert risk.mean() == pytest.approx(training.fatal.mean(), rel=0.2)
    if held_out.fatal.sum() >= 200:
        assert risk.mean() == pytest.approx(held_out.fatal.mean(), rel=0.3)


def test_type_classifier_handles_high_cardinality_types_and_events(spark, tmp_path):
    def make_operation(operation_id, year):
        event = operation_id % 6000
        labels = {
            "type_operation": event // 40,
            "evenement": event,
            "categorie_evenement": (event + 4) // 40,
        }
        labels = {column: f"x{value}" for column, value in labels.items()}
        return {
            "operation_id": operation_id,
            ALERT_TIME: datetime(year, 1, 1, tzinfo=UTC),
            **labels,
        }

    rows = [make_operation(i, 2010 if i < 60_000 else 2022) for i in range(66_000)]
    write_table(tmp_path, OPERATIONS, to_ddl_schema(STORED_TYPES[OPERATIONS]), rows)
    predicted = predictions.predict_operation_type(spark, tmp_path).toPandas()
    assert predicted.predicted_type.nunique() == 150
    assert (predicted.predicted_type == predicted.actual_type).mean() >= 0.9 + 0.03


def test_predicts_rare_type_from_event_or_wind_for_unseen_category(spark, tmp_path):
    def make_operation(year, operation_type, category, event, wind_force):
        labels = {
            "type_operation": operation_type,
            "categorie_evenement": category,
            "evenement": event,
        }
        return {
            ALERT_TIME: datetime(year, 1, 1, tzinfo=UTC),
            "vent_force": wind_force,
            **labels,
        }

    rows = [
        make_operation(2010, f"type {n}", f"group {n}", f"event {n}", 2.0)
        for n in range(12)
        for _ in range(50 - n)
    ]
    rows += [make_operation(2010, "storm", "weather", "gale", 12.0)] * 30
    rows += [
        make_operation(2022, "type 11", "new", "event 11", 2.0),
        make_operation(2022, "storm", "new", "new", 12.0),
    ]
    rows = [row | {"operation_id": i} for i, row in enumerate(rows)]
    write_table(tmp_path, OPERATIONS, to_ddl_schema(STORED_TYPES[OPERATIONS]), rows)
    predicted = to_sorted_tuples(predictions.predict_operation_type(spark, tmp_path))
    assert [row[1:] for row in predicted] == [
        ("type 11", "type 11"),
        ("storm", "storm"),
    ]


def test_scores_every_held_out_row_in_edge_case_data(rough):
    type_predictions = to_dicts(rough.run(predictions.predict_operation_type))
    held_out = load_labelled_operations(rough, "is_early is not true or kind is null")
    assert sorted(row["operation_id"] for row in type_predictions) == sorted(
        held_out.index
    )
    assert {row["predicted_type"] for row in type_predictions} <= set(
        load_labelled_operations(rough, "is_early and kind is not null").kind
    )
    risk_scores = to_dicts(rough.run(predictions.casualty_risk_score))
    assert sorted(row["operation_id"] for row in risk_scores) == sorted(
        load_labelled_operations(rough, "not is_early").index
    )
    assert all(0 <= row["risk"] <= 1 for row in risk_scores)


@pytest.mark.parametrize(
    ("first_year", "predicted", "risk"), [(2010, "aide", 1.0), (2021, None, 0.0)]
)
def test_handles_single_row_or_empty_training_set(
    spark, tmp_path, first_year, predicted, risk
):
    rows = [
        {
            "operation_id": 1,
            "type_operation": " AIDE",
            ALERT_TIME: datetime(first_year, 1, 1, tzinfo=UTC),
        },
        {
            "operation_id": 2,
            "type_operation": "vie",
            ALERT_TIME: datetime(2020, 1, 1, tzinfo=UTC),
        },
    ]
    write_table(tmp_path, OPERATIONS, to_ddl_schema(STORED_TYPES[OPERATIONS]), rows)
    write_table(
        tmp_path,
        STATS,
        to_ddl_schema(STORED_TYPES[STATS]),
        [{"operation_id": 1, "nombre_personnes_deces_disp": 2}],
    )
    assert to_sorted_tuples(predictions.predict_operation_type(spark, tmp_path))[
        -1
    ] == (2, "vie", predicted)
    assert to_sorted_tuples(predictions.casualty_risk_score(spark, tmp_path))[-1] == (
        2,
        None,
        risk,
    )


def test_harmonize_maps_only_source_specific_variants(strained):
    canonical = [
        "Engine failure",
        "Engine failure, aggravated",
        "Radio call direct",
        "Radio call delayed",
    ]
    canonical.append("Fall from deck")
    variants = {
        "ENGINE FAILURE (aggr.)": canonical[1],
        "Radio call delay.": canonical[3],
        "Fall off deck": canonical[4],
    }
    unmatched = [
        "Radio call direct, aggravated",
        "Whale sighting",
        "Radio beacon triggered by mistake",
    ]
    rows = [("desk", label) for label in canonical * 3]
    rows += [("phone", label) for label in [*variants, *unmatched, "NA", None]]
    known_labels_df = create_df(
        strained, LABEL_SCHEMA, [(5, "event", "Fall from déck ", True)]
    )
    mapping_df = wording.harmonize(
        create_df(strained, "systeme_source string, event string", rows),
        known_labels_df,
        ["event"],
    )
    expected = {label: label for label in canonical + unmatched} | variants
    assert to_sorted_tuples(
        mapping_df.select("label", "harmonized_label", "dim_id")
    ) == sorted(
        (label.lower(), target.lower(), 5 if target == canonical[4] else None)
        for label, target in expected.items()
    )


def test_harmonize_maps_mobile_variants_with_high_precision_and_recall(sizeable):
    variant_to_canonical = {
        "machine": "moteur",
        " (grave)": ", cas aggrave",
        " - direct": " en direct",
        " diff.": " en differe",
        " relaye": " par relais",
        " depuis le ": " du ",
    }

    def canonicalize(label):
        for variant, canonical in variant_to_canonical.items():
            label = label.replace(variant, canonical)
        return label

    labels = to_dicts(sizeable.run(wording.harmonize_label_wording))
    mapped = [row for row in labels if row["status"] == "reworded"]
    n_correct = sum(
        row["harmonized_label"] == canonicalize(row["label"]) for row in mapped
    )
    assert n_correct >= 0.95 * len(mapped)
    assert all(
        row["status"] == "reworded"
        for row in labels
        if row["label"].startswith("machine cale")
    )
    assert n_correct >= 0.9 * sum(
        canonicalize(row["label"]) != row["label"] for row in labels
    )


def test_harmonize_returns_no_labels_for_empty_input(empty):
    assert empty.run(wording.harmonize_label_wording).isEmpty()
