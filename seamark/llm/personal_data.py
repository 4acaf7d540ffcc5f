"""Detect personal data (PII) using weak supervision. Text is processed with built-in Spark functions only.

Regex detectors generate candidate spans. Labelling functions vote on each candidate using a strict format check, a
gazetteer of positive and negative terms, the preceding cue words, and the adjacent characters. Spark counts the vote
patterns, and expectation-maximisation uses those counts to estimate each labelling function's accuracy. The posterior
labels train a logistic span classifier, which is applied as a column expression. The number of aggregated rows is
bounded by the number of detectors, labelling functions and length bands, regardless of corpus size.

Well-formed e-mail addresses, IPv4 addresses, card numbers and international phone numbers are base spans and are
always kept. The classifier adds the rest: obfuscated e-mail addresses, local phone numbers, national ids, dates of
birth, street addresses, secrets and names.
"""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seamark.functions.sql_text import literal, literals
from seamark.llm.columns import document_key, unwrap_rows, wrap_rows
from seamark.llm.personal_patterns import (
    DETECTORS,
    NON_PII_CUES,
    KINDS,
    Detector,
    any_of,
    matches,
)
from seamark.llm.weak_labels import estimate_accuracies, fit_logistic, posterior
from seamark.operators.joins import lookup
from seamark.sources.tables import materialize

THRESHOLD = 0.5
LABELLERS = ("form", "gazetteer", "cue", "setting")

_PRIOR = 0.3
_PENALTY = 0.01
_CONTEXT_CHARS = 40
_BANDS = 6
_SPANS_SCHEMA = "array<struct<kind: string, start: bigint, end: bigint, is_base: boolean, probability: double>>"


class SpanModel(NamedTuple):
    """The estimated accuracy of each labelling function, and the span classifier's weights."""

    reliabilities: dict[str, float]
    vote_weights: list[float]
    detector_weights: list[float]
    length_weights: list[float]


def find_personal_data(docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Add a `spans` array of (`kind`, `start`, `end`, `is_base`, `probability`), ordered by kind and then by start.

    Offsets are zero-based code point positions with an exclusive end. Base spans of different kinds may overlap; a
    classifier span never overlaps a base span. Null and empty texts have no spans. Rows with null or duplicate ids
    get the spans of their own text, and duplicate rows count once in training.
    """
    candidates = materialize(vote_on_candidates(docs), "candidates")
    scored = candidates.withColumn(
        "probability", _predict_probability(train_span_model(candidates))
    )
    scored = scored.filter(F.col("is_base") | (F.col("probability") >= threshold))
    doc_spans = materialize(_collect_document_spans(_remove_overlaps(scored)), "spans")
    joined = lookup(
        wrap_rows(docs, identity=document_key()),
        doc_spans,
        ["identity"],
        like=doc_spans,
    )
    return unwrap_rows(
        joined, {"spans": F.coalesce("spans", F.array().cast(_SPANS_SCHEMA))}
    )


def redact(docs: DataFrame) -> DataFrame:
    """Replace each of the `spans` in `text` with a placeholder such as `<EMAIL>`. Overlapping spans each get one."""
    sorted_spans_sql = (
        "sort_array(transform(spans, it -> struct(it.start, it.end, it.kind)))"
    )
    redacted_sql = f"""aggregate({sorted_spans_sql}, struct('' as done, 0L as upto),
        (so_far, it) -> struct(
            concat(so_far.done, substr(text, so_far.upto + 1, it.start - so_far.upto), '<', upper(it.kind), '>') done,
            greatest(so_far.upto, it.end) as upto),
        so_far -> concat(so_far.done, substr(text, so_far.upto + 1)))"""
    return docs.withColumn("text", F.expr(redacted_sql))


def vote_on_candidates(docs: DataFrame) -> DataFrame:
    """Return candidate spans with `identity`, `detector`, `start`, `end`, `is_base`, and `votes` in `LABELLERS` order.

    Each text is split on a detector's matches, so a span's offset is the cumulative length of everything before it.
    """
    texts = docs.select(
        "doc_id", "text", F.col("text").rlike("[0-9]").alias("has_digit")
    )
    match_exprs = [
        f"if({detector.guard}, regexp_extract_all(text, {literal(detector.pattern)}, 0), null)"
        for detector in DETECTORS
    ]
    candidates = texts.select(
        "doc_id",
        "text",
        F.posexplode(F.array(*map(F.expr, match_exprs))).alias("detector", "founds"),
    )
    gaps = _case_by_detector(
        lambda detector: f"split(text, {literal(detector.pattern)}, -1)"
    ).alias("gaps")
    candidates = candidates.filter("size(founds) > 0").select(
        document_key().alias("identity"), "detector", "founds", gaps
    )
    match_contexts_sql = f"""transform(founds, (found, place) -> struct(place, found, length(gaps[place]) as gap,
        right(gaps[place], {_CONTEXT_CHARS}) as before, left(gaps[place + 1], 2) as after))"""
    spans = candidates.selectExpr(
        "identity", "detector", f"inline({match_contexts_sql})"
    )
    spans = spans.withColumns(
        {
            "digits": F.regexp_replace("found", "[^0-9]+", ""),
            "length": F.length("found"),
        }
    )
    spans = spans.select(
        "identity",
        "detector",
        "place",
        "gap",
        "length",
        _case_by_detector(_labeller_votes).alias("votes"),
    )

    window = (
        Window.partitionBy("identity", "detector")
        .orderBy("place")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    spans = spans.distinct().withColumn(
        "end", F.sum(F.col("gap") + F.col("length")).over(window)
    )
    is_base = F.col("detector").isin(
        [index for index, detector in enumerate(DETECTORS) if detector.is_base]
    )
    spans = spans.withColumn("is_base", is_base).filter("not is_base or votes[0] = 1")
    return spans.selectExpr(
        "identity", "detector", "end - length as start", "end", "is_base", "votes"
    )


def train_span_model(candidates: DataFrame) -> SpanModel:
    """Estimate labelling function accuracies from all candidates, then fit the classifier to the posterior labels."""
    patterns = sorted(
        candidates.groupBy("votes", "detector", _length_band().alias("band"))
        .count()
        .collect()
    )
    votes = np.array([pattern.votes for pattern in patterns]).reshape(
        -1, len(LABELLERS)
    )
    detectors, bands, counts = (
        np.array([pattern[1:] for pattern in patterns], np.int64).reshape(-1, 3).T
    )
    accuracies = estimate_accuracies(votes, counts, _PRIOR)
    features = np.hstack(
        [votes, np.eye(len(DETECTORS))[detectors], np.eye(_BANDS)[bands]]
    )
    weights = fit_logistic(
        features, posterior(votes, accuracies, _PRIOR), counts, _PENALTY
    )
    weight_groups = np.split(weights, np.cumsum([len(LABELLERS), len(DETECTORS)]))
    return SpanModel(
        dict(zip(LABELLERS, accuracies.tolist(), strict=True)),
        *(group.tolist() for group in weight_groups),
    )


def _remove_overlaps(spans: DataFrame) -> DataFrame:
    """Keep all base spans, drop other spans that overlap them, and deduplicate the rest."""
    window = Window.partitionBy("identity").orderBy(
        "start", F.desc("is_base"), "end", "detector"
    )
    max_base_end = F.max(F.when(F.col("is_base"), F.col("end"))).over(
        window.rowsBetween(Window.unboundedPreceding, 0)
    )
    next_base_start = F.expr("lead(if(is_base, start, null)) ignore nulls").over(window)
    is_duplicate = F.lag(F.struct("start", "end")).over(window) == F.struct(
        "start", "end"
    )
    is_covered = (
        (max_base_end > F.col("start"))
        | (next_base_start < F.col("end"))
        | is_duplicate
    ).eqNullSafe(True)
    return spans.withColumn("is_covered", is_covered).filter(
        "is_base or not is_covered"
    )


def _collect_document_spans(spans: DataFrame) -> DataFrame:
    kind_ranks = ", ".join(str(KINDS.index(detector.kind)) for detector in DETECTORS)
    ranked_sql = f"sort_array(collect_list(struct(array({kind_ranks})[detector] as rank, start, end, is_base, probability)))"
    span_sql = f"struct(array({literals(KINDS)})[it.rank] as kind, it.start, it.end, it.is_base, it.probability)"
    return spans.groupBy("identity").agg(
        F.expr(
            f"cast(transform({ranked_sql}, it -> {span_sql}) as {_SPANS_SCHEMA}) as spans"
        )
    )


def _case_by_detector(build_sql: Callable[[Detector], str]) -> Column:
    cases = " ".join(
        f"when {index} then {build_sql(detector)}"
        for index, detector in enumerate(DETECTORS)
    )
    return F.expr(f"case detector {cases} end")


def _labeller_votes(detector: Detector) -> str:
    def preceded_by_cue(cues: str, max_words_between: int) -> str:
        return matches(
            rf"(?iU)\b(?:{cues})\W+(?:\w+\W+){{0,{max_words_between}}}$", "before"
        )

    has_adjacent_symbol = (
        f"{matches('[/#$€£_]$', 'before')} or {matches(r'^(?:[/%_]| ?[$€£])', 'after')}"
    )
    vote_conditions = {
        "form": (
            f"boolean({detector.well_formed})",
            f"not boolean({detector.well_formed})",
        ),
        "gazetteer": (detector.listed, detector.barred),
        "cue": (
            preceded_by_cue(detector.cues, 2),
            preceded_by_cue(any_of(NON_PII_CUES), 1),
        ),
        "setting": ("false", has_adjacent_symbol),
    }
    cases = (
        f"case when {vote_conditions[name][1]} then -1 when {vote_conditions[name][0]} then 1 else 0 end"
        for name in LABELLERS
    )
    return f"array({', '.join(cases)})"


def _length_band() -> Column:
    return F.expr(f"int(least(floor(log2(end - start)), {_BANDS - 1}))")


def _predict_probability(model: SpanModel) -> Column:
    log_odds = (
        F.lit(model.detector_weights)[F.col("detector")]
        + F.lit(model.length_weights)[_length_band()]
    )
    log_odds += sum(
        F.col("votes")[index] * weight
        for index, weight in enumerate(model.vote_weights)
    )
    return 1 / (1 + F.exp(-log_odds))
