"""Score document quality using weak supervision, without manual labels.

Overlapping heuristics vote on every document. Spark counts the vote patterns, at most 3^n for n heuristics, and
expectation-maximisation uses those counts to estimate each heuristic's accuracy. The posterior labels then train a
linear classifier on hashed features, which uses more signals than the heuristics and avoids their hard thresholds.
"""

from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seamark.llm.columns import annotate, filter_documents, apply_text_udf
from seamark.llm.weak_labels import (
    estimate_accuracies,
    fit_logistic,
    posterior,
    sigmoid,
)
from seamark.llm.words import Words, odd_constants, find_run_starts, mix64

MAX_TRAINING_DOCUMENTS = 8000
NUM_FEATURES = 1024
THRESHOLD = 0.5

_PRIOR = 0.8
_PENALTY = 0.1
_SHORT_WORD_COUNT_THRESHOLD = 10
_SAMPLE_STEPS = 2**40

# Bit flags for the character classes in a word. Non-ASCII characters count as lowercase letters.
_SMALL, _CAPITAL, _DIGIT, _PUNCTUATION, _SYMBOL = (1 << bit for bit in range(5))
_BYTE_CLASSES = np.full(256, _SYMBOL, np.uint8)
_BYTE_CLASSES[128:] = _BYTE_CLASSES[ord("a") : ord("z") + 1] = _SMALL
_BYTE_CLASSES[ord("A") : ord("Z") + 1] = _CAPITAL
_BYTE_CLASSES[ord("0") : ord("9") + 1] = _DIGIT
_BYTE_CLASSES[list(b".,;:!?'\"()-")] = _PUNCTUATION
_BYTE_CLASSES[list(b" \t\n\x0b\x0c\r")] = 0


class Heuristic(NamedTuple):
    """Votes -1 when a document's statistic is outside `tolerated`, and +1 when it is within `typical`, if given.

    Sentence-initial capitals and final punctuation skew the ratios of short texts, so their statistic may fall
    outside the tolerated range by a margin of `excused` words.
    """

    statistic: str
    tolerated: tuple[float, float]
    typical: tuple[float, float] | None = None
    excused: int = 0


# Statistics are fractions of a document's words, except `word_bytes`, the mean word length. The absence of one defect
# does not imply high quality, so only statistics that describe the prose as a whole cast positive votes.
HEURISTICS = (
    Heuristic("with_symbols", (0, 0.15)),
    Heuristic("without_letters", (0, 0.3)),
    Heuristic("in_capitals", (0, 0.4), excused=1),
    Heuristic("punctuated", (0, 0.7), excused=1),
    Heuristic("stuttered", (0, 0.2), excused=1),
    Heuristic("commonest_word", (0, 0.35), excused=1),
    Heuristic("repeated_triples", (0, 0.5)),
    Heuristic("word_bytes", (2.5, 15)),
    Heuristic("plain_words", (0.35, 1), (0.6, 0.97), excused=2),
    Heuristic("flowing_words", (0.2, 1), (0.4, 1), excused=1),
)


class QualityModel(NamedTuple):
    """The heuristics with their estimated accuracies, and the weights of the hashed features."""

    heuristics: Sequence[Heuristic]
    accuracies: np.ndarray
    weights: np.ndarray


def train_quality_model(
    docs: DataFrame,
    heuristics: Sequence[Heuristic] = HEURISTICS,
    training_documents: int = MAX_TRAINING_DOCUMENTS,
    num_features: int = NUM_FEATURES,
) -> QualityModel:
    """Estimate the heuristics' accuracies on all documents, then fit the classifier to the posterior labels.

    The classifier is fitted on at most `training_documents` distinct texts, sampled by hash. Only their labelled
    feature vectors, each of length `num_features`, and the vote counts are collected to the driver.
    """
    vote_column = apply_text_udf(
        lambda texts: {
            "votes": _matrix_to_list_array(
                _heuristic_votes(_profile_texts(texts), heuristics)
            )
        },
        "votes array<tinyint>",
    )
    patterns = docs.select(
        vote_column["votes"].alias("votes"), F.xxhash64("text").alias("text_hash")
    ).groupBy("votes")
    patterns = patterns.agg(
        F.count("*").alias("count"), F.approx_count_distinct("text_hash").alias("texts")
    ).toArrow()
    counts = patterns["count"].to_numpy()
    accuracies = estimate_accuracies(
        _list_array_to_matrix(patterns["votes"], len(heuristics)), counts, _PRIOR
    )

    def build_examples(texts: pa.Array) -> dict:
        profile = _profile_texts(texts)
        labels = posterior(_heuristic_votes(profile, heuristics), accuracies, _PRIOR)
        return {
            "features": _matrix_to_list_array(_extract_features(profile, num_features)),
            "label": labels,
        }

    sample_fraction = min(
        1.0, training_documents / max(patterns["texts"].to_numpy().sum(), 1)
    )
    sample = docs.select(
        "text", F.pmod(F.xxhash64("text"), F.lit(_SAMPLE_STEPS)).alias("draw")
    )
    sample = sample.filter(F.col("draw") < sample_fraction * _SAMPLE_STEPS).distinct()
    sample = sample.select(
        "draw",
        apply_text_udf(build_examples, "features array<float>, label double").alias(
            "example"
        ),
    )
    sample = (
        sample.orderBy("draw").limit(training_documents).select("example.*").toArrow()
    )
    features = _list_array_to_matrix(sample["features"], num_features).astype(
        np.float64
    )
    weights = fit_logistic(
        features, sample["label"].to_numpy(), np.ones(len(features)), _PENALTY
    )
    return QualityModel(heuristics, accuracies, weights)


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add the probability that a text is good prose, from the classifier (`quality`) and heuristics (`weak_label`).

    Scores depend only on the text, so null and duplicate ids have no effect and identical texts get identical scores.
    Null texts and texts without words get 0 for both.
    """
    return annotate(
        docs, partial(_score_texts, model), "weak_label double, quality double"
    )


def drop_low_quality(
    docs: DataFrame, model: QualityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the documents whose quality score is at least `threshold`."""
    return filter_documents(
        docs, lambda texts: score_quality(texts, model), F.col("quality") >= threshold
    )


class _TextProfile(NamedTuple):
    words: Words
    kinds: np.ndarray
    statistics: dict[str, np.ndarray]


def _profile_texts(texts: pa.Array) -> _TextProfile:
    words = Words.of(texts)
    char_classes = np.bitwise_or.reduceat(_BYTE_CLASSES[words.data], words.starts)
    has_previous = np.ones(len(words) + 1, bool)
    has_previous[words.bounds] = False
    repeats_previous = has_previous[:-1] & (words.hashes == np.roll(words.hashes, 1))
    is_wordlike = (char_classes & (_SMALL | _DIGIT | _SYMBOL)) == _SMALL

    trigram_starts = words.window_starts(3)
    trigram_text_indices, trigram_counts = _count_hashes(
        words.owners[trigram_starts], words.window_hashes(trigram_starts, 3)
    )
    top_word_counts = np.zeros(len(texts), np.int64)
    np.maximum.at(top_word_counts, *_count_hashes(words.owners, words.hashes))
    totals = {
        "with_symbols": words.per_text((char_classes & _SYMBOL) > 0),
        "without_letters": words.per_text((char_classes & (_SMALL | _CAPITAL)) == 0),
        "in_capitals": words.per_text((char_classes & (_SMALL | _CAPITAL)) == _CAPITAL),
        "punctuated": words.per_text((char_classes & (_PUNCTUATION | _SYMBOL)) > 0),
        "stuttered": words.per_text(repeats_previous),
        "commonest_word": top_word_counts,
        "repeated_triples": np.bincount(
            trigram_text_indices, trigram_counts - 1, len(texts)
        ),
        "word_bytes": words.per_text(words.ends - words.starts),
        "plain_words": words.per_text(char_classes == _SMALL),
        "flowing_words": words.per_text(
            has_previous[:-1]
            & is_wordlike
            & np.roll(is_wordlike, 1)
            & ~repeats_previous
        ),
    }
    return _TextProfile(
        words,
        char_classes,
        {name: total / np.maximum(words.counts, 1) for name, total in totals.items()},
    )


def _count_hashes(
    text_indices: np.ndarray, hashes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and occurrence count of each distinct (text, hash) pair in a chunk."""
    sorted_keys = np.sort((text_indices.astype(np.uint64) << 48) | (hashes >> 16))
    starts = find_run_starts(sorted_keys)
    return (sorted_keys[starts] >> 48).astype(np.int64), np.diff(
        starts, append=len(sorted_keys)
    )


def _heuristic_votes(
    profile: _TextProfile, heuristics: Sequence[Heuristic]
) -> np.ndarray:
    votes = np.zeros((len(profile.words.counts), len(heuristics)), np.int8)
    margin_per_word = (profile.words.counts < _SHORT_WORD_COUNT_THRESHOLD) / np.maximum(
        profile.words.counts, 1
    )
    for index, (statistic, tolerated, typical, margin_words) in enumerate(heuristics):
        values = profile.statistics[statistic]
        margin = margin_words * margin_per_word
        votes[
            (values < tolerated[0] - margin) | (values > tolerated[1] + margin), index
        ] = -1
        if typical:
            votes[(values >= typical[0]) & (values <= typical[1]), index] = 1
    votes[profile.words.counts == 0] = 0
    return votes


def _extract_features(profile: _TextProfile, num_features: int) -> np.ndarray:
    """Return a bias term plus square-rooted hashed frequencies of words, shapes, shape bigrams and statistic bins."""
    words = profile.words
    num_texts = len(profile.words.counts)
    shapes = profile.kinds.astype(np.uint64)
    lengths = np.minimum(words.ends - words.starts, 16).astype(np.uint64)
    bigram_starts = words.window_starts(2)
    word_weights = 1 / np.maximum(words.counts, 1)
    groups = [
        (words.owners, words.hashes, word_weights),
        (words.owners, shapes << 8 | lengths, word_weights),
        (
            words.owners[bigram_starts],
            shapes[bigram_starts] << 8 | shapes[bigram_starts + 1],
            word_weights,
        ),
    ]
    statistic_weights = (words.counts > 0) / len(profile.statistics)
    for values in profile.statistics.values():
        groups.append(
            (
                np.arange(num_texts),
                (8 * np.sqrt(values)).astype(np.uint64),
                statistic_weights,
            )
        )

    frequencies = np.zeros(num_texts * num_features)
    for salt, (text_indices, values, weights) in zip(
        odd_constants(len(groups), seed=4), groups, strict=True
    ):
        buckets = 1 + (mix64(values + salt) % np.uint64(num_features - 1)).astype(
            np.int64
        )
        frequencies += np.bincount(
            text_indices * num_features + buckets,
            weights[text_indices],
            num_texts * num_features,
        )
    frequencies[::num_features] = 1
    return np.sqrt(frequencies).astype(np.float32).reshape(num_texts, num_features)


def _score_texts(model: QualityModel, texts: pa.Array) -> dict:
    profile = _profile_texts(texts)
    has_words = profile.words.counts > 0
    log_odds = (_extract_features(profile, len(model.weights)) * model.weights).sum(
        axis=1
    )
    return {
        "weak_label": has_words
        * posterior(
            _heuristic_votes(profile, model.heuristics), model.accuracies, _PRIOR
        ),
        "quality": has_words * sigmoid(log_odds),
    }


def _matrix_to_list_array(matrix: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel()
    )


def _list_array_to_matrix(list_array: pa.ChunkedArray, width: int) -> np.ndarray:
    return list_array.combine_chunks().flatten().to_numpy().reshape(-1, width)
