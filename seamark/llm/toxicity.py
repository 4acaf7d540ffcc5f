"""Toxicity scoring that compares two Kneser-Ney language models, trained on toxic and ordinary text respectively.

The models are byte-level: each byte, and the end of the word, is predicted from up to ten preceding bytes in the word.
What they learn about a stem therefore generalizes to unseen inflected and compound insults.

Both models back off to the same trigram, bigram and unigram continuation counts, pooled over both classes.
Class-specific counts are kept only for n-grams whose document frequency differs significantly between classes. Rarer
n-grams use the pooled count, so sampling noise in ordinary vocabulary cancels exactly and cannot mask a few insults in
a long text. A text's raw score is its log-likelihood ratio per byte, which is calibrated to a probability by
cross-validation.

Counts and probabilities are stored in Spark tables, so they can be any size. Scoring needs only the n-grams on which
the two models differ. These are broadcast in shards sized by row count, and the documents are scanned once per shard.
"""

import math
from collections.abc import Callable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seamark.llm.columns import filter_documents, apply_text_udf, unwrap_rows, wrap_rows
from seamark.llm.weak_labels import logit, sigmoid
from seamark.llm.words import ALPHANUMERIC, Words, iter_chunks, find_run_starts, mix64
from seamark.operators.joins import lookup, bitmap_prefilter
from seamark.sources.tables import materialize

THRESHOLD = 0.7
DISCOUNT = 0.75
NUM_FOLDS = 4
MAX_BROADCAST_NGRAMS = 2**20

_CLASSES = ("ordinary", "toxic")
_COUNT_COLUMNS = (
    "documents",
    "occurrences",
    "context_documents",
    "context_occurrences",
    "all_documents",
)
_BACKOFF_ORDER = 3
_HISTORY_BITS = 24
_MIN_DOCUMENTS = 3
_MIN_G_STATISTIC = 10.83  # G-test critical value at p = 0.001.
_MIN_RATE_RATIO = 4
_EVIDENCE_STEPS = 2000


class ToxicityModel(NamedTuple):
    """The nonzero log-likelihood `ratio` per `gram`, and the linear calibration from mean ratio to log-odds."""

    ratios: DataFrame
    slope: float
    intercept: float


def train_toxicity_model(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Train on all documents listed in `labels`, which has the columns `doc_id` and `toxic` (0 or 1).

    Null ids and null labels are ignored. Texts are deduplicated, and conflicting labels resolve to toxic. Unless both
    classes have examples, every text gets the same score: the smoothed fraction of toxic examples.
    """
    labels = labels.filter("doc_id is not null and toxic is not null").groupBy("doc_id")
    labels = materialize(labels.agg(F.expr("max(toxic = 1) as is_toxic")), "labels")
    examples = bitmap_prefilter(docs.select("doc_id", "text"), labels, "doc_id").join(
        labels, "doc_id"
    )
    examples = materialize(
        examples.groupBy("text").agg(F.max("is_toxic").alias("is_toxic")), "examples"
    )
    n_ordinary, n_toxic = examples.selectExpr(
        "count_if(not is_toxic)", "count_if(is_toxic)"
    ).first()
    intercept = float(logit((n_toxic + 1) / (n_toxic + n_ordinary + 2)))

    ratios = build_class_models(count_ngrams(examples)).selectExpr(
        "model", "gram", "round(ln(toxic / ordinary), 5) as ratio"
    )
    ratios = materialize(ratios.filter("ratio != 0"), "ratios")
    out_of_fold_df = _with_log_ratio(
        examples,
        ratios.filter(f"model < {NUM_FOLDS}"),
        _assign_folds,
        MAX_BROADCAST_NGRAMS,
    )
    slope = _fit_platt_slope(
        out_of_fold_df, (1 / (n_ordinary + 2), (n_toxic + 1) / (n_toxic + 2)), intercept
    )
    return ToxicityModel(
        ratios.filter(f"model = {NUM_FOLDS}").drop("model"), slope, intercept
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, broadcast_ngrams: int = MAX_BROADCAST_NGRAMS
) -> DataFrame:
    """Add `log_ratio` (toxic minus ordinary log-likelihood per byte) and `toxicity` (a probability).

    Scores depend only on the text, so null or duplicate ids have no effect and identical texts get the same score. A
    text that is null or has no words gets a ratio of 0, and its toxicity is the fraction of toxic examples.
    """
    ratios = model.ratios.withColumn("model", F.lit(0))
    scored_df = _with_log_ratio(
        docs, ratios, lambda texts: np.zeros(len(texts), np.int64), broadcast_ngrams
    )
    return scored_df.withColumn(
        "toxicity",
        0.5 + 0.5 * F.tanh((model.intercept + model.slope * F.col("log_ratio")) / 2),
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the documents whose toxicity is below the threshold."""
    return filter_documents(
        docs, lambda texts: score_toxicity(texts, model), F.col("toxicity") < threshold
    )


def count_ngrams(examples: DataFrame) -> DataFrame:
    """Count `occurrences` and `documents` per `gram`, fold and class, as arrays indexed by 2 * fold + `is_toxic`.

    The lowest byte of an n-gram is the predicted byte, the next two are the bytes preceding it, and the rest is a hash
    of the eight bytes before those. Words are left-padded with zero bytes and terminated by a space.
    """
    counts = examples.mapInArrow(
        _count_batches, "gram bigint, cell bigint, occurrences bigint, documents bigint"
    )
    agg_exprs = (
        f"array({', '.join(f'sum(if(cell = {cell}, {column}, 0))' for cell in range(2 * NUM_FOLDS))}) as {column}"
        for column in ("occurrences", "documents")
    )
    return materialize(counts.groupBy("gram").agg(*map(F.expr, agg_exprs)), "ngrams")


def build_class_models(counts: DataFrame) -> DataFrame:
    """Return the `toxic` and `ordinary` conditional probabilities of each n-gram's last byte, where they differ.

    There is one `model` per fold, trained without that fold's labels, and a final one trained on all folds. Unseen
    n-grams use only the shared backoff, so they have the same probability in both classes.
    """
    cells = range(2 * NUM_FOLDS)
    totals = [
        total or 0
        for total in counts.selectExpr(
            *(f"sum(documents[{cell}])" for cell in cells)
        ).first()
    ]
    over_context = "over (partition by context)"
    ngrams = counts.selectExpr(
        "*",
        "shiftright(gram, 8) as context",
        f"{_sum_array_elements('occurrences', cells)} as total",
    )
    ngrams = ngrams.selectExpr(
        "*",
        f"count(*) {over_context} as choices",
        f"sum(total) {over_context} as context_total",
        f"array({', '.join(f'sum(documents[{cell}]) {over_context}' for cell in cells)}) as context_documents",
        f"array({', '.join(f'sum(occurrences[{cell}]) {over_context}' for cell in cells)}) as context_occurrences",
        f"array({', '.join(f'{total}L' for total in totals)}) as all_documents",
    )
    ngrams = ngrams.filter(f"choices > 1 and context_total >= {_MIN_DOCUMENTS}")
    ngrams = ngrams.withColumn(
        "model", F.expr(f"explode(sequence(0, {NUM_FOLDS}))")
    ).selectExpr(
        "model",
        "gram",
        "context",
        f"(total - {DISCOUNT}d) / (context_total - {DISCOUNT}d * choices) as shared",
        f"{DISCOUNT}d * choices / context_total as spare",
        *(
            f"{_training_count_sql(column, label)} as {label}_{column}"
            for column in _COUNT_COLUMNS
            for label in _CLASSES
        ),
    )
    ngrams = ngrams.withColumn("factors", F.expr(_class_factors_sql())).select(
        "*", "factors.*"
    )
    prob_sql = "coalesce(try_divide(shared * {0}, sum(shared * {0}) over (partition by context, model)), shared) as {0}"
    ngrams = ngrams.selectExpr(
        "model", "gram", "spare", prob_sql.format("toxic"), prob_sql.format("ordinary")
    )
    ngrams = ngrams.filter("abs(toxic - ordinary) > 1e-12").withColumn(
        "suffix", F.col("gram") % 256**_BACKOFF_ORDER
    )
    ngrams = lookup(
        materialize(ngrams, "differences"),
        _kneser_ney_backoff(counts),
        ["suffix"],
        "inner",
        expect_few=True,
    )
    smoothed_sql = "(1 - spare) * {0} + spare * backoff as {0}"
    return ngrams.selectExpr(
        "model", "gram", smoothed_sql.format("toxic"), smoothed_sql.format("ordinary")
    )


def _sum_array_elements(column: str, indices) -> str:
    return f"({' + '.join(f'{column}[{index}]' for index in indices)})"


def _training_count_sql(column: str, label: str) -> str:
    """Build SQL for a class's count over all folds except the held-out fold of the row's `model`."""
    class_idx = _CLASSES.index(label)
    return f"{_sum_array_elements(column, range(class_idx, 2 * NUM_FOLDS, 2))} - coalesce(get({column}, 2 * model + {class_idx}), 0)"


def _class_factors_sql() -> str:
    """Build SQL for the ratio of each class's n-gram rate to the pooled rate.

    If the classes do not differ significantly on the n-gram, fall back to the factors of its context, and then to 1.
    """

    def pooled(column: str) -> str:
        return f"(ordinary_{column} + toxic_{column})"

    def rate(column: str, label: str) -> str:
        class_share = f"({label}_all_documents + 1) / ({pooled('all_documents')} + 2)"
        return f"try_divide({label}_{column}, {class_share} * {pooled(column)})"

    def when_significant(documents: str, occurrences: str) -> str:
        """Build a WHEN clause that tests document counts, so a single text cannot make an n-gram class-specific."""
        terms = (
            f"coalesce({label}_{documents} * ln({rate(documents, label)}), 0)"
            for label in _CLASSES
        )
        ordinary, toxic = (rate(occurrences, label) for label in _CLASSES)
        return f"""when {pooled(documents)} >= {_MIN_DOCUMENTS} and 2 * ({" + ".join(terms)}) >= {_MIN_G_STATISTIC}
            and greatest({ordinary}, {toxic}) >= {_MIN_RATE_RATIO} * least({ordinary}, {toxic})
            then struct({ordinary} as ordinary, {toxic} as toxic)"""

    return f"""case {when_significant("documents", "occurrences")}
        {when_significant("context_documents", "context_occurrences")}
        else struct(1d as ordinary, 1d as toxic) end"""


def _kneser_ney_backoff(counts: DataFrame) -> DataFrame:
    """Return the interpolated Kneser-Ney `backoff` probability per `suffix`, from continuation counts of all orders."""

    def count_continuations(ngrams: DataFrame, order: int) -> DataFrame:
        return ngrams.groupBy((F.col("gram") % 256**order).alias("gram")).agg(
            F.count("*").alias("continuations")
        )

    def interpolate(ngrams: DataFrame, order: int) -> DataFrame:
        if order == 1:
            ngrams = ngrams.withColumn("backoff", F.lit(1 / 256))
        else:
            lower_order_df = interpolate(
                count_continuations(ngrams, order - 1), order - 1
            )
            ngrams = ngrams.withColumn("suffix", F.col("gram") % 256 ** (order - 1))
            # Safe to broadcast: there are at most 65,536 two-byte suffixes.
            ngrams = ngrams.join(F.broadcast(lower_order_df), "suffix")
        window = Window.partitionBy(F.shiftright("gram", 8))
        mass = (
            F.col("continuations")
            - DISCOUNT
            + DISCOUNT * F.count("*").over(window) * F.col("backoff")
        )
        return ngrams.select("gram", mass / F.sum("continuations").over(window)).toDF(
            "suffix", "backoff"
        )

    return interpolate(count_continuations(counts, _BACKOFF_ORDER), _BACKOFF_ORDER)


def _with_log_ratio(
    docs: DataFrame, ratios: DataFrame, model_of: Callable, broadcast_ngrams: int
) -> DataFrame:
    """Add each text's mean `log_ratio` under the model selected by `model_of`."""
    scored_df = wrap_rows(docs, log_ratio=F.lit(0.0))
    n_shards = max(1, math.ceil(ratios.count() / broadcast_ngrams))
    for shard in range(n_shards):
        shard_ratios = ratios.filter(
            f"pmod(xxhash64(model, gram), {n_shards}) = {shard}"
        )
        shard_ratios = shard_ratios.selectExpr(
            f"gram * {NUM_FOLDS} + model", "ratio"
        ).toArrow()
        table = docs.sparkSession.sparkContext.broadcast(
            [column.to_numpy() for column in shard_ratios.columns]
        )
        ratio = apply_text_udf(
            partial(_mean_ratios, table, model_of), "ratio double", "row.text"
        )["ratio"]
        scored_df = (
            materialize(scored_df, "scored") if shard else scored_df
        ).withColumn("log_ratio", F.col("log_ratio") + ratio)
    return unwrap_rows(scored_df, {"log_ratio": F.col("log_ratio")})


def _fit_platt_slope(
    out_of_fold_df: DataFrame, targets: tuple[float, float], intercept: float
) -> float:
    """Fit the Platt scaling slope by bisection on a histogram of out-of-fold scores."""
    histogram = out_of_fold_df.groupBy(
        "is_toxic", F.round(F.col("log_ratio") * _EVIDENCE_STEPS)
    ).count()
    is_toxic, bins, counts = (
        np.array(sorted(histogram.collect()), float).reshape(-1, 3).T
    )
    log_ratios = bins / _EVIDENCE_STEPS
    bin_targets = np.array(targets)[is_toxic.astype(int)]
    low, high = 0.0, 10.0 * _EVIDENCE_STEPS
    while high - low > 1e-3:
        slope = (low + high) / 2
        is_too_steep = (
            counts
            @ (log_ratios * (sigmoid(intercept + slope * log_ratios) - bin_targets))
            >= 0
        )
        low, high = (low, slope) if is_too_steep else (slope, high)
    return low


def _assign_folds(texts: pa.Array) -> np.ndarray:
    encoded = texts.cast(pa.large_binary()).fill_null(b"")
    return np.array(
        [xxhash.xxh32_intdigest(text.as_buffer()) % NUM_FOLDS for text in encoded],
        np.int64,
    )


def _extract_ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-gram ending at each word byte and word terminator, along with the index of its text."""
    words = Words.of(texts, ALPHANUMERIC, lower=True)
    word_bytes, offsets = words.spaced()
    positions = np.arange(len(word_bytes)) - np.repeat(offsets[:-1], np.diff(offsets))
    padded = np.concatenate([np.zeros(7 + _BACKOFF_ORDER, np.uint8), word_bytes])

    def pack_bytes(lag: int, width: int) -> np.ndarray:
        """For each position, pack up to `width` bytes of its word, ending `lag` bytes earlier, into an integer."""
        masks = np.array(
            [
                256 ** min(max(pos + 1 - lag, 0), width) - 1
                for pos in range(lag + width)
            ],
            np.uint64,
        )
        uint64_view = np.ndarray(
            len(word_bytes), ">u8", padded, _BACKOFF_ORDER - lag, 1
        )
        return uint64_view & masks.take(positions, mode="clip")

    history = mix64(pack_bytes(_BACKOFF_ORDER, 8)) >> (64 - _HISTORY_BITS)
    ngrams = history << (8 * _BACKOFF_ORDER) | pack_bytes(0, _BACKOFF_ORDER)
    return ngrams.view(np.int64), np.repeat(
        np.arange(len(texts)), np.diff(offsets[words.bounds])
    )


def _mean_ratios(table: Broadcast, model_of: Callable, texts: pa.Array) -> dict:
    (keys, ratios), (ngrams, text_idx) = table.value, _extract_ngrams(texts)
    key_idx = (
        pc.index_in(ngrams * NUM_FOLDS + model_of(texts)[text_idx], pa.array(keys))
        .fill_null(len(keys))
        .to_numpy()
    )
    totals = np.bincount(text_idx, np.append(ratios, 0)[key_idx], len(texts))
    return {
        "ratio": totals / np.maximum(np.bincount(text_idx, minlength=len(texts)), 1)
    }


def _count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        cells = 2 * _assign_folds(batch["text"]) + batch["is_toxic"].to_numpy(
            zero_copy_only=False
        )
        for cell in np.unique(cells):
            texts = batch["text"].filter(cells == cell)
            for chunk in iter_chunks(texts):
                ngrams, text_idx = _extract_ngrams(texts[chunk])
                keys = np.sort(ngrams << 15 | text_idx)
                bounds = np.append(find_run_starts(keys >> 15), len(keys))
                counts = {
                    "occurrences": np.diff(bounds),
                    "documents": np.diff(
                        np.searchsorted(find_run_starts(keys), bounds)
                    ),
                }
                yield pa.record_batch(
                    {
                        "gram": keys[bounds[:-1]] >> 15,
                        "cell": np.full(len(bounds) - 1, cell),
                        **counts,
                    }
                )
