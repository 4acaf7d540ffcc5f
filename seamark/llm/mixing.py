"""Mix sources to target weights by entropy balancing, using only built-in Spark functions.

Among all sampling rates that give each source its target word count, entropy balancing selects those closest in
relative entropy to sampling every document once. The rates are exponentially tilted: a document's rate is
`min(max_copies, exp(tilt * size / mean_size))`, with one tilt per source. The tilts minimise a convex dual, whose
gradient and diagonal Hessian are sums over documents, so each Newton iteration is one aggregation. The rates are then
rounded to integer copy counts in a way that preserves each source's total.

Per-source state stays in DataFrames throughout, so any number of sources and heavily skewed sources are supported.
"""

import warnings
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seamark.llm.columns import unwrap_rows, word_count, wrap_rows
from seamark.operators.joins import lookup
from seamark.operators.ordering import KeyOrder, number_rows
from seamark.sources.tables import materialize

BUDGET = 1.5
MAX_COPIES = 2

_TOLERANCE = 1e-4
_MAX_ITERATIONS = 100

# Sources are few and skewed, so even small ones are split across tasks.
_MIN_ROWS_PER_SLICE = 64


def mix_sources(
    docs: DataFrame,
    weights: DataFrame | Sequence[float],
    budget: float = BUDGET,
    max_copies: int = MAX_COPIES,
    seed: int = 0,
) -> DataFrame:
    """Add `size` in words, `source_size`, the source's `target`, and the document's `rate` and integer `copies`.

    `weights` is either a DataFrame of `source` and `weight`, where missing sources get zero weight, or a list assigned
    round-robin to the sources in code point order, with null last. A total of `budget` times the corpus size is
    allocated by weight. Each source is capped at `max_copies` times its own size, and the excess is redistributed.

    A null source is treated like any other. A text without words, including null, has size 0 and no copies. Rounding
    is deterministic given `seed`, id and size, so reruns match and rows with equal values get the same copy count.
    """
    sized_docs = wrap_rows(docs, group=F.struct("source"), size=word_count())
    sized_docs = sized_docs.withColumn(
        "draw", F.xxhash64(F.lit(seed), "row.doc_id", "size")
    )
    sampling_units = materialize(
        sized_docs.groupBy("group", "size", "draw").agg(F.count("*").alias("n_docs")),
        "lots",
    )
    size_histogram = materialize(
        sampling_units.groupBy("group", "size").agg(F.sum("n_docs").alias("n_docs")),
        "lengths",
    )

    agg_exprs = [
        "sum(size * n_docs) as source_size",
        "greatest(sum(size * n_docs) / sum(n_docs), 1e-9) as mean_size",
    ]
    sources = materialize(
        _with_weights(
            materialize(
                size_histogram.groupBy("group").agg(*map(F.expr, agg_exprs)), "sources"
            ),
            weights,
        ),
        "sources",
    )
    sources = _solve_tilts(
        size_histogram, _with_targets(sources, budget, max_copies), max_copies
    )
    sources = _with_cutoffs(sampling_units, sources, max_copies)

    mixed = lookup(sized_docs, sources, ["group"], like=sampling_units).withColumn(
        "rate", _sampling_rate(max_copies)
    )
    added_cols = {
        column: F.col(column) for column in ("size", "source_size", "target", "rate")
    }
    return unwrap_rows(mixed, {**added_cols, "copies": _copy_count()})


def explode_copies(mixed: DataFrame) -> DataFrame:
    """Repeat each row `copies` times, adding a 1-based `copy` index."""
    return mixed.filter("copies > 0").withColumn(
        "copy", F.explode(F.sequence(F.lit(1), "copies"))
    )


def _with_weights(
    sources: DataFrame, weights: DataFrame | Sequence[float]
) -> DataFrame:
    if isinstance(weights, DataFrame):
        source_weights = weights.groupBy(F.struct("source").alias("group")).agg(
            F.sum("weight").alias("weight")
        )
        return sources.join(source_weights, "group", "left").withColumn(
            "weight", F.expr("greatest(double(weight), 0d)")
        )
    ranked = number_rows(
        sources.withColumn("is_null", F.isnull("group.source")),
        ["is_null", "group"],
        "rank",
    )
    weight = F.lit([float(weight) for weight in weights])[
        ((F.col("rank") - 1) % len(weights)).cast("int")
    ]
    return ranked.select(*sources.columns, weight.alias("weight"))


def _with_targets(sources: DataFrame, budget: float, max_copies: int) -> DataFrame:
    """Add `target` by water-filling: raise the words per unit weight until uncapped sources use the remaining budget."""
    level, prev_n_capped = 0.0, -1
    while True:
        is_capped = (
            f"(weight > 0 and {max_copies} * source_size <= {level!r}d * weight)"
        )
        remaining_budget = f"sum(({float(budget)!r}d - if({is_capped}, {max_copies}, 0)) * source_size)"
        agg_exprs = [
            f"count_if({is_capped})",
            f"try_divide({remaining_budget}, sum(if({is_capped}, 0, weight)))",
        ]
        n_capped, next_level = sources.selectExpr(*agg_exprs).first()
        if n_capped == prev_n_capped or next_level is None:
            return sources.withColumn(
                "target",
                F.expr(
                    f"least(double({max_copies} * source_size), {level!r}d * weight)"
                ),
            )
        level = max(level, next_level)
        prev_n_capped = n_capped


def _sampling_rate(max_copies: int) -> Column:
    """Return a document's sampling rate. A zero or capped target implies an infinite tilt and needs no solving."""
    return F.expr(
        f"""case when size = 0 or target = 0 then 0d when target >= {max_copies} * source_size then {max_copies}d
            else least({max_copies}d, exp(tilt * size / mean_size)) end"""
    )


def _solve_tilts(
    size_histogram: DataFrame, sources: DataFrame, max_copies: int
) -> DataFrame:
    """Solve the dual with Newton's method, falling back to bisection when a step leaves the bracketing interval."""
    fixed_cols = ["group", "source_size", "mean_size", "target"]
    state = sources.selectExpr(
        *fixed_cols, "0d as tilt", "double('-inf') as low", "double('inf') as high"
    )
    agg_exprs = [
        "sum(n_docs * size * rate) - target as gradient",
        f"sum(if(rate < {max_copies} or tilt <= 0, n_docs * size * rate * size / mean_size, 0)) as hessian",
    ]
    for _ in range(_MAX_ITERATIONS):
        rates = lookup(size_histogram, state, ["group"], "inner").withColumn(
            "rate", _sampling_rate(max_copies)
        )
        step = rates.groupBy(*state.columns).agg(*map(F.expr, agg_exprs))
        step = step.withColumns(
            {
                "is_solved": F.expr(f"abs(gradient) <= {_TOLERANCE} * target"),
                "low": F.expr("if(gradient < 0, tilt, low)"),
                "high": F.expr("if(gradient > 0, tilt, high)"),
                # Round to single precision to mask differences in summation order, so reruns are reproducible.
                "newton": F.expr("double(float(tilt - try_divide(gradient, hessian)))"),
            }
        )
        next_tilt = "case when is_solved then tilt when newton > low and newton < high then newton else (low + high) / 2 end"
        step = materialize(
            step.selectExpr(
                *fixed_cols, f"{next_tilt} as tilt", "low", "high", "is_solved"
            ),
            "tilts",
        )
        state = step.drop("is_solved")
        if step.filter("not is_solved").isEmpty():
            break
    else:
        warnings.warn(
            "the tilts of some sources did not converge", RuntimeWarning, stacklevel=3
        )
    return state.drop("low", "high")


def _sampling_priority() -> Column:
    """Return the Pareto sampling rank. Documents whose rate has a larger fractional part are rounded up earlier."""
    uniform = f"((shiftrightunsigned(draw, 12) + 0.5d) / {2**52}d)"
    return F.expr(
        f"try_divide({uniform} * (1 - rate % 1), (1 - {uniform}) * (rate % 1))"
    )


def _is_rounded_up() -> Column:
    return (_sampling_priority() <= F.col("cutoff")).eqNullSafe(
        True
    ) != F.array_contains("flipped", F.col("draw"))


def _copy_count() -> Column:
    return F.floor("rate") + _is_rounded_up().cast("bigint")


def _with_cutoffs(
    sampling_units: DataFrame, sources: DataFrame, max_copies: int
) -> DataFrame:
    """Add each source's priority `cutoff` for rounding up, and the `flipped` draws whose rounding is inverted.

    Documents are rounded up in priority order while their cumulative size fits within the source's gap to its target.
    The document whose size is closest to the remaining gap is then rounded up too. Finally, one document's rounding is
    flipped if that reduces the error further.
    """
    rates = lookup(sampling_units, sources, ["group"], "inner").withColumn(
        "rate", _sampling_rate(max_copies)
    )
    rates = rates.select(
        "group",
        "draw",
        "rate",
        F.expr("size * n_docs as words"),
        _sampling_priority().alias("priority"),
    )
    rates = materialize(rates, "rated")
    floor_totals = rates.groupBy("group").agg(
        F.expr("sum(words * floor(rate)) as taken")
    )
    sources = materialize(
        sources.join(floor_totals, "group")
        .withColumn("gap", F.expr("target - taken"))
        .drop("taken"),
        "gaps",
    )
    rates = rates.filter("priority is not null")

    def apply_adjustments(
        sources: DataFrame, adjustments: DataFrame, flipped_sql: str
    ) -> DataFrame:
        updates = {
            "gap": F.expr("gap - coalesce(words, 0)"),
            "flipped": F.expr(flipped_sql),
        }
        return materialize(
            sources.join(adjustments, "group", "left")
            .withColumns(updates)
            .drop("words", "draw"),
            "gaps",
        )

    order = KeyOrder(rates, ["group"], ["priority", "draw"], _MIN_ROWS_PER_SLICE)
    within_gap = lookup(
        order.scan(rates, totals={"so_far": "words"}), sources, ["group"], like=rates
    )
    within_gap = within_gap.filter("so_far <= gap").groupBy("group")
    cutoffs = within_gap.agg(
        F.max("priority").alias("cutoff"), F.max("so_far").alias("words")
    )
    sources = apply_adjustments(sources, cutoffs, "cast(array() as array<bigint>)")
    toggle_sql = """case when draw is null then flipped when array_contains(flipped, draw) then array_remove(flipped, draw)
        else array_append(flipped, draw) end"""
    for candidate_filter in ("gap > 0 and words > 0", "abs(gap - words) < abs(gap)"):
        word_delta = F.when(_is_rounded_up(), -F.col("words")).otherwise(F.col("words"))
        candidates = (
            lookup(rates, sources, ["group"])
            .withColumn("words", word_delta)
            .filter(candidate_filter)
        )
        best_flips = candidates.groupBy("group").agg(
            F.expr("min(struct(abs(gap - words), priority, draw, words)) as best")
        )
        sources = apply_adjustments(
            sources, best_flips.select("group", "best.draw", "best.words"), toggle_sql
        )
    return sources.drop("gap")
