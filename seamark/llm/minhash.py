"""MinHash signatures and near-duplicate clustering with locality-sensitive hashing (LSH).

For each of many universal hash permutations, a signature stores 16 bits of the minimum hash over a text's shingles.
The fraction of positions at which two signatures match estimates the Jaccard similarity of the shingle sets. Texts
that match on an entire band share an LSH bucket, and are linked once their exact Jaccard similarity is verified. With
25 bands of 5, the false negative rate is 1 in 20,000 at a similarity of exactly 0.8, and negligible at 0.9.

Shingles are n-grams of whitespace-separated words, with A-Z lowercased. A text shorter than the shingle length is a
single shingle. Texts without words, including null, share one signature and one cluster, and match no other text.
"""

from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seamark.llm.columns import apply_text_udf, unwrap_rows, wrap_rows
from seamark.llm.words import Words, odd_constants, find_run_starts, mix64
from seamark.operators.components import (
    connected_components,
    find_local_roots,
    with_component,
)
from seamark.operators.joins import BITMAP_FILTER_CAPACITY, lookup, bitmap_prefilter
from seamark.sources.tables import materialize

SHINGLE_WORDS = 5
THRESHOLD = 0.8
BANDS = 25
BAND_WIDTH = 5
TILE_TEXTS = 64

_SHINGLES_AT_ONCE = 2**15
_ROUNDING = 1e-9


def signature(
    text: Column | str = "text",
    shingle: int = SHINGLE_WORDS,
    size: int = BANDS * BAND_WIDTH,
) -> Column:
    """Return the MinHash signature of a text: two bytes for each of `size` permutations."""

    def compute_batch(texts: pa.Array) -> dict:
        min_hashes, _ = _compute_signatures(texts, shingle, size)
        return {
            "signature": pa.array(
                [row.tobytes() for row in min_hashes.astype(">u2")], pa.binary()
            )
        }

    return apply_text_udf(compute_batch, "signature binary", text)["signature"]


def signature_similarity(one: Column | str, other: Column | str) -> Column:
    """Return the fraction of positions at which two signatures match, from 0 to 1."""

    def compute_match_ratio(pair: Column) -> Column:
        positions = F.sequence(F.lit(1), F.length(pair[0]), F.lit(2))
        matches = F.filter(
            positions,
            lambda pos: F.substring(pair[0], pos, 2) == F.substring(pair[1], pos, 2),
        )
        return F.size(matches) / F.size(positions)

    # Pass the signatures as a lambda argument so they are evaluated once rather than at every position.
    return F.transform(F.array(F.array(one, other)), compute_match_ratio)[0]


def cluster_near_duplicates(
    docs: DataFrame,
    threshold: float = THRESHOLD,
    shingle: int = SHINGLE_WORDS,
    bands: int = BANDS,
    band_width: int = BAND_WIDTH,
    tile_texts: int = TILE_TEXTS,
) -> DataFrame:
    """Return each `doc_id` and its `class_id`, the smallest id reachable via edges of at least `threshold` similarity.

    The result has one row per id. Rows that share an id count as one document, and rows with a null id are excluded.

    Texts with identical shingles are deduplicated first. Each text is then verified against the first member of each
    of its buckets, which connects large groups of near-duplicates at linear cost. Only members still outside their
    bucket's largest component are verified against the rest of the bucket, in tiles of about `tile_texts` texts. If
    there are many, as when thousands of texts share a long passage, shingle counts first prune pairs that cannot match.
    """
    docs = docs.select("doc_id", "text").filter("doc_id is not null")
    sketch = apply_text_udf(
        partial(_band_keys, shingle, bands, band_width),
        "digest binary, buckets array<bigint>",
    )
    sketches = materialize(
        docs.select("doc_id", sketch.alias("sketch")).select("doc_id", "sketch.*"),
        "signed",
    )
    representatives = materialize(
        sketches.groupBy("digest", "buckets").agg(F.min("doc_id").alias("node")),
        "originals",
    )
    members = _find_candidate_buckets(representatives)

    texts = materialize(
        _get_node_texts(docs, members.select("node").distinct()), "texts"
    )
    verify = partial(
        _verified_links, texts, partial(_verify_tile, shingle, threshold), tile_texts
    )

    initial_assignments = members.selectExpr(
        "first as crowd", "node", "node as part", "node = first as is_probe"
    ).distinct()
    components = connected_components(verify(initial_assignments))
    labelled_members = materialize(
        with_component(
            members.filter("node != first and size > 2"), "node", components, "part"
        ),
        "placed",
    )
    edges = verify(
        _plan_bucket_comparisons(
            labelled_members, texts, shingle, threshold, tile_texts
        )
    ).union(components)

    doc_nodes = lookup(
        sketches.select("doc_id", "digest"),
        representatives.select("digest", "node"),
        ["digest"],
        "inner",
    )
    components = connected_components(
        edges.union(doc_nodes.filter("doc_id != node").select("node", "doc_id"))
    )
    cluster_ids = materialize(
        components.groupBy("component").agg(F.min("node").alias("class_id")), "names"
    )
    clusters = lookup(components, cluster_ids, ["component"], "inner").selectExpr(
        "node as doc_id", "class_id"
    )
    clusters = sketches.select("doc_id").distinct().join(clusters, "doc_id", "left")
    return materialize(
        clusters.selectExpr("doc_id", "coalesce(class_id, doc_id) as class_id"),
        "classes",
    )


def with_class_id(df: DataFrame, clusters: DataFrame) -> DataFrame:
    """Add the `class_id` from `cluster_near_duplicates` by joining on `doc_id`. It is null where `doc_id` is null."""
    joined = lookup(
        wrap_rows(df, doc_id=F.col("doc_id")), clusters, ["doc_id"], like=clusters
    )
    return unwrap_rows(joined, {"class_id": F.col("class_id")})


def _find_candidate_buckets(representatives: DataFrame) -> DataFrame:
    """Return `bucket`, `node`, and the bucket's `first` node and `size`, deduplicating buckets with the same members."""
    members = representatives.select("node", F.explode("buckets").alias("bucket"))
    agg_exprs = [
        "min(node) as first",
        "count(*) as size",
        "bit_xor(xxhash64(node)) as content",
    ]
    buckets = members.groupBy("bucket").agg(*map(F.expr, agg_exprs)).filter("size > 1")
    buckets = (
        buckets.groupBy("first", "size", "content")
        .agg(F.min("bucket").alias("bucket"))
        .drop("content")
    )
    buckets = materialize(buckets, "buckets")
    return materialize(
        lookup(
            materialize(bitmap_prefilter(members, buckets, "bucket"), "seats"),
            buckets,
            ["bucket"],
            "inner",
        ),
        "members",
    )


def _get_node_texts(docs: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return the texts of `nodes`, possibly with a few false positives.

    The texts are shuffled only if the node count exceeds the bitmap filter's capacity.
    """
    texts = bitmap_prefilter(docs.toDF("node", "text"), nodes, "node")
    return (
        texts
        if nodes.count() <= BITMAP_FILTER_CAPACITY
        else texts.join(nodes, "node", "left_semi")
    )


def _plan_bucket_comparisons(
    labelled_members: DataFrame,
    texts: DataFrame,
    shingle: int,
    threshold: float,
    tile_texts: int,
) -> DataFrame:
    """Assign comparison groups covering all pairs in a bucket that are in different components and may still match.

    At least one text of such a pair is outside the bucket's largest component (`is_stray`). At threshold t, both texts
    share at least a fraction t of their shingles, and the shorter one shares at least 2t / (1 + t) (`is_central`).
    """
    component_sizes = (
        labelled_members.groupBy("bucket", "part")
        .agg(F.count("*").alias("texts"))
        .groupBy("bucket")
    )
    agg_exprs = [
        "max_by(part, struct(texts, part)) as largest",
        "sum(texts) - max(texts) as strays",
    ]
    unresolved_buckets = materialize(
        component_sizes.agg(*map(F.expr, agg_exprs)).filter("strays > 0"), "unsettled"
    )
    members = lookup(
        labelled_members, unresolved_buckets, ["bucket"], "inner"
    ).withColumn("is_stray", F.expr("part != largest"))
    needs_pruning = F.col("strays") > tile_texts
    assignments = _assign_comparison_groups(
        members.filter(~needs_pruning), "bucket", "is_stray", "true"
    )
    if unresolved_buckets.filter(needs_pruning).isEmpty():
        return assignments

    candidates = members.filter(needs_pruning)
    overlaps = _compute_shingle_overlap(
        texts, candidates.select("node", "part").distinct(), shingle
    )
    candidates = materialize(
        candidates.join(overlaps.filter(F.col("share") >= threshold), "node"), "crowded"
    )
    candidates = candidates.withColumn(
        "is_central", F.col("share") >= 2 * threshold / (1 + threshold) - _ROUNDING
    )
    assignments = assignments.union(
        _assign_comparison_groups(
            candidates, "bucket", "is_stray and is_central", "true"
        )
    )
    return assignments.union(
        _assign_comparison_groups(
            candidates,
            "~bucket",
            "is_stray and not is_central",
            "is_central and not is_stray",
        )
    )


def _assign_comparison_groups(
    members: DataFrame, group_key: str, probe_filter: str, candidate_filter: str
) -> DataFrame:
    """Emit a probe row per member matching `probe_filter` and a candidate row per member matching `candidate_filter`."""
    sides_sql = f"explode(array_compact(array(if({probe_filter}, true, null), if({candidate_filter}, false, null))))"
    return members.selectExpr(
        f"{group_key} as crowd", "node", "part", f"{sides_sql} as is_probe"
    )


def _compute_shingle_overlap(
    texts: DataFrame, nodes: DataFrame, shingle: int
) -> DataFrame:
    """Return `share`, the fraction of each node's shingles that also occur in another component.

    Duplicate rows for an id can only increase it.
    """
    hashes = apply_text_udf(partial(_shingle_hashes, shingle), "hashes array<bigint>")[
        "hashes"
    ]
    shingle_sets = (
        bitmap_prefilter(texts, nodes, "node")
        .join(nodes, "node")
        .select("node", "part", F.array_distinct(hashes).alias("own"))
    )
    node_shingles = materialize(shingle_sets, "shingles").selectExpr(
        "node", "part", "size(own) as size", "own"
    )
    node_shingles = node_shingles.selectExpr(
        "node", "part", "size", "explode(own) as shingle"
    )
    shared = (
        node_shingles.groupBy("shingle")
        .agg(F.expr("min(part) != max(part) as is_common"))
        .filter("is_common")
    )
    node_shingles = lookup(
        node_shingles,
        materialize(shared.select("shingle"), "common"),
        ["shingle"],
        "left_semi",
    )
    return node_shingles.groupBy("node").agg(F.expr("count(*) / min(size) as share"))


def _verified_links(
    texts: DataFrame, verify_tile: Callable, tile_texts: int, seats: DataFrame
) -> DataFrame:
    """Verify probes against candidates within each comparison group (`crowd`) of the assignments in `seats`.

    Each call to `verify_tile` receives one block of probes and one block of candidates.
    """
    seats = materialize(seats, "seats")
    block_counts = [
        f"ceil(count_if({side}) / {tile_texts})"
        for side in ("is_probe", "not is_probe")
    ]
    grid_sizes = seats.groupBy("crowd").agg(
        F.expr(block_counts[0]).alias("rows"), F.expr(block_counts[1]).alias("columns")
    )
    members = lookup(
        seats,
        grid_sizes.filter("rows > 0 and columns > 0"),
        ["crowd"],
        "inner",
        expect_few=True,
    )
    tiles_sql = """if(is_probe,
        transform(sequence(0L, columns - 1), place -> pmod(xxhash64(node), rows) * columns + place),
        transform(sequence(0L, rows - 1), place -> place * columns + pmod(xxhash64(node), columns)))"""
    tile_members = materialize(
        members.selectExpr(
            "crowd", f"explode({tiles_sql}) as tile", "node", "part", "is_probe"
        ),
        "seated",
    )
    tile_inputs = lookup(
        tile_members, bitmap_prefilter(texts, tile_members, "node"), ["node"], "inner"
    )
    return tile_inputs.groupBy("crowd", "tile").applyInArrow(
        lambda tile: verify_tile(tile), "one bigint, other bigint"
    )


def _verify_tile(shingle: int, threshold: float, tile: pa.Table) -> pa.Table:
    """Return a spanning forest of the verified edges between the probes' components and those of the other texts."""
    component_ids = tile["part"].to_numpy()
    is_probe = tile["is_probe"].to_numpy()
    words = Words.of(tile["text"], lower=True)
    shingle_starts, _, hashes = words.shingles(shingle)
    unique_hashes, shingle_ids = np.unique(hashes, return_inverse=True)
    pair_keys = np.sort(words.owners[shingle_starts] * len(unique_hashes) + shingle_ids)
    text_indices, shingle_ids = np.divmod(
        pair_keys[find_run_starts(pair_keys)], max(len(unique_hashes), 1)
    )
    set_sizes = np.bincount(text_indices, minlength=len(component_ids))

    adjacency = np.zeros((len(component_ids), len(component_ids)), bool)
    for probe in np.flatnonzero(is_probe):
        in_probe = np.zeros(len(unique_hashes), bool)
        in_probe[shingle_ids[text_indices == probe]] = True
        overlaps = np.bincount(
            text_indices[in_probe[shingle_ids]], minlength=len(component_ids)
        )
        adjacency[probe] = (
            overlaps / np.maximum(set_sizes + set_sizes[probe] - overlaps, 1)
            >= threshold
        )
    nodes, roots = find_local_roots(
        *(component_ids[endpoints] for endpoints in np.nonzero(adjacency))
    )
    return pa.table({"one": nodes[roots], "other": nodes}).filter(nodes != nodes[roots])


def _shingle_hashes(shingle: int, texts: pa.Array) -> dict:
    words = Words.of(texts, lower=True)
    shingle_starts, _, hashes = words.shingles(shingle)
    return {
        "hashes": pa.ListArray.from_arrays(
            np.searchsorted(shingle_starts, words.bounds), hashes.view(np.int64)
        )
    }


def _compute_signatures(
    texts: pa.Array, shingle: int, size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's 32-bit minimum hash per permutation, and a 128-bit digest of all its shingles."""
    words = Words.of(texts, lower=True)
    shingle_starts, _, hashes = words.shingles(shingle)
    text_indices = words.owners[shingle_starts]
    factors, shifts = (odd_constants(size, seed).astype(np.uint32) for seed in (1, 2))
    min_hashes = np.full((size, len(texts)), np.iinfo(np.uint32).max, np.uint32)
    digests = np.zeros((len(texts), 2), np.uint64)
    for start in range(0, len(hashes), _SHINGLES_AT_ONCE):
        batch = slice(start, start + _SHINGLES_AT_ONCE)
        values, run_starts = hashes[batch].astype(np.uint32), find_run_starts(
            text_indices[batch]
        )
        rows = text_indices[batch][run_starts]
        batch_mins = [
            np.minimum.reduceat(values * factor + shift, run_starts)
            for factor, shift in zip(factors, shifts)
        ]
        min_hashes[:, rows] = np.minimum(min_hashes[:, rows], batch_mins)
        digests[rows] += np.add.reduceat(
            np.stack([hashes[batch], mix64(hashes[batch])], axis=1), run_starts
        )
    return min_hashes.T, digests


def _band_keys(shingle: int, bands: int, band_width: int, texts: pa.Array) -> dict:
    min_hashes, digests = _compute_signatures(texts, shingle, bands * band_width)
    weighted = min_hashes * odd_constants(bands * band_width, seed=3)
    keys = (
        mix64(weighted.reshape(len(texts), bands, band_width).sum(axis=2))
        .ravel()
        .view(np.int64)
    )
    return {
        "digest": pa.array([digest.tobytes() for digest in digests], pa.binary()),
        "buckets": pa.ListArray.from_arrays(np.arange(len(texts) + 1) * bands, keys),
    }
