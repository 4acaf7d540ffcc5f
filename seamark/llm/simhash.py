"""SimHash near-duplicate detection: find documents whose 64-bit fingerprints are within a small Hamming distance.

Distinct fingerprints are bucketed into tiles, and tile pairs are compared exactly using XOR and popcount. The
difference between two popcounts is a lower bound on the Hamming distance, and this also holds for each bit segment.
Each tile therefore holds fingerprints with the same popcount in every segment, and a tile pair is pruned when the
sum of its popcount differences exceeds the radius. Pruning causes no false negatives. The number of segments grows
with the number of fingerprints, so the number of comparisons per tile grows only slowly with the corpus.

Identical fingerprints are deduplicated before comparison. Large groups of similar fingerprints are split across many
tiles, and each tile pair emits a spanning forest rather than all of its edges.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import batched, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seamark.llm.columns import document_key, apply_text_udf, unwrap_rows, wrap_rows
from seamark.operators.components import (
    connected_components,
    find_local_roots,
    with_component,
)
from seamark.operators.joins import lookup
from seamark.sources.tables import materialize

SHINGLE_WORDS = 3
MAX_HAMMING_DISTANCE = 2
TILE_SIZE = 1024

_SEED = 42
_SHINGLE_BATCH_SIZE = 2**16
_MAX_SEGMENTS = 16
_MAX_NEIGHBOURS = 1024


def fingerprint(text: Column | str = "text", shingle: int = SHINGLE_WORDS) -> Column:
    """Compute a text's SimHash as a bigint. Each bit is 1 if it is set in more than half of the shingle hashes.

    Text is ASCII-lowercased and split on whitespace, and each shingle is joined with spaces and hashed with XXH64.
    A text with fewer than `shingle` words forms one shingle. Null texts and texts without words have fingerprint 0.
    """
    return apply_text_udf(partial(_fingerprint_batch, shingle), "bits bigint", text)[
        "bits"
    ]


def group_near_duplicates(
    docs: DataFrame,
    shingle: int = SHINGLE_WORDS,
    radius: int = MAX_HAMMING_DISTANCE,
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """Add each document's `fingerprint` and `component_id`, the smallest id in its connected component.

    Fingerprints are connected if their Hamming distance is at most `radius`. Texts without words are grouped together.
    Rows with null ids are grouped like any other, and `component_id` is null only if every id in the group is null.
    """
    members = _assign_groups(docs, shingle, radius, tile_size)
    grouped = lookup(
        wrap_rows(docs, identity=document_key()), members, ["identity"], like=members
    )
    return unwrap_rows(
        grouped, {"fingerprint": F.col("bits"), "component_id": F.col("first.doc_id")}
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle: int = SHINGLE_WORDS,
    radius: int = MAX_HAMMING_DISTANCE,
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """Keep exactly one row with the smallest id per near-duplicate group, even if the input has duplicate rows."""
    representatives = (
        _assign_groups(docs, shingle, radius, tile_size)
        .filter("identity = first")
        .select("identity")
    )
    representative_rows = wrap_rows(docs, identity=document_key()).join(
        representatives, "identity", "left_semi"
    )
    return unwrap_rows(representative_rows.dropDuplicates(["identity"]), {})


def build_fingerprint_edges(
    fingerprints: DataFrame,
    radius: int = MAX_HAMMING_DISTANCE,
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """Build (`one`, `other`) edges between distinct `bits`, giving the same components as all pairs within `radius`."""
    boundaries = _segment_boundaries(fingerprints.count(), radius, tile_size)
    masks = [
        np.uint64((1 << high) - (1 << low)).astype(np.int64)
        for low, high in zip(boundaries, boundaries[1:])
    ]
    with_popcounts = fingerprints.withColumn(
        "counts", F.array(*(F.bit_count(F.expr(f"bits & {mask}L")) for mask in masks))
    )
    tile_counts = with_popcounts.groupBy("counts").agg(
        F.ceil(F.count("*") / tile_size).alias("tiles")
    )
    with_tile_counts = lookup(
        with_popcounts, tile_counts, ["counts"], "inner", expect_few=True
    )
    tiles = with_tile_counts.groupBy(
        "counts", F.expr("pmod(xxhash64(bits), tiles) as tile")
    )
    tiles = materialize(
        tiles.agg(
            F.collect_list("bits").alias("members"), F.max("tiles").alias("tiles")
        ),
        "tiles",
    )

    offsets = F.expr(
        f"array({', '.join(f'array{(*offset, 0)}' for offset in _neighbour_offsets(len(masks), radius))})"
    )
    neighbours = tiles.select("counts", "tile", F.explode(offsets).alias("step"))
    neighbours = neighbours.selectExpr(
        "counts",
        "tile",
        "transform(counts, (count, place) -> count + step[place]) as other_counts",
    )
    other_tile_counts = tiles.select(
        F.col("counts").alias("other_counts"), "tiles"
    ).distinct()
    pairs = neighbours.join(other_tile_counts, "other_counts").withColumn(
        "other_tile", F.explode(F.expr("sequence(0L, tiles - 1)"))
    )
    pairs = pairs.filter("counts != other_counts or tile <= other_tile")

    tiles = tiles.drop("tiles")
    pairs = pairs.join(tiles, ["counts", "tile"])
    pairs = pairs.join(
        tiles.toDF("other_counts", "other_tile", "others"),
        ["other_counts", "other_tile"],
    )
    return pairs.select("members", "others").mapInArrow(
        partial(_compare_tiles, radius), "one bigint, other bigint"
    )


def _assign_groups(
    docs: DataFrame, shingle: int, radius: int, tile_size: int
) -> DataFrame:
    """Map each distinct `identity` to its fingerprint (`bits`) and the key of its group's representative (`first`)."""
    fingerprints = docs.select(
        document_key().alias("identity"), fingerprint("text", shingle).alias("bits")
    )
    fingerprints = materialize(fingerprints.distinct(), "fingerprints")
    min_key = F.expr("min_by(first, struct(first.doc_id is null, first)) as first")
    distinct = materialize(
        fingerprints.withColumnRenamed("identity", "first")
        .groupBy("bits")
        .agg(min_key),
        "distinct",
    )
    components = connected_components(
        build_fingerprint_edges(distinct.select("bits"), radius, tile_size)
    )
    assignments = materialize(
        with_component(distinct, "bits", components, "component"), "placed"
    )
    representatives = lookup(
        assignments.drop("first"),
        assignments.groupBy("component").agg(min_key),
        ["component"],
        expect_few=True,
    )
    return materialize(
        lookup(
            fingerprints, representatives.select("bits", "first"), ["bits"], "inner"
        ),
        "members",
    )


def _segment_boundaries(
    num_fingerprints: int, radius: int, tile_size: int
) -> list[int]:
    """Split the 64 bits into enough segments that fingerprints with the same popcounts fill about one tile."""

    def estimate_bucket_size(num_segments: int) -> float:
        return num_fingerprints * (math.pi * 64 / num_segments) ** (-num_segments / 2)

    num_segments = 1
    while (
        num_segments < _MAX_SEGMENTS and estimate_bucket_size(num_segments) > tile_size
    ):
        if len(_neighbour_offsets(num_segments + 1, radius)) > _MAX_NEIGHBOURS:
            break
        num_segments += 1
    return [64 * index // num_segments for index in range(num_segments + 1)]


def _neighbour_offsets(num_segments: int, radius: int) -> list[tuple[int, ...]]:
    """List the per-segment popcount offsets within `radius`, keeping only one of each pair of opposite offsets."""
    offsets = [()]
    for _ in range(num_segments):
        budgets = [(offset, radius - sum(map(abs, offset))) for offset in offsets]
        offsets = [
            (*offset, delta)
            for offset, remaining in budgets
            for delta in range(-remaining, remaining + 1)
        ]
    return [offset for offset in offsets if offset >= (0,) * num_segments]


def _fingerprint_batch(shingle: int, texts: pa.Array) -> dict:
    encoded = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
    return {
        "bits": np.array(
            [_fingerprint_words(text.lower().split(), shingle) for text in encoded],
            np.int64,
        )
    }


def _fingerprint_words(words: list[bytes], shingle: int) -> int:
    shingles = map(
        b" ".join,
        zip(
            *(islice(words, offset, None) for offset in range(min(shingle, len(words))))
        ),
    )
    votes = np.zeros(64, np.int64)
    for hashes in batched(
        map(xxhash.xxh64_intdigest, shingles, repeat(_SEED)), _SHINGLE_BATCH_SIZE
    ):
        bits = np.unpackbits(np.array(hashes, ">u8").view(np.uint8)).reshape(-1, 64)
        votes += 2 * bits.sum(axis=0, dtype=np.int32) - len(hashes)
    return int.from_bytes(np.packbits(votes > 0).tobytes(), signed=True)


def _compare_tiles(
    radius: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for left_tile, right_tile in zip(*batch.columns, strict=True):
            left = left_tile.values.to_numpy()
            right = right_tile.values.to_numpy()
            rows, columns = np.nonzero(
                np.bitwise_count((left[:, None] ^ right).view(np.uint64)) <= radius
            )
            nodes, roots = find_local_roots(left[rows], right[columns])
            if (is_non_root := nodes != nodes[roots]).any():
                yield pa.record_batch(
                    {"one": nodes[roots][is_non_root], "other": nodes[is_non_root]}
                )
