"""Detect and remove benchmark contamination in training documents.

Both inputs are normalized the same way: A-Z is lowercased, and words are runs of letters, digits and non-ASCII
characters. A hash index of the benchmark's word n-grams is broadcast, every document n-gram is looked up in it, and
each match is verified against the actual words to rule out hash collisions. The documents are never shuffled.

A benchmark item shorter than the window is treated as a single n-gram. Null and empty texts have no words in either
input. An item with a null ID still produces matches but is not listed; duplicate item IDs are listed once. Each row
is processed independently, so null or duplicate document IDs do not affect the result.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seamark.llm.columns import filter_documents, apply_text_udf, unwrap_rows, wrap_rows
from seamark.llm.words import (
    ALPHANUMERIC,
    Words,
    iter_chunks,
    coverage_mask,
    concat_ranges,
)
from seamark.sources.tables import materialize

WINDOW_WORDS = 10
BROADCAST_TEXT_BYTES = 16 * 2**20

_SCAN_RESULT_SCHEMA = "n_words bigint, spans array<struct<start: bigint, end: bigint>>, item_ids array<string>"
_ITEM_OVERHEAD_BYTES = 16
_FILTER_BITS = 24


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    broadcast_bytes: int = BROADCAST_TEXT_BYTES,
) -> DataFrame:
    """Annotate documents with their n-gram overlap with `benchmark`, which has the columns `item_id` and `text`.

    The added columns are `n_words`; `hit_spans`, the matched word ranges (0-based, end-exclusive); `n_hit`, the
    number of matched words; and `item_ids`, the matched item IDs as sorted strings.

    At most `broadcast_bytes` of benchmark text are indexed at once. A larger benchmark is split into shards, and
    the documents are scanned once per shard.
    """
    scanned_df = wrap_rows(docs)
    for shard_df in _shard_benchmark(benchmark, broadcast_bytes):
        index = docs.sparkSession.sparkContext.broadcast(
            _build_index(shard_df.toArrow(), window)
        )
        matches = apply_text_udf(
            partial(_scan_texts, index), _SCAN_RESULT_SCHEMA, "row.text"
        )
        if "found" in scanned_df.columns:
            scanned_df = materialize(
                _merge_shard_results(scanned_df.withColumn("more", matches)), "scanned"
            )
        else:
            scanned_df = scanned_df.withColumn("found", matches)
    return unwrap_rows(
        scanned_df,
        {
            "n_words": F.col("found.n_words"),
            "hit_spans": F.col("found.spans"),
            "n_hit": F.expr(
                "aggregate(found.spans, 0L, (total, span) -> total + span.end - span.start)"
            ),
            "item_ids": F.col("found.item_ids"),
        },
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Drop documents that contain any benchmark n-gram. `options` are passed to `find_contamination`."""
    return filter_documents(
        docs, lambda texts: find_contamination(texts, benchmark, **options), "n_hit = 0"
    )


def remove_contaminated_spans(
    docs: DataFrame, benchmark: DataFrame, **options
) -> DataFrame:
    """Remove matched spans from the text, keeping all documents. `options` are passed to `find_contamination`."""

    def remove_batch_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [_remove_spans(texts[chunk], spans[chunk]) for chunk in iter_chunks(texts)]
        )

    scanned_df = find_contamination(
        wrap_rows(docs, text=F.col("text")), benchmark, **options
    )
    return unwrap_rows(
        scanned_df,
        {"text": F.arrow_udf(remove_batch_spans, "string")("text", "hit_spans")},
    )


def _shard_benchmark(benchmark: DataFrame, max_bytes: int) -> Iterator[DataFrame]:
    """Recursively hash-partition the benchmark until each shard fits in `max_bytes` or holds a single item."""
    items_df = (
        benchmark.selectExpr("string(item_id) as item_id", "text")
        .filter("text != ''")
        .distinct()
    )
    size_expr = F.sum(
        F.expr(
            f"octet_length(text) + coalesce(octet_length(item_id), 0) + {_ITEM_OVERHEAD_BYTES}"
        )
    )

    def split_shard(shard_df: DataFrame, depth: int) -> Iterator[DataFrame]:
        n_items, total_bytes = shard_df.agg(F.count("*"), size_expr).first()
        if n_items <= 1 or total_bytes <= max_bytes:
            if n_items or not depth:
                yield shard_df
            return
        n_shards = math.ceil(1.1 * total_bytes / max_bytes)
        for shard_id in range(n_shards):
            yield from split_shard(
                shard_df.filter(
                    f"pmod(xxhash64({depth}, item_id, text), {n_shards}) = {shard_id}"
                ),
                depth + 1,
            )

    return split_shard(items_df, 0)


def _build_index(items: pa.Table, window: int) -> dict:
    """Build an n-gram index sorted by hash, with a hash-prefix filter that rules out most lookups."""
    words = Words.of(items["text"], ALPHANUMERIC, lower=True)
    starts, lengths, hashes = words.shingles(window)
    normalized_text, offsets = words.spaced()
    order = np.argsort(hashes)
    prefix_filter = np.zeros(2**_FILTER_BITS, bool)
    prefix_filter[hashes >> (64 - _FILTER_BITS)] = True
    return {
        "seen": prefix_filter,
        "hashes": hashes[order],
        "starts": offsets[starts][order],
        "ends": offsets[starts + lengths][order],
        "items": words.owners[starts][order],
        "lengths": np.unique(lengths).tolist(),
        "text": normalized_text.tobytes(),
        "item_ids": items["item_id"].to_pylist(),
    }


def _find_candidates(
    index: dict, words: Words, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return parallel arrays of n-gram start positions and the index entries with a matching hash."""
    starts = words.window_starts(length)
    hashes = words.window_hashes(starts, length)
    is_candidate = index["seen"][hashes >> (64 - _FILTER_BITS)]
    low, high = (
        np.searchsorted(index["hashes"], hashes[is_candidate], side)
        for side in ("left", "right")
    )
    return np.repeat(starts[is_candidate], high - low), concat_ranges(low, high - low)


def _scan_texts(broadcast: Broadcast, texts: pa.Array) -> dict:
    index = broadcast.value
    words = Words.of(texts, ALPHANUMERIC, lower=True)
    data = words.data.tobytes()
    is_hit = np.zeros(len(words), bool)
    item_ids = [set() for _ in texts]
    for length in index["lengths"]:
        for start, entry in zip(*_find_candidates(index, words, length), strict=True):
            word_slices = map(
                slice,
                words.starts[start : start + length],
                words.ends[start : start + length],
            )
            ngram = b"".join(data[word_slice] + b" " for word_slice in word_slices)
            if ngram == index["text"][index["starts"][entry] : index["ends"][entry]]:
                is_hit[start : start + length] = True
                item_ids[words.owners[start]].add(
                    index["item_ids"][index["items"][entry]]
                )

    span_starts, span_ends = words.runs(is_hit)
    doc_offsets = words.bounds[words.owners[span_starts]]
    spans = pa.StructArray.from_arrays(
        [span_starts - doc_offsets, span_ends - doc_offsets], ["start", "end"]
    )
    return {
        "n_words": words.counts,
        "spans": pa.ListArray.from_arrays(
            np.searchsorted(span_starts, words.bounds), spans
        ),
        "item_ids": pa.array(
            [sorted(matched_ids - {None}) for matched_ids in item_ids],
            pa.list_(pa.string()),
        ),
    }


def _merge_shard_results(scanned_df: DataFrame) -> DataFrame:
    """Combine the matches from two shards, merging adjacent or overlapping spans."""
    last_span = "try_element_at(united, -1)"
    merged_span = f"named_struct('start', {last_span}.start, 'end', greatest({last_span}.end, span.end))"
    spans = f"""aggregate(array_sort(found.spans || more.spans), slice(found.spans, 1, 0), (united, span) ->
        if(span.start <= {last_span}.end, slice(united, 1, size(united) - 1) || array({merged_span}), united || array(span)))"""
    item_ids = "array_sort(array_union(found.item_ids, more.item_ids))"
    return scanned_df.selectExpr(
        "row",
        f"struct(found.n_words, {spans} as spans, {item_ids} as item_ids) as found",
    )


def _remove_spans(texts: pa.Array, spans: pa.ListArray) -> pa.Array:
    words = Words.of(texts, ALPHANUMERIC)
    doc_offsets = np.repeat(words.bounds[:-1], spans.value_lengths().to_numpy())
    starts, ends = (
        column.to_numpy() + doc_offsets for column in spans.flatten().flatten()
    )
    return words.cut(texts, coverage_mask(starts, ends, len(words)))
