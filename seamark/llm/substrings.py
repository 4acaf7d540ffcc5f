"""Exact substring deduplication across documents, using level-wise window doubling.

A window can only be a duplicate if both of its halves are. Short windows are therefore compared first, across the
whole corpus, and only the duplicates are doubled in length, level by level, until the target length is reached or no
candidates remain. Unique text is pruned at the first levels, where a window costs four bytes of shuffle.

Documents are hash-partitioned once into blocks of a few megabytes. At each level, a block sends its distinct candidate
keys to buckets of bounded size, which return the duplicate keys. This limits skew: a passage shared by a third of all
documents reaches its bucket once per block, not once per document. Collisions between the 32-bit keys of the early
levels can only produce extra candidates. The last level identifies windows by their bucket and a second 64-bit hash,
so the false positive probability per window stays below 1e-12 regardless of corpus size.
"""

import math
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from seamark.llm.columns import unwrap_rows, wrap_rows
from seamark.llm.words import Words, coverage_mask, is_in, find_run_starts

WINDOW_WORDS = 13
FIRST_LEVEL_WORDS = 4
BLOCK_BYTES = 4 * 2**20

_BLOCKS_PER_BUCKET = 4
_NULL_ID_SENTINEL = np.iinfo(np.int64).max
_SHORT_KEYS_SCHEMA = "block bigint, bucket bigint, keys array<int>"
_LONG_KEYS_SCHEMA = "block bigint, bucket bigint, keys array<bigint>"


def remove_repeated_passages(
    docs: DataFrame,
    window: int = WINDOW_WORDS,
    first_level: int = FIRST_LEVEL_WORDS,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Remove from `text` every span of `window` consecutive words that also occurs in a document with a smaller id.

    Words are split on whitespace and compared without normalization. Windows are matched against the original text,
    before any removal. Adds `n_words` and `n_removed`. Rows with the same id, including duplicate rows, are not
    deduplicated against each other, and neither are repeats within a text. Null ids sort last. Null texts stay null.
    """
    total_bytes = (
        docs.agg(F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + 16)).first()[0]
        or 1
    )
    n_blocks = math.ceil(total_bytes / block_bytes)
    buckets = math.ceil(n_blocks / _BLOCKS_PER_BUCKET)
    wrapped_df = wrap_rows(
        docs,
        block=F.pmod(F.xxhash64("doc_id", "text"), F.lit(n_blocks)),
        text=F.col("text"),
    )
    wrapped_df = wrapped_df.withColumn("row", F.col("row").withField("text", F.lit("")))
    # All levels reuse this grouping within one query plan, so the texts are shuffled only once.
    blocks = wrapped_df.groupBy("block")

    def map_blocks(answers: DataFrame | None, func, schema) -> DataFrame:
        if answers is None:
            return blocks.applyInArrow(lambda block: func(block, None), schema)
        return blocks.cogroup(answers.groupBy("block")).applyInArrow(
            lambda block, keys: func(block, keys), schema
        )

    *filter_levels, last_level = pairwise([0, *level_lengths(first_level, window)])
    duplicates_df = None
    for shorter, length in filter_levels:
        keys_df = map_blocks(
            duplicates_df,
            partial(_emit_candidate_keys, shorter, length, buckets),
            _SHORT_KEYS_SCHEMA,
        )
        duplicates_df = keys_df.groupBy("bucket").applyInArrow(
            _find_duplicate_keys, _SHORT_KEYS_SCHEMA
        )
    owners_df = map_blocks(
        duplicates_df,
        partial(_emit_window_owners, *last_level, buckets),
        f"{_LONG_KEYS_SCHEMA}, owners array<bigint>",
    )
    superseded_df = owners_df.groupBy("bucket").applyInArrow(
        _find_superseded_keys, _LONG_KEYS_SCHEMA
    )

    schema = (
        StructType(list(wrapped_df.schema))
        .add("n_words", LongType())
        .add("n_removed", LongType())
    )
    deduplicated_df = map_blocks(
        superseded_df, partial(_remove_duplicate_windows, window), schema
    )
    return unwrap_rows(
        deduplicated_df,
        {column: F.col(column) for column in ("text", "n_words", "n_removed")},
    )


def level_lengths(first_level: int, window: int) -> list[int]:
    """Return each level's window length. Lengths double up to `window`, so the last level's halves may overlap."""
    if min(first_level, window) < 1:
        raise ValueError("windows must have at least one word")
    lengths = [min(first_level, window)]
    while lengths[-1] < window:
        lengths.append(min(2 * lengths[-1], window))
    return lengths


def _find_candidate_starts(
    words: Words, shorter: int, length: int, answers: pa.Table | None
) -> np.ndarray:
    """Return the start indices of windows whose prefix and suffix were both duplicates at the previous level."""
    starts = words.window_starts(length)
    if answers is None:
        return starts
    if not len(answers):
        return starts[:0]
    half_starts = words.window_starts(shorter)
    is_repeated = np.zeros(len(words), bool)
    is_repeated[half_starts] = is_in(
        words.window_hashes(half_starts, shorter).astype(np.int32),
        _flatten_column(answers, "keys"),
    )
    return starts[is_repeated[starts] & is_repeated[starts + length - shorter]]


def _emit_candidate_keys(
    shorter: int, length: int, buckets: int, block: pa.Table, answers: pa.Table | None
) -> pa.Table:
    """Emit each candidate key once, or twice if it is duplicated within the block."""
    words = Words.of(block["text"])
    hashes = np.sort(
        words.window_hashes(
            _find_candidate_starts(words, shorter, length, answers), length
        )
    )
    hashes = np.concatenate([hashes[:2], hashes[2:][hashes[2:] != hashes[:-2]]])
    return _build_bucket_messages(
        block, _assign_buckets(hashes, buckets), keys=hashes.astype(np.int32)
    )


def _find_duplicate_keys(offers: pa.Table) -> pa.Table:
    keys = _flatten_column(offers, "keys")
    sorted_keys = np.sort(keys)
    return _filter_message_keys(
        offers, keys, is_in(keys, sorted_keys[1:][sorted_keys[1:] == sorted_keys[:-1]])
    )


def _emit_window_owners(
    shorter: int, length: int, buckets: int, block: pa.Table, answers: pa.Table | None
) -> pa.Table:
    """Emit each distinct full-length candidate with its owner, the smallest document id containing it in the block."""
    words = Words.of(block["text"])
    starts = _find_candidate_starts(words, shorter, length, answers)
    hashes = words.window_hashes(starts, length)
    min_doc_ids = _min_per_key(hashes, _get_doc_ids(block)[words.owners[starts]])
    bucket_ids, (_, unique_idx) = _assign_buckets(hashes, buckets), np.unique(
        hashes, return_index=True
    )
    # Preserve text order within each bucket so that the owner ids form runs that compress well.
    unique_idx = unique_idx[np.lexsort((unique_idx, bucket_ids[unique_idx]))]
    keys = words.window_hashes(starts[unique_idx], length, seed=1).view(np.int64)
    return _build_bucket_messages(
        block, bucket_ids[unique_idx], keys=keys, owners=min_doc_ids[unique_idx]
    )


def _find_superseded_keys(claims: pa.Table) -> pa.Table:
    keys = _flatten_column(claims, "keys")
    doc_ids = _flatten_column(claims, "owners")
    return _filter_message_keys(claims, keys, doc_ids > _min_per_key(keys, doc_ids))


def _remove_duplicate_windows(
    length: int, block: pa.Table, beaten: pa.Table
) -> pa.Table:
    """Remove windows that also occur in a document with a smaller id, in another block (`beaten`) or in this one."""
    words = Words.of(block["text"])
    starts = words.window_starts(length)
    keys = words.window_hashes(starts, length, seed=1).view(np.int64)
    ids = _get_doc_ids(block)[words.owners[starts]]
    starts = starts[
        is_in(keys, _flatten_column(beaten, "keys")) | (ids > _min_per_key(keys, ids))
    ]
    removed = coverage_mask(starts, starts + length, len(words))
    results = {
        "text": words.cut(block["text"], removed),
        "n_words": words.counts,
        "n_removed": words.per_text(removed),
    }
    return pa.table({"row": block["row"], "block": block["block"], **results})


def _get_doc_ids(block: pa.Table) -> np.ndarray:
    return (
        block["row"]
        .combine_chunks()
        .field("doc_id")
        .cast(pa.int64())
        .fill_null(_NULL_ID_SENTINEL)
        .to_numpy()
    )


def _min_per_key(keys: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the minimum value for each element's key, aligned with the input."""
    order = np.argsort(keys)
    starts = find_run_starts(keys[order])
    min_values = np.empty_like(values)
    min_values[order] = np.repeat(
        np.minimum.reduceat(values[order], starts), np.diff(starts, append=len(keys))
    )
    return min_values


def _flatten_column(messages: pa.Table, column: str) -> np.ndarray:
    return messages[column].combine_chunks().flatten().to_numpy()


def _assign_buckets(hashes: np.ndarray, buckets: int) -> np.ndarray:
    """Assign each hash to a bucket by its high bits, so sorted hashes are also sorted by bucket."""
    return (((hashes >> 32) * np.uint64(buckets)) >> 32).astype(np.int64)


def _build_bucket_messages(
    block: pa.Table, bucket_ids: np.ndarray, **columns: np.ndarray
) -> pa.Table:
    """Build one message row per bucket. The column values must already be sorted by `bucket_ids`."""
    starts = find_run_starts(bucket_ids)
    offsets = np.append(starts, len(bucket_ids))
    list_arrays = {
        column: pa.ListArray.from_arrays(offsets, values)
        for column, values in columns.items()
    }
    return pa.table(
        {
            "block": pa.repeat(block["block"][0], len(starts)),
            "bucket": bucket_ids[starts],
            **list_arrays,
        }
    )


def _filter_message_keys(
    messages: pa.Table, keys: np.ndarray, mask: np.ndarray
) -> pa.Table:
    """Filter each message's keys by `mask` and drop messages with no keys left."""
    ends = np.cumsum(messages["keys"].combine_chunks().value_lengths().to_numpy())
    offsets = np.concatenate([[0], np.cumsum(mask)[ends - 1]])
    filtered_keys = pa.ListArray.from_arrays(offsets, keys[mask])
    return (
        messages.select(["block", "bucket"])
        .append_column("keys", filtered_keys)
        .filter(np.diff(offsets) > 0)
    )
