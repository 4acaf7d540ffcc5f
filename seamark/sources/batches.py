"""Batch-incremental tables with idempotent writes: rewriting a committed batch is a no-op."""

import math
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from seamark.functions.sql_text import name
from seamark.operators.joins import build_key_predicate, lookup
from seamark.sources import folders
from seamark.sources.tables import empty_table, is_committed

# Reserved ID for a table's initial batch. It cannot collide with a valid load ID.
INITIAL_BATCH_ID = "+initial"

_SUCCESS_MARKER_SETTING = "mapreduce.fileoutputcommitter.marksuccessfuljobs"
_PAGE_ROWS = 2000


class AppendOnlyTable:
    """A Parquet table with one `batch=<id>` folder per batch. Only committed batches are visible to readers."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        page_rows: int | None = None,
    ):
        self.spark = spark
        self.path = path
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self._options = {_SUCCESS_MARKER_SETTING: "true"} | (
            {"parquet.page.row.count.limit": page_rows} if page_rows else {}
        )
        self._written: set[str] = set()

    def add(self, batch_id: int | str, build: Callable[[], DataFrame]) -> DataFrame:
        """Write a batch and read it back. `build` is called only if the batch is not already committed."""
        path = self._batch_path(batch_id)
        if not is_committed(self.spark, path):
            df = build().selectExpr(*map(name, self.schema.names))
            df.write.mode("overwrite").options(**self._options).parquet(path)
            self._written.add(str(batch_id))
        return self.read_batches([batch_id])

    def read(self, without: int | str | None = None) -> DataFrame:
        """Read all committed batches, optionally excluding the batch ID `without`."""
        return self.read_batches(
            batch_id for batch_id in self.batch_ids() if batch_id != str(without)
        )

    def read_batches(self, batch_ids: Iterable[int | str]) -> DataFrame:
        """Read the given batches."""
        paths = [self._batch_path(batch_id) for batch_id in batch_ids]
        return (
            self.spark.read.schema(self.schema).parquet(*paths)
            if paths
            else empty_table(self.spark, self.schema)
        )

    def batch_ids(self) -> list[str]:
        """Return the IDs of the committed batches."""
        markers = folders.glob_paths(self.spark, self.path, "batch=*/_SUCCESS")
        return sorted(
            marker.split("/")[-2].removeprefix("batch=") for marker in markers
        )

    def discard_own(self, batch_ids: Iterable[str]) -> None:
        """Delete the given batches, skipping any that this instance did not write."""
        for batch_id in self._written.intersection(batch_ids):
            folders.remove_run_folder(self.spark, self._batch_path(batch_id))
            self._written.remove(batch_id)

    def _batch_path(self, batch_id: int | str) -> str:
        return folders.join(self.path, f"batch={batch_id}")


class MergeOnReadTable:
    """A table with one row per `keys`, for streaming upserts whose cost scales with batch size, not table history.

    Each batch writes only its changed rows, and `combine` merges the parts into one row per key at read time. Every
    `fan_in` parts at one level are compacted into one part at the next, so write amplification and part count grow
    logarithmically with the number of batches. Compacted parts are sorted by the first key and use small pages, so
    lookups can skip most pages. Superseded parts written by this run are deleted at the following compaction.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        keys: Sequence[str],
        combine: Callable[[DataFrame], DataFrame],
        fan_in: int = 4,
    ):
        self._parts = AppendOnlyTable(
            spark, folders.join(path, "parts"), schema, _PAGE_ROWS
        )
        self._start = AppendOnlyTable(
            spark, folders.join(path, "start"), schema, _PAGE_ROWS
        )
        self._keys = list(keys)
        self._combine = combine
        self._fan_in = fan_in

    def start_from(self, build: Callable[[], DataFrame]) -> DataFrame:
        """Return the initial snapshot that precedes the first batch, building and writing it only once."""
        return self._start.add(INITIAL_BATCH_ID, lambda: build().orderBy(self._keys))

    def merge(self, batch_id: int, build: Callable[[], DataFrame]) -> DataFrame:
        """Write a batch's changed rows, one per key, unless already committed, and read them back."""
        span = 1
        while batch_id > 0 and batch_id % (span * self._fan_in) == 0:
            span *= self._fan_in
        if span > 1:
            part_ids = self._parts.batch_ids()
            self._parts.discard_own(set(part_ids) - set(_maximal_parts(part_ids)))
            recent_df = self._parts.read_batches(
                _maximal_parts(part_ids, batch_id - span, batch_id)
            )
            self._parts.add(
                f"{batch_id - span}-{batch_id - 1}",
                lambda: self._combine(recent_df).orderBy(self._keys),
            )
        return self._parts.add(f"{batch_id}-{batch_id}", build)

    def read(
        self, before: float = math.inf, only: DataFrame | None = None
    ) -> DataFrame:
        """Read the current state, or the state `before` the latest batch. `only` filters on the first key column.

        Initial snapshot rows that no batch has updated bypass `combine`.
        """
        part_ids = _maximal_parts(self._parts.batch_ids(), 0, before)
        has_base = bool(self._start.batch_ids())
        changes_df = self._parts.read_batches(part_ids)
        base_df = self._start.read_batches([INITIAL_BATCH_ID] * has_base)
        if only is not None:
            changes_df = (
                filter_by_keys(changes_df, only, self._keys[0])
                if part_ids
                else changes_df
            )
            base_df = (
                filter_by_keys(base_df, only, self._keys[0]) if has_base else base_df
            )
        if not has_base:
            return self._combine(changes_df) if len(part_ids) > 1 else changes_df
        affected_df = base_df.join(changes_df, self._keys, "left_semi").unionByName(
            changes_df
        )
        return base_df.join(changes_df, self._keys, "left_anti").unionByName(
            self._combine(affected_df)
        )


def filter_by_keys(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Return rows whose integer key is in `keys_df`, using predicate pushdown to skip files and pages."""
    candidates_df = df.filter(build_key_predicate(keys_df, key))
    return lookup(candidates_df, keys_df.select(key).distinct(), [key], "left_semi")


def _maximal_parts(
    part_ids: Iterable[str], since: int = 0, before: float = math.inf
) -> list[str]:
    """Return the `<first batch>-<last batch>` part IDs in `[since, before)` not covered by a wider part in range."""
    selected_ids = []
    spans = (tuple(map(int, part_id.split("-"))) for part_id in part_ids)
    for first, last in sorted(spans, key=lambda span: (span[0], -span[1])):
        if first >= since and last < before:
            selected_ids.append(f"{first}-{last}")
            since = last + 1
    return selected_ids
