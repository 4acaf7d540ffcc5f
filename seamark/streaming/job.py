"""Base class and helpers for streaming jobs: incremental file ingestion and micro-batch processing."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from seamark.sources import folders
from seamark.sources.batches import AppendOnlyTable, MergeOnReadTable

BATCH_BYTES_SETTING = "spark.seamark.stream.maxBytesPerBatch"
_DEFAULT_BATCH_BYTES = 256 * 1024**3


class StreamJob(ABC):
    """Streams from the tables in `input_dir` to tables in `output_dir`, which also holds the checkpoint."""

    def __init__(self, spark: SparkSession, input_dir: str, output_dir: str):
        self.spark = spark
        self.input_dir = str(input_dir)
        self.output_dir = str(output_dir)

    @abstractmethod
    def stream(self) -> DataFrame:
        """Return the streaming DataFrame whose micro-batches are passed to `process`."""

    @abstractmethod
    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch to the output tables. Must be idempotent, as the batch may be a retry."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current result from the output tables."""

    def step(self, batch_df: DataFrame, batch_id: int) -> None:
        """Run `process` on a micro-batch and clean up its intermediate tables."""
        with folders.scratch_scope(self.spark):
            self.process(batch_df, batch_id)

    def start(self, **trigger) -> StreamingQuery:
        """Start the query, resuming from any checkpoint, with a Spark trigger such as `processingTime="1 minute"`."""
        writer = self.stream().writeStream.foreachBatch(self.step).trigger(**trigger)
        return writer.option(
            "checkpointLocation", folders.join(self.output_dir, "progress")
        ).start()

    def catch_up(self) -> DataFrame:
        """Process all available files, stop, and return the result."""
        self.start(availableNow=True).awaitTermination()
        return self.result()

    @classmethod
    def run_afresh(cls, spark: SparkSession, input_dir: str) -> DataFrame:
        """Process all input files into a new run directory and return the result."""
        return cls(spark, input_dir, folders.new_run_folder(spark, "stream")).catch_up()

    def arrivals(
        self, table_name: str, schema: str, base_dir: str | None = None
    ) -> DataFrame:
        """Read an input table as a file stream. The glob braces let the table be a directory or a single file."""
        max_batch_bytes = self.spark.conf.get(
            BATCH_BYTES_SETTING, str(_DEFAULT_BATCH_BYTES)
        )
        reader = self.spark.readStream.schema(schema).options(
            maxBytesPerTrigger=max_batch_bytes, recursiveFileLookup=True
        )
        return reader.parquet(
            folders.join(base_dir or self.input_dir, f"{{{table_name}.parquet}}")
        )

    def appended(self, name: str, schema: StructType | str) -> AppendOnlyTable:
        """Return an append-only output table."""
        return AppendOnlyTable(
            self.spark, folders.join(self.output_dir, f"{name}.parquet"), schema
        )

    def merged(
        self,
        name: str,
        schema: StructType | str,
        keys: Sequence[str],
        merge_fn: Callable[[DataFrame], DataFrame],
    ) -> MergeOnReadTable:
        """Return a merge-on-read output table that each batch updates by key."""
        return MergeOnReadTable(
            self.spark, folders.join(self.output_dir, name), schema, keys, merge_fn
        )


@contextmanager
def kept(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a batch while several tables are written from it. Partitions lost by an executor are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()
