"""Track a load's completed output tables so that it can resume after an interruption."""

import re
import uuid
from collections.abc import Callable
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from seamark.sources import folders
from seamark.sources.tables import read_table, table_path, write_table


class ResumableOutput:
    """An output folder that tracks completed tables, so that a rerun with the same load ID skips them.

    A completion marker is created inside each table's folder after the write commits. A table therefore has no marker
    if it was only partially written or has since been overwritten by another load.
    """

    def __init__(self, spark: SparkSession, folder: str, load_id: str | None = None):
        if load_id is not None and not re.fullmatch(r"[\w.-]+", load_id, re.ASCII):
            raise ValueError(
                f"a load id holds only letters, digits, '_', '.' and '-', not {load_id!r}"
            )
        self.spark = spark
        self.folder = str(folder)
        self.load_id = load_id or f"load-{uuid.uuid4().hex}"

    def claim(self) -> Self:
        """Claim the folder exclusively for this load. It must be empty or already claimed with the same load ID."""
        claim_marker = f"_CLAIMED_{self.load_id}"
        entries = folders.list_folder(self.spark, self.folder)
        if entries and claim_marker not in entries:
            raise FileExistsError(
                f"{self.folder} is not empty; name a new folder, or the id of the run to resume"
            )
        folders.touch(self.spark, folders.join(self.folder, claim_marker))
        return self

    def table(self, name: str, build: Callable[[], DataFrame]) -> DataFrame:
        """Write a table and read it back. `build` is called only if this load has not already completed the table."""
        return (
            read_table(self.spark, self.folder, name)
            if self.has_table(name)
            else self._write(build(), name)
        )

    def partitioned_table(
        self, name: str, df: DataFrame, partition_col: str
    ) -> DataFrame:
        """Write a table partitioned by `partition_col`, unless this load already completed it, and read it back."""
        if self.has_table(name):
            return read_table(self.spark, self.folder, name, df.schema)
        return self._write(df, name, partition_col)

    def has_table(self, name: str) -> bool:
        """Return whether this load has finished writing the table."""
        return folders.exists(self.spark, self._marker(name))

    def _write(self, df: DataFrame, name: str, *partition_by: str) -> DataFrame:
        written_df = write_table(df, self.folder, name, partition_by)
        folders.touch(self.spark, self._marker(name))
        return written_df

    def _marker(self, name: str) -> str:
        return folders.join(table_path(self.folder, name), f"_FINISHED_{self.load_id}")
