"""Fault injection for simulating job crashes."""

from contextlib import contextmanager
from pathlib import Path

import pytest

from seamark.sources import folders
from seamark.sources.batches import AppendOnlyTable


class SimulatedCrash(Exception):
    pass


@contextmanager
def stopping_before_finishing(table: str):
    """Crash the job inside the block after the table's files are written but before it is marked complete."""
    original_touch = folders.touch
    original_add = AppendOnlyTable.add

    def touch_or_crash(spark, path):
        if f"/{table}.parquet/" in path:
            raise SimulatedCrash
        original_touch(spark, path)

    def add_or_crash(self, batch_id, build):
        result = original_add(self, batch_id, build)
        if self.path.endswith(f"/{table}.parquet"):
            Path(self.path, f"batch={batch_id}", "_SUCCESS").unlink()
            raise SimulatedCrash
        return result

    with pytest.MonkeyPatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(folders, "touch", touch_or_crash)
        patch.setattr(AppendOnlyTable, "add", add_or_crash)
        yield
