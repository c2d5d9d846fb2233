"""Test helpers that populate landing directories batch by batch and inject failures into the jobs reading them."""

from __future__ import annotations

import glob
import os
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from itertools import count
from pathlib import Path

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame

from eventfold.streaming.job import StreamJob


class MicroBatchSource:
    """Replay small tables as file streams, one `batch_no` per trigger, aligned across tables."""

    def __init__(self, folder: Path, tables: Sequence[DataFrame]):
        self._tables = {
            folder / str(index): table.toArrow() for index, table in enumerate(tables)
        }
        self._waiting = sorted(
            {
                batch_no
                for table in self._tables.values()
                for batch_no in table["batch_no"].to_pylist()
            }
        )
        self.streams = []
        for path, table in zip(self._tables, tables):
            path.mkdir(parents=True)
            reader = table.sparkSession.readStream.schema(table.schema).option(
                "maxFilesPerTrigger", 1
            )
            self.streams.append(reader.parquet(str(path)))

    def land(self, num_batches: int | None = None) -> list[DataFrame]:
        """Write the next `num_batches` batches (all remaining by default) and return the streams."""
        for batch_no in self._waiting[:num_batches]:
            self._waiting.remove(batch_no)
            for path, table in self._tables.items():
                pq.write_table(
                    table.filter(pc.field("batch_no") == batch_no),
                    path / f"{batch_no}.parquet",
                )
                # The file source orders files by modification time.
                os.utime(path / f"{batch_no}.parquet", (1_700_000_000 + batch_no,) * 2)
        return self.streams


def delete_last_commit(job: StreamJob) -> None:
    """Delete each checkpoint's latest commit to simulate a crash between a trigger's write and its commit."""
    for output in job.queries:
        commits_dir = f"{job.checkpoint(output)}/commits"
        last_batch_id = max(
            int(os.path.basename(path)) for path in glob.glob(f"{commits_dir}/[0-9]*")
        )
        for path in glob.glob(f"{commits_dir}/{last_batch_id}") + glob.glob(
            f"{commits_dir}/.{last_batch_id}.crc"
        ):
            os.remove(path)


@contextmanager
def crash_at(
    owner: object, name: str, call: int = 1, where=lambda *args: True
) -> Iterator[None]:
    """Patch a function to raise on the `call`-th invocation matching `where`, and expect that error from the block."""
    original = getattr(owner, name)
    call_counter = count(1)

    def inject_failure(*args, **kwargs):
        if where(*args) and next(call_counter) == call:
            raise RuntimeError("staged crash")
        return original(*args, **kwargs)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="staged crash"
    ):
        patch.setattr(owner, name, inject_failure)
        yield
