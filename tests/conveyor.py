"""Test harness that runs a streaming job one micro-batch at a time."""

import pyarrow.parquet as pq

from gradeflow.schemas import FEED_ITEMS
from gradeflow.streaming.sink import read_parquet_stream
from tests.support import make_arrow_table


class MicroBatchRunner:
    """Sends batches of rows to a streaming job, restarting it from its checkpoint for each."""

    def __init__(self, spark, folder, start, schema=FEED_ITEMS):
        self._spark = spark
        self._start = start
        self._schema = schema
        self._inbox = folder / "inbox"
        self._progress = folder / "progress"
        self._inbox.mkdir()
        self._batches = 0

    def send(self, *rows):
        pq.write_table(
            make_arrow_table(self._schema, rows),
            self._inbox / f"{self._batches}.parquet",
        )
        self._batches += 1
        self.resume()

    def resume(self):
        stream = read_parquet_stream(self._spark, str(self._inbox), self._schema)
        self._start(stream, str(self._progress)).awaitTermination()

    def replay_last_batch(self):
        """Simulate a crash between publishing a batch and committing it to the checkpoint."""
        commit_path = self._progress / "commits" / str(self._batches - 1)
        for path in commit_path.parent.glob(f"*{commit_path.name}*"):
            path.unlink()
        self.resume()
        assert commit_path.exists()
