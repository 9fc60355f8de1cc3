"""Shared plumbing of the streaming jobs."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from backtrack.sources.store import LedgerStore


def table_stream(spark: SparkSession, root: str, name: str, schema: StructType) -> DataFrame:
    """Stream one exported table: ``<name>.parquet`` and any later ``<name>-<n>.parquet``.

    Each may be a file or a folder of part files. All that has arrived is one micro-batch,
    so a report that lies in several files is read whole.
    """
    return spark.readStream.schema(schema).parquet(f"{root.rstrip('/')}/{name}{{,-*}}.parquet")


def start_available(stream_writer: DataStreamWriter, checkpoint: str) -> Callable[[], None]:
    """Begin to process everything that has arrived; progress lives in ``checkpoint``. The
    function returned waits for the end."""
    q = stream_writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()

    def wait() -> None:
        q.awaitTermination()
        if q.exception() is not None:
            raise q.exception()

    return wait


def run_available(stream_writer: DataStreamWriter, checkpoint: str) -> None:
    """Process everything that has arrived, then stop."""
    start_available(stream_writer, checkpoint)()


def already_applied(store: LedgerStore, batch_id: int) -> bool:
    last = store.last_batch_id()
    return last is not None and last >= batch_id


def current(store: LedgerStore, name: str, start: DataFrame) -> DataFrame:
    """The newest committed table, or the starting state before the first batch."""
    return start if store.latest() is None else store.read(name)
