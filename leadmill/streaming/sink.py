"""A streaming sink that applies each micro-batch to the store exactly once."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager, nullcontext
from datetime import timedelta
from threading import Lock
from time import monotonic
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from leadmill.scratch import scratch_scope
from leadmill.sources.store import Store, Transaction

BatchHandler = Callable[[Transaction, DataFrame, int], None]


class BatchTracker:
    """Tracks when the ``last`` micro-batch finished (initially the start time). Each batch holds ``lock``."""

    def __init__(self) -> None:
        self.last = monotonic()
        self.lock = Lock()

    @contextmanager
    def delivering(self) -> Iterator[None]:
        with self.lock:
            try:
                yield
            finally:
                self.last = monotonic()


class BufferedStreamWriter(NamedTuple):
    """A writer that buffers some input, with a ``release`` callback to flush it once no more is expected."""

    writer: DataStreamWriter
    release: Callable[[], None]
    deliveries: BatchTracker


def build_store_writer(
    stream_df: DataFrame,
    store: Store,
    name: str,
    handler: BatchHandler,
    output_mode: str = "append",
    afterwards: Callable[[], None] = lambda: None,
    deliveries: BatchTracker | None = None,
) -> DataStreamWriter:
    """Build a writer that calls ``handler`` with a transaction, a micro-batch and its batch number.

    The batch number is committed atomically with the changes. Spark replays a batch if it stopped
    before checkpointing it, and such replays are detected and skipped. ``afterwards`` runs after every
    batch, including replays. The checkpoint is kept inside the store, so the two stay consistent.
    """
    last_batch_key = f"{name}_last_batch"

    def commit_batch(batch_df: DataFrame, batch_no: int) -> None:
        with scratch_scope(store.spark), store.transaction() as txn:
            if batch_no <= txn.marks.get(last_batch_key, -1):
                # Stateful operators only commit their own state once the batch has been read.
                batch_df.write.format("noop").mode("append").save()
            else:
                handler(txn, batch_df, batch_no)
                txn.marks[last_batch_key] = batch_no

    def process_batch(batch_df: DataFrame, batch_no: int) -> None:
        with deliveries.delivering() if deliveries else nullcontext():
            commit_batch(batch_df, batch_no)
            afterwards()

    writer = stream_df.writeStream.option(
        "checkpointLocation", f"{store.root}/_streams/{name}"
    )
    return writer.outputMode(output_mode).foreachBatch(process_batch)


def run_stream(
    writer: DataStreamWriter | BufferedStreamWriter,
    every: str | None = None,
    quiet: timedelta | None = None,
) -> None:
    """Process all available input and stop, or keep polling at the ``every`` interval, such as '5 minutes'.

    Buffered input is flushed when the input ends or, while polling, whenever nothing has arrived
    for the ``quiet`` period. Set that period longer than any gap between files of the same delivery.
    """
    buffered = writer if isinstance(writer, BufferedStreamWriter) else None
    if quiet is not None and not (buffered and every and quiet > timedelta(0)):
        raise ValueError(
            "A quiet period must be positive, and needs a polling stream that holds input back."
        )
    trigger = {"processingTime": every} if every else {"availableNow": True}
    query = (buffered.writer if buffered else writer).trigger(**trigger).start()
    try:
        if quiet:
            _flush_when_idle(query, buffered, quiet)
        query.awaitTermination()
    finally:
        query.stop()
    if buffered and not every:
        buffered.release()


def _flush_when_idle(
    query: StreamingQuery, buffered: BufferedStreamWriter, quiet: timedelta
) -> None:
    """Flush the buffer once after each idle period of length ``quiet``, until ``query`` terminates.

    The stream is idle only if a poll made after the period finds no input, so files waiting for an
    infrequent trigger count as activity. A restart resets the idle timer.
    """
    tracker = buffered.deliveries
    flushed_batch_time = None
    while not query.awaitTermination(1):
        last_batch_time = tracker.last
        if (
            last_batch_time != flushed_batch_time
            and monotonic() - last_batch_time >= quiet.total_seconds()
        ):
            query.processAllAvailable()
            with tracker.lock:
                if query.isActive and tracker.last == last_batch_time:
                    buffered.release()
                    flushed_batch_time = last_batch_time
