"""Outputs of live jobs and the runner that drives a streaming query.

Every sink is exactly-once or idempotent on replay: the Parquet file sink keeps
a commit log in the query's checkpoint, and per-slide text folders are written
with dynamic partition overwrite, so a micro-batch replayed after a failure
rewrites the same folders instead of adding files. The socket sink is
at-least-once, like any external system without transactions.
"""

from __future__ import annotations

import socket
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery


def run_append(stream: DataFrame, out_path: str, checkpoint_path: str,
               query_name: str | None = None, available_now: bool = True,
               processing_time: str = "1 second") -> StreamingQuery:
    """Write a streaming DataFrame to a Parquet folder in append mode.

    With ``available_now`` the query processes everything available (in as
    many micro-batches as the source's rate limit gives) and stops; otherwise it
    runs every ``processing_time``. Restarting with the same checkpoint resumes
    where it stopped and never writes a row twice.
    """
    writer = (stream.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint_path))
    if query_name:
        writer = writer.queryName(query_name)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime=processing_time)
    return writer.start(out_path)


def run_batches(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint_path: str,
                available_now: bool = True, processing_time: str = "1 second",
                query_name: str | None = None) -> StreamingQuery:
    """Drive a streaming DataFrame through ``handler(batch_df, batch_id)`` (append mode)."""
    writer = (stream.writeStream.outputMode("append").foreachBatch(handler)
              .option("checkpointLocation", checkpoint_path))
    if query_name:
        writer = writer.queryName(query_name)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime=processing_time)
    return writer.start()


def preview_rows(lines: DataFrame, rows: int = 10) -> DataFrame:
    """The first ``rows`` prediction lines of each slide, by subject.

    The rank filter is planned as a partial group limit before the shuffle, so
    each task sends at most ``rows`` lines per slide however many predictions a
    slide has.
    """
    rank = F.row_number().over(Window.partitionBy("window_end_ms").orderBy("subject"))
    return lines.withColumn("_rank", rank).where(F.col("_rank") <= rows).drop("_rank")


def print_preview(batch: DataFrame, batch_id: int, rows: int = 10) -> None:
    """Print the first ``rows`` prediction lines of each slide of a micro-batch.

    Only those rows -- at most ``rows`` per slide -- reach the driver, one partition
    at a time, since a batch after a long stop can hold very many slides.
    """
    first = preview_rows(batch.select("window_end_ms", "subject", "line"), rows).orderBy(
        "window_end_ms", "subject").toLocalIterator()
    current = None
    for r in first:
        if r["window_end_ms"] != current:
            current = r["window_end_ms"]
            print(f"-------- slide ending {current} (batch {batch_id}) --------")
        print(r["line"])


def write_slide_texts(batch: DataFrame, prefix: str) -> None:
    """One text folder of prediction lines per slide: ``<prefix>/window_end_ms=<ms>/``.

    Dynamic partition overwrite replaces only the slides of this batch, so a
    replayed batch leaves no duplicate files.
    """
    (batch.select("line", "window_end_ms").write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("window_end_ms").text(prefix))


def send_lines(batch: DataFrame, host: str, port: int,
               connect: Callable | None = None) -> None:
    """Send each prediction line to ``host:port``, one connection per non-empty partition.

    Runs on the executors; ``connect`` (default ``socket.create_connection``)
    can be replaced, for example to deliver into a test double.
    """
    connect = connect or socket.create_connection

    # Defined here so that it ships to the executors by value.
    def send_partition(rows: Iterable) -> None:
        conn = None
        try:
            for row in rows:
                if conn is None:
                    conn = connect((host, port))
                conn.sendall((row["line"] + "\n").encode("utf-8"))
        finally:
            if conn is not None:
                conn.close()

    batch.select("line").foreachPartition(send_partition)
