"""Incremental feed loading with Structured Streaming.

The landing folder receives Parquet files of fetched responses over time.
A file stream reads only files it has not seen (the checkpoint remembers
which), de-duplicates responses by id with state kept in the checkpoint,
and hands each micro-batch to ``foreachBatch``, which validates, numbers
and appends it to the counter table.

Exactly-once: ``foreachBatch`` is at-least-once, so each append is
recorded under its stream and batch id in the counter table's log; a
replayed batch finds its id already committed and adds nothing.

De-duplication state: every response id ever seen is kept, which is exact (a
copy landing months later is still recognised) and, with the RocksDB state
store, held off-heap and spread over the state partitions.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from wareflow import schemas as S
from wareflow.functions.feed_json import DEFAULT_SOURCE_TZ
from wareflow.plans.feed import load_batch
from wareflow.sources.tables import Table


def read_landing(spark: SparkSession, landing_path: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream of landed responses; new files are picked up in arrival order."""
    reader = spark.readStream.schema(S.FEED_RESPONSES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing_path)


def dedup_landing(stream: DataFrame) -> DataFrame:
    """Pass each response id on once, across batches and restarts."""
    return stream.dropDuplicates(["response_id"])


def start_landing_dedup(spark: SparkSession, landing_path: str, output_path: str,
                        checkpoint_path: str, *, available_now: bool = True,
                        max_files_per_trigger: int | None = None) -> StreamingQuery:
    """De-duplicated copy of the landing folder, written as Parquet.

    The file sink records each committed batch in its own log, so a
    restarted query neither loses nor repeats output.
    """
    stream = dedup_landing(read_landing(spark, landing_path, max_files_per_trigger))
    writer = (stream.writeStream.format("parquet").option("path", output_path)
              .option("checkpointLocation", checkpoint_path).outputMode("append"))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def batch_loader(counter: Table, quarantine: Table | None, *, stream: str = "0",
                 source_tz: str = DEFAULT_SOURCE_TZ, clock=None):
    """The ``foreachBatch`` function: validate, number and append one micro-batch.

    ``clock`` returns the processing time of a batch (defaults to now, UTC);
    it is read once per batch, so all rows of a batch share it.  The batch
    arrives already de-duplicated by the stream.  ``stream`` tells the batches
    of several streams into one table apart.
    """
    clock = clock or (lambda: dt.datetime.now(dt.timezone.utc))

    def load(batch: DataFrame, batch_id: int) -> None:
        key = f"stream-{stream}-{batch_id}"
        if key in counter.batches():
            # A replay of a committed batch.  It is read all the same: the stream only
            # counts as advanced once its de-duplication state has been written.
            batch.write.format("noop").mode("append").save()
            return
        load_batch(batch, counter, quarantine, clock(), source_tz=source_tz, batch_id=key,
                   dedup=False)

    return load


def start_incremental_ingest(spark: SparkSession, landing_path: str, counter: Table,
                             quarantine: Table | None, checkpoint_path: str, *,
                             available_now: bool = True,
                             max_files_per_trigger: int | None = None,
                             source_tz: str = DEFAULT_SOURCE_TZ, clock=None) -> StreamingQuery:
    """Load newly landed responses into the counter table, once each.

    Creates the counter and quarantine tables if absent.  With
    ``available_now`` the query processes everything landed so far and
    stops, which suits a scheduled daily run; a later start resumes from the
    checkpoint and loads only what landed since.
    """
    counter.ensure()
    if quarantine is not None:
        quarantine.ensure()
    stream = dedup_landing(read_landing(spark, landing_path, max_files_per_trigger))
    writer = (stream.writeStream.foreachBatch(
        batch_loader(counter, quarantine, stream=uuid.uuid5(uuid.NAMESPACE_URL, checkpoint_path).hex,
                     source_tz=source_tz, clock=clock))
        .option("checkpointLocation", checkpoint_path))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def streamed_rows(counter: Table) -> DataFrame:
    """Rows the stream has appended to the counter table so far."""
    keys = [k for k in counter.batches() if k.startswith("stream-")]
    return counter.read_batches(keys)
