"""Continuous ingest of landed CSV exports into staging, exactly once across restarts.

The stream is the manifest of landed files (``landing_files``): each micro-batch is
a set of newly listed files.  Their lines are taken from ``landing_lines``, rebuilt
into records and typed exactly as the batch scan does, stamped with the file's
landing time and appended to the staging sink.

Exactly once: Structured Streaming records a batch's offsets in the checkpoint
before running it and marks it done only after the sink write returns.  A batch
that was running when the job stopped is therefore replayed with the same id and the
same files, and each batch writes its own ``batch=<id>`` folder in overwrite mode,
so a replay replaces its earlier attempt instead of adding to it.

A file may be listed before its lines arrive.  Before a batch loads anything it notes beside the
sink which files it will load and which have to wait; a replay keeps to that note.  Every start of the
stream first loads the waiting files whose lines have come since, whether or not the manifest
has new rows.
"""

from __future__ import annotations

import posixpath
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillroll.sinks.versions import read_or_empty
from tillroll.sources.landing import csv_scan_typed

MANIFEST_SCHEMA = ("file_name string, landed_at timestamp, declared_rows int, "
                   "sender string")
BATCH_COLUMN = "batch"
# One note for each load: a batch is load 0 of its number, later loads of waiting files follow.
# The row without a file name tells that a note is complete, also where no file is listed.
NOTE_SCHEMA = "batch bigint, load int, file_name string, landed_at timestamp, loaded boolean"


def manifest_stream(spark: SparkSession, source: str,
                    files_per_trigger: int | None = None) -> DataFrame:
    """The manifest as a stream: ``source`` is the folder (or glob) its parts land in."""
    reader = spark.readStream.schema(MANIFEST_SCHEMA)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(files_per_trigger))
    return reader.parquet(source)


def landed_batch(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Typed accepted records of the listed ``files``, with their landing time.

    Only the lines of these files are read (a semi join on file name, which the
    optimizer broadcasts when the file list is small).  Files without lines add
    nothing.
    """
    listed = files.select("file_name", "landed_at")
    wanted = lines.join(listed.select("file_name"), "file_name", "left_semi")
    arrival = listed.select(F.col("file_name").alias("source_file"),
                            F.col("landed_at").alias("received_at"))
    typed = csv_scan_typed(wanted)
    return typed.join(arrival, "source_file").select(*typed.columns, "received_at")


def start_landing_ingest(manifest: DataFrame, lines: Callable[[], DataFrame], sink: str,
                         checkpoint: str, *, available_now: bool = True,
                         processing_time: str | None = None) -> StreamingQuery:
    """Start the ingest: every micro-batch of ``manifest`` lands under ``sink``.

    ``lines`` opens the landed lines; it is called for each load, so that files landed since the
    stream began are seen.  Listed files that have no lines yet are loaded by a later batch or at
    the next start, each once.

    ``available_now`` processes what has landed and stops; otherwise the query keeps
    running, triggered every ``processing_time``.
    """

    load_waiting_files(manifest.sparkSession, lines(), sink)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        notes = read_notes(batch.sparkSession, sink)
        note = notes.where((F.col("batch") == batch_id) & (F.col("load") == 0))
        landed = lines()
        if note.isEmpty():
            files = batch.select("file_name", "landed_at").unionByName(
                waiting_files(notes.where(F.col("batch") < batch_id))).dropDuplicates(["file_name"])
            note = write_note(files, landed, sink, batch_id, 0)
        landed_batch(note.where("loaded"), landed).write.mode("overwrite").parquet(
            posixpath.join(sink, f"{BATCH_COLUMN}={batch_id}"))

    writer = (manifest.writeStream.foreachBatch(write_batch)
              .option("checkpointLocation", checkpoint))
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def read_notes(spark: SparkSession, sink: str) -> DataFrame:
    return read_or_empty(spark, f"{sink.rstrip('/')}-notes", NOTE_SCHEMA)


def waiting_files(notes: DataFrame) -> DataFrame:
    """Files that the last of the given notes leaves waiting."""
    last = notes.agg(F.max(F.struct("batch", "load")).alias("last"))
    return (notes.join(F.broadcast(last), F.struct("batch", "load") == F.col("last"))
            .where("file_name is not null and not loaded").select("file_name", "landed_at"))


def write_note(files: DataFrame, lines: DataFrame, sink: str, batch: int, load: int) -> DataFrame:
    """Note for each file whether it has lines and is loaded now; returns the note as written."""
    spark = files.sparkSession
    arrived = lines.select("file_name").distinct().withColumn("loaded", F.lit(True))
    noted = files.join(arrived, "file_name", "left").select(
        "file_name", "landed_at", F.coalesce("loaded", F.lit(False)).alias("loaded"))
    complete = spark.range(1).select(F.lit(False).alias("loaded"))
    # A single file appears as a whole or not at all.
    (noted.unionByName(complete, allowMissingColumns=True).coalesce(1)
     .write.mode("overwrite").parquet(f"{sink.rstrip('/')}-notes/batch={batch}/load={load}"))
    return read_notes(spark, sink).where((F.col("batch") == batch) & (F.col("load") == load))


def load_waiting_files(spark: SparkSession, lines: DataFrame, sink: str) -> None:
    """Load the listed files whose lines have arrived since the last batch.

    The rows are written before the note that lists them, into a folder which a run that stopped
    in between writes again.
    """
    notes = read_notes(spark, sink)
    last = notes.agg(F.max(F.struct("batch", "load")).alias("last")).select("last.*").first()
    if last["batch"] is None:
        return
    waiting = waiting_files(notes)
    ready = waiting.join(lines.select("file_name").distinct(), "file_name", "left_semi")
    if ready.isEmpty():
        return
    ready = spark.createDataFrame(ready.toArrow())
    load = last["load"] + 1
    landed_batch(ready, lines).write.mode("overwrite").parquet(
        posixpath.join(sink, f"{BATCH_COLUMN}={last['batch']}-{load}"))
    write_note(waiting, lines.join(ready.select("file_name"), "file_name", "left_semi"), sink, last["batch"], load)


def read_ingested(spark: SparkSession, sink: str) -> DataFrame:
    """The staging rows the stream has appended so far (its batch folders, unioned)."""
    return spark.read.parquet(sink).drop(BATCH_COLUMN)
