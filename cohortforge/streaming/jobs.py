"""Event streams joined to static cohort windows and catalogs.

The streaming jobs reuse the batch operators unchanged: coercion, catalog lookup, the window
join and the grouped mean are stream-static joins and a streaming aggregate. Late rows are
never dropped (there is no watermark): a row charted days before it arrives still counts, as in
the batch result, so the state holds one running (sum, count) per stay, source and feature.

Restarts resume from the checkpoint folder: Spark records each micro-batch's input files and
state before committing, so a stopped query neither loses nor double-counts rows.

Two ways to keep the means table current:

- ``write_changes`` (update output mode): each micro-batch carries only the keys whose means changed, with
  their full current values, and is written to a folder of its own. ``current_rows`` reads the latest row of
  each key. A batch replayed after a stop replaces its own folder and nothing else.
- ``write_current_table`` (complete output mode): the whole result replaces the table after every
  micro-batch. Simple, but each batch rewrites every (stay, source, feature) row.

``final_means_stream`` instead emits each stay once, when its window and an allowed lateness have passed, and then drops its state.

Quarantined rows go to a file sink in append mode, which is exactly-once under the same
checkpoint protocol.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cohortforge.functions import hours_after
from cohortforge.functions.expressions import seconds_between
from cohortforge.operators import events as E
from cohortforge.operators import quality as Q
from cohortforge.sources.tables import SCHEMAS


def event_stream(spark: SparkSession, folder: str, src: E.EventSource, files_per_trigger: int | None = None) -> DataFrame:
    """Parquet event files arriving in ``folder``, read oldest first with the table's declared schema.

    A micro-batch takes all new files unless ``files_per_trigger`` limits them.
    """
    reader = spark.readStream.schema(SCHEMAS[src.table]).option("latestFirst", "false")
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(folder)


def window_event_stream(streams: dict[str, DataFrame], sources: tuple[E.EventSource, ...], catalog_by_source,
                        windows: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Catalogued rows of the event streams inside a cohort stay's window, with the ``extra`` event columns.

    ``catalog_by_source`` maps a source name to its (broadcast) catalog rows.
    """
    parts = []
    for src in sources:
        if src.name in streams:
            cat = E.catalogued_events(E.coerce_events(streams[src.name], src, extra), catalog_by_source(src.name), src.name, extra)
            parts.append(E.window_events(cat, windows, src, extra))
    rows = parts[0]
    for p in parts[1:]:
        rows = rows.unionByName(p)
    return rows


def window_means_stream(streams: dict[str, DataFrame], sources: tuple[E.EventSource, ...], catalog_by_source,
                        windows: DataFrame) -> DataFrame:
    """Running window means per (stay, source, feature) over the given event streams."""
    return E.window_means(window_event_stream(streams, sources, catalog_by_source, windows))


MEANS_KEYS: tuple[str, ...] = ("stay_id", "source", "feature_name")


def with_deadline(rows: DataFrame, hours: float) -> DataFrame:
    """Window rows with their ``arrival`` and the ``deadline`` of their stay, ``hours`` after the window's start.

    A row arrives when it is stored, or when it is charted if that isn't known. Whether it is in time depends on these two alone, so
    no cut of the stream into micro-batches changes the result.
    """
    return rows.withColumns({
        "arrival": F.coalesce("storetime", "charttime"), "deadline": hours_after(F.col("window_start"), hours),
    }).drop("storetime", "window_start")


def _instant(time: Column) -> Column:
    """The time taken as UTC, as the instant that a watermark needs."""
    return F.timestamp_micros(F.round(seconds_between(F.lit("1970-01-01").cast("timestamp_ntz"), time) * 1_000_000).cast("long"))


WATERMARK_POLICY = "spark.sql.streaming.multipleWatermarkPolicy"


def final_means_stream(rows: DataFrame, clock: DataFrame) -> DataFrame:
    """Means per stay, source and feature, emitted once when the stay's deadline has passed; then their state is dropped.

    ``rows`` come from ``with_deadline``; those past their deadline don't count. ``clock`` is a stream of times in a column
    ``arrival``: each says that all rows up to it have been delivered, at the latest in the same micro-batch. A time after the last
    deadline emits all stays that are still open.

    Rows are grouped by their deadline too, so the watermark closes a group when it has passed that. It has to follow the clock, not the
    deadlines, which lie ahead. Of several watermarks Spark takes the smallest: the clock has one of its own, and its times are also
    among the rows, whose watermark is therefore never behind the clock's.
    """
    if rows.sparkSession.conf.get(WATERMARK_POLICY) != "min":
        raise ValueError(f"final means need {WATERMARK_POLICY} to be min")
    # Watermarks are whole milliseconds. A row that arrives at the very moment of its deadline still counts.
    closes = _instant(F.col("deadline")) + F.expr("interval 1 millisecond")
    counted = rows.where("arrival <= deadline").select(*MEANS_KEYS, closes.alias("closes"), "value")
    keys = [F.lit(None).cast(counted.schema[c].dataType).alias(c) for c in MEANS_KEYS]
    ticks = clock.select(*keys, _instant(F.col("arrival")).alias("closes"), F.lit(None).cast("double").alias("value"))
    timed = counted.unionByName(ticks).withWatermark("closes", "0 seconds").unionByName(ticks.withWatermark("closes", "0 seconds"))
    means = timed.groupBy(*MEANS_KEYS, "closes").agg(F.avg("value").alias("mean_value"), F.count("value").alias("n_values"))
    # The clock's own groups hold no values. A test of the keys would be moved before the watermarks and stop the clock.
    return means.where("n_values > 0").drop("closes")


def quarantine_stream(streams: dict[str, DataFrame], inputs) -> DataFrame:
    """Defective rows of the event streams with their first defect; ``inputs`` as for the batch check."""
    parts = [
        Q.quarantine_rows(Q.quarantine_reasons(streams[s.name], s, stays, flags), s)
        for s, stays, flags in inputs
        if s.name in streams
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def write_current_table(agg: DataFrame, table: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keep ``table`` equal to the aggregate's current result, one row per key."""

    def replace_table(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(table)

    w = agg.writeStream.outputMode("complete").foreachBatch(replace_table).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="10 seconds")
    return w.start()


def write_batch(batch: DataFrame, table: str, batch_id: int) -> None:
    """Write a micro-batch to its own folder. A replay after a stop replaces what the stopped write left there."""
    batch.write.mode("overwrite").parquet(f"{table}/batch_id={batch_id}")


def write_changes(agg: DataFrame, table: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Add the rows that each micro-batch changes to ``table``; ``current_rows`` reads the latest of each key.

    The aggregate runs in update mode, so a batch holds full current values. No batch touches another one's files, so a
    stop at any point loses nothing.
    """
    w = agg.writeStream.outputMode("update").foreachBatch(lambda batch, batch_id: write_batch(batch, table, batch_id))
    w = w.option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="10 seconds")
    return w.start()


def current_rows(spark: SparkSession, table: str, keys: tuple[str, ...] = MEANS_KEYS) -> DataFrame:
    """The latest row of each key in a table of changes."""
    rows = spark.read.parquet(table)
    values = [c for c in rows.columns if c not in (*keys, "batch_id")]
    latest = rows.groupBy(*keys).agg(F.max_by(F.struct(*values), "batch_id").alias("latest"))
    return latest.select(*keys, "latest.*")


def append_rows(rows: DataFrame, table: str, checkpoint: str, available_now: bool = True,
                partition_by: tuple[str, ...] = ()) -> StreamingQuery:
    """Append each arriving row once to a Parquet table, in folders by the columns ``partition_by``."""
    w = rows.writeStream.outputMode("append").format("parquet").option("path", table).option("checkpointLocation", checkpoint)
    w = w.partitionBy(*partition_by) if partition_by else w
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="10 seconds")
    return w.start()
