"""Incremental jobs over landed files, on Structured Streaming.

Every job reads a landing folder as a file stream: each new file under
``year=Y/month=M/`` is picked up once, in arrival order, and the set of
processed files lives in the query's checkpoint, so a stopped job resumes
where it left off. Results go to sinks that make a replayed micro-batch
harmless: the file sink (which commits each batch in its own log), a
complete result overwritten as a whole, or one output folder per batch id
that a replay overwrites.

A file stream reads every file with one schema, so the files of one stream
must share their physical column types (column-name case may differ). Only
:func:`ingest_drifted` takes files of any schema, such as re-issued deliveries.

De-duplication across batches uses Spark's state store, keyed by the nine
curated columns; its size is the number of distinct trips kept. On large
streams the RocksDB state store provider is the one to configure
(``spark.sql.streaming.stateStore.providerClass``).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tierlake.functions.columns import instant_as_wallclock, round_half_up, wallclock_as_instant
from tierlake.operators import quality
from tierlake.plans import trips
from tierlake.plans.trips import CURATED_COLUMNS, SILVER_COLUMNS, SILVER_PARTITIONS
from tierlake.sources.landing import LANDED_FILE_PATTERN, arrow_filesystem, read_landing


# Spark would otherwise skip files a week older than the newest one seen.
ANY_AGE = "36500d"

# A delivery covers a month and may come in many files, in any order.
DELIVERY_SPAN = "45 days"


def landed_stream(spark: SparkSession, folder: str, schema: StructType, files_per_batch: int = 1000) -> DataFrame:
    """Landed rows as a stream, with their lineage.

    ``folder`` is a fleet's landing folder; files are taken oldest first,
    at most ``files_per_batch`` per micro-batch. A file counts as new however old
    its time stamp is, so backfilled deliveries are loaded too. Adds ``file_year``, ``file_month``
    and ``source_file`` from the file's path.
    """
    pattern = f"{folder.rstrip('/')}/year=*/month=*/*.parquet"
    src = (
        spark.readStream.format("parquet")
        .schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .option("maxFileAge", ANY_AGE)
        .load(pattern)
    )
    rel = F.regexp_extract(F.col("_metadata.file_path"), LANDED_FILE_PATTERN, 1)
    base = folder.rstrip("/").split("/")
    prefix = "/".join(base[-2:]) + "/"
    return src.select(
        *[F.col(f"`{f.name}`") for f in schema.fields],
        F.regexp_extract(rel, r"^year=([0-9]+)/", 1).cast("int").alias("file_year"),
        F.regexp_extract(rel, r"/month=([0-9]+)/", 1).cast("int").alias("file_month"),
        F.concat(F.lit(prefix), rel).alias("source_file"),
    )


def _run(writer, checkpoint: str, interval: str | None = None) -> StreamingQuery:
    """Start the query with its checkpoint.

    Without ``interval`` it processes every file available now, in
    micro-batches, and returns once stopped (a scheduled run). With an
    interval such as ``"5 minutes"`` it keeps running, checking for new
    files at that pace, and the running query is returned.
    """
    writer = writer.option("checkpointLocation", checkpoint)
    if interval is not None:
        return writer.trigger(processingTime=interval).start()
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query


def _curated(stream: DataFrame) -> DataFrame:
    return trips.curate(trips.conform_landed(stream))


# ------------------------------------------------------------ bronze


def ingest_bronze(stream: DataFrame, sink: str, checkpoint: str, interval: str | None = None) -> StreamingQuery:
    """Append landed rows to the bronze folder, partitioned by delivery period.

    Each micro-batch gets its own load time. The file sink commits every
    batch in its metadata log, so each file's rows are stored exactly once
    even if the job stops mid-batch; read the sink with ``spark.read``.
    """
    bronze = trips.bronze_rows(stream).select(*trips.BRONZE_COLUMNS)
    writer = bronze.writeStream.format("parquet").option("path", sink).partitionBy(*trips.BRONZE_PARTITIONS)
    return _run(writer, checkpoint, interval)


def ingest_drifted(
    spark: SparkSession, folder: str, sink: str, checkpoint: str, files_per_batch: int = 1000, interval: str | None = None
) -> StreamingQuery:
    """Append landed files to the bronze folder although their schemas differ.

    The stream carries file names only. Each micro-batch reads its files, whatever
    their column case, order and types, and writes them to partitions of its own
    below the delivery period, which a replayed batch overwrites. So every file is
    stored once, however often the job stops.
    """
    names = (
        spark.readStream.format("binaryFile")
        .schema("path string, modificationTime timestamp, length long, content binary")
        .option("maxFilesPerTrigger", files_per_batch)
        .option("maxFileAge", ANY_AGE)
        .load(f"{folder.rstrip('/')}/year=*/month=*/*.parquet")
        .select("path")
    )

    def load(batch: DataFrame, batch_id: int) -> None:
        found = [row.path for row in batch.collect()]  # at most files_per_batch
        if not found:
            return
        rows = trips.bronze_rows(read_landing(batch.sparkSession, folder, trips.TRIP_SCHEMA, files=found))
        (
            rows.select(*trips.BRONZE_COLUMNS, F.lit(batch_id).alias("batch_id"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(*trips.BRONZE_PARTITIONS, "batch_id")
            .parquet(sink)
        )

    return _run(names.writeStream.foreachBatch(load), checkpoint, interval)


# ------------------------------------------------------------ silver


def _keep_new_trips(batch: DataFrame, batch_id: int, kept: str) -> DataFrame:
    """Store the silver trips of a curated batch that no earlier batch had, and return them.

    Earlier trips are looked up among the stored ones of the same pickup months, as
    equal trips share their pickup time. So the stream itself remembers nothing, and a
    batch's work follows the months it touches, not all trips ever seen. A replayed
    batch overwrites exactly what it had stored.
    """
    spark = batch.sparkSession
    rows = trips.with_calendar(trips.clean(batch)).select(*SILVER_COLUMNS).persist()
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in rows.schema.fields) + ", batch_id int"
    months = [tuple(r) for r in rows.select(*SILVER_PARTITIONS).distinct().collect()]
    earlier = _earlier_kept(spark, kept, schema, batch_id, months).select(*CURATED_COLUMNS)
    fresh = rows.join(earlier, [rows[c].eqNullSafe(earlier[c]) for c in CURATED_COLUMNS], "left_anti")
    (
        fresh.withColumn("batch_id", F.lit(batch_id))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*SILVER_PARTITIONS, "batch_id")
        .parquet(kept)
    )
    rows.unpersist()
    return spark.read.schema(schema).parquet(kept).where(F.col("batch_id") == batch_id).select(*SILVER_COLUMNS)


def upkeep_silver(stream: DataFrame, sink: str, checkpoint: str, interval: str | None = None) -> StreamingQuery:
    """Append each batch's new silver rows to the silver folder.

    A trip already written by an earlier batch, or before a restart, is not
    written again. Rows are partitioned by pickup year and month, then by batch.
    """

    def keep(batch: DataFrame, batch_id: int) -> None:
        _keep_new_trips(batch, batch_id, sink)

    return _run(_curated(stream).writeStream.foreachBatch(keep), checkpoint, interval)


def _keep_totals(
    stream: DataFrame, count: Callable[[DataFrame], DataFrame], finish: Callable[[DataFrame], DataFrame], result: str, checkpoint: str, interval: str | None
) -> StreamingQuery:
    """Keep the sums that ``count`` makes of silver trips current under ``result``, as ``finish`` shows them.

    Each batch stores its new trips and their sums next to the checkpoint and rewrites
    the complete, small result from the sums of all batches, so a replay changes nothing.
    """
    store = checkpoint.rstrip("/")

    def add(batch: DataFrame, batch_id: int) -> None:
        sums = count(_keep_new_trips(batch, batch_id, f"{store}-trips"))
        keys = [c for c in sums.columns if not c.startswith("_")]
        sums.write.mode("overwrite").parquet(f"{store}-sums/batch_id={batch_id}")
        every = batch.sparkSession.read.parquet(f"{store}-sums").where(F.col("batch_id") <= batch_id)
        total = every.groupBy(*keys).agg(*(F.sum(c).alias(c) for c in sums.columns if c not in keys))
        finish(total).write.mode("overwrite").parquet(result)

    return _run(_curated(stream).writeStream.foreachBatch(add), checkpoint, interval)


def monthly_totals(stream: DataFrame, result: str, checkpoint: str, interval: str | None = None) -> StreamingQuery:
    """Keep the monthly trips and mean total current as files land."""
    count = lambda silver: silver.groupBy(*SILVER_PARTITIONS).agg(
        F.count(F.lit(1)).alias("_trips"), F.sum("total_amount").alias("_sum"), F.count("total_amount").alias("_n")
    )
    mean = round_half_up(F.try_divide(F.col("_sum"), F.col("_n")), 2)
    finish = lambda total: total.select(*SILVER_PARTITIONS, F.col("_trips").alias("trip_count"), mean.alias("avg_total_amount"))
    return _keep_totals(stream, count, finish, result, checkpoint, interval)


def hourly_counts(stream: DataFrame, result: str, checkpoint: str, interval: str | None = None) -> StreamingQuery:
    """Trips per one-hour pickup window, late rows included (no watermark)."""
    hour = F.window("tpep_pickup_datetime", "1 hour")["start"].alias("window_start")
    count = lambda silver: silver.groupBy(hour).agg(F.count(F.lit(1)).alias("_trips"))
    finish = lambda total: total.select("window_start", F.col("_trips").alias("trip_count"))
    return _keep_totals(stream, count, finish, result, checkpoint, interval)


def watermarked_hourly_counts(
    stream: DataFrame, result: str, checkpoint: str, delay: str = DELIVERY_SPAN, interval: str | None = None
) -> StreamingQuery:
    """Trips per one-hour pickup window with an event-time watermark.

    The watermark trails the latest pickup seen by ``delay``, which must exceed
    the time that the files of one delivery span; a window whose
    end falls behind it is closed and rows arriving for it afterwards are
    dropped. Repeats of a trip are dropped while the watermark still keeps
    their state. Updated windows of each batch are written to that batch's own
    folder; :func:`latest_window_counts` reads the final counts.
    """
    rows = quality.apply_rules(_curated(stream), trips.rules()).withColumn(
        "_event", wallclock_as_instant("tpep_pickup_datetime")
    )
    distinct = rows.withWatermark("_event", delay).dropDuplicatesWithinWatermark(CURATED_COLUMNS)
    counts = distinct.groupBy(F.window("_event", "1 hour").alias("w")).agg(
        F.count(F.lit(1)).alias("trip_count")
    )
    out = counts.select(instant_as_wallclock(F.col("w.start")).alias("window_start"), "trip_count")

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{result}/batch_id={batch_id}")

    return _run(out.writeStream.outputMode("update").foreachBatch(write), checkpoint, interval)


def latest_window_counts(spark: SparkSession, result: str) -> DataFrame:
    """The last count written for every window by :func:`watermarked_hourly_counts`."""
    updates = spark.read.parquet(result)
    latest = Window.partitionBy("window_start").orderBy(F.col("batch_id").desc())
    return updates.withColumn("_r", F.row_number().over(latest)).where("_r = 1").select("window_start", "trip_count")


# ------------------------------------------------------------ quality split


def _earlier_kept(spark: SparkSession, path: str, schema: str, batch_id: int, months: list) -> DataFrame:
    """Kept rows of batches before ``batch_id`` in the given pickup months.

    The kept folder is partitioned by pickup year, month and batch id, so
    only the folders of those months are listed and read. Until a batch
    has kept a row, the folder does not exist and nothing was seen.
    """
    from pyarrow import fs

    filesystem, local = arrow_filesystem(path)
    if batch_id == 0 or not months or filesystem.get_file_info(local).type != fs.FileType.Directory:
        return spark.createDataFrame([], schema)
    in_months = F.lit(False)
    for year, month in months:
        in_months = in_months | ((F.col("pickup_year") == year) & (F.col("pickup_month") == month))
    return spark.read.schema(schema).parquet(path).where(in_months & (F.col("batch_id") < batch_id))


def quality_split(stream: DataFrame, kept: str, quarantine: str, checkpoint: str, interval: str | None = None) -> StreamingQuery:
    """Route every curated row to the kept sink or to quarantine with a reason.

    A row failing a rule goes to quarantine with the first failed rule. Of
    the passing rows, the first copy of a 9-tuple ever seen is kept and every
    other copy is quarantined as 'repeat'. "Ever seen" is answered by the
    kept rows of earlier batches in the same pickup months (equal tuples
    share their pickup time). A batch is counted per tuple first, so a much
    repeated trip is never gathered in one task. Kept rows are
    partitioned by pickup year, month and batch id and quarantined rows by
    batch id; a replayed batch overwrites exactly its own partitions.
    """
    curated = _curated(stream)
    kept_schema = ", ".join(
        f"{f.name} {f.dataType.simpleString()}" for f in trips.with_calendar(curated).select(*SILVER_COLUMNS).schema.fields
    ) + ", batch_id int"

    def route(batch: DataFrame, batch_id: int) -> None:
        counted = trips.with_calendar(quality.count_outcomes(batch, trips.rules(), CURATED_COLUMNS)).persist()
        passes = F.col("reason").isNull()
        months = [tuple(r) for r in counted.where(passes).select(*SILVER_PARTITIONS).distinct().collect()]
        earlier = _earlier_kept(batch.sparkSession, kept, kept_schema, batch_id, months).select(*CURATED_COLUMNS)
        match = [counted[c].eqNullSafe(earlier[c]) for c in CURATED_COLUMNS]
        labelled = counted.join(earlier.withColumn("_seen", F.lit(True)), match, "left").select(
            *[counted[c] for c in counted.columns], (passes & F.col("_seen").isNull()).alias("_first")
        )
        (
            labelled.where("_first")
            .select(*SILVER_COLUMNS, F.lit(batch_id).alias("batch_id"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(*SILVER_PARTITIONS, "batch_id")
            .parquet(kept)
        )
        removed = labelled.select(
            *SILVER_COLUMNS,
            F.coalesce("reason", F.lit("repeat")).alias("outcome"),
            (F.col("copies") - F.col("_first").cast("int")).alias("_copies"),
        )
        quality.repeat_rows(removed, "_copies").write.mode("overwrite").parquet(f"{quarantine}/batch_id={batch_id}")
        counted.unpersist()

    return _run(curated.writeStream.foreachBatch(route), checkpoint, interval)


def split_outcomes(spark: SparkSession, kept: str, quarantine: str) -> DataFrame:
    """Rows of both sinks of :func:`quality_split`: nine columns and outcome."""
    k = spark.read.parquet(kept).select(*CURATED_COLUMNS, F.lit("kept").alias("outcome"))
    q = spark.read.parquet(quarantine).select(*CURATED_COLUMNS, "outcome")
    return k.unionByName(q)


def landed_schema(spark: SparkSession, folder: str) -> StructType:
    """The schema of a landing folder's files, read from the footer of one of them."""
    from tierlake.sources.landing import discover

    first = discover(spark, folder).orderBy("file_name").first()
    return spark.read.parquet(f"{folder.rstrip('/')}/{first.file_name}").schema
