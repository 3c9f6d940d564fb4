"""Structured Streaming jobs over a landing folder of accident records.

The landing folder receives Parquet files of raw accident rows as batches
land.  Every job reads it with the file source, keeps its progress (and any
operator state) in a checkpoint folder, and writes through an exactly-once
sink, so a job stopped at any point and started again loses and repeats no
row.  Jobs run with an ``availableNow`` trigger: they process what has
landed, in order, and stop; scheduling them again picks up new files.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crashlake.operators.dedup import earliest_by_key, latest_by_key
from crashlake.plans.accident_lake import (
    ACCIDENT_RECORDS_SCHEMA,
    FACT_COLUMNS,
    FACT_SCHEMA,
    PARTITION_COLUMNS,
    WEATHER_SCHEMA,
    accident_view,
    fact_from_view,
    lake_path,
    read_cities,
    read_fact,
    typed_columns,
    weather_from_records,
)
from crashlake.plans.audits import with_reasons
from crashlake.plans.operations import apply_landing_batch, source_tag
from crashlake.sources.files import table_path

EPOCH_NTZ = _dt.datetime(1970, 1, 1)


def landing_stream(
    spark: SparkSession,
    landing_dir: str,
    files_per_trigger: int | None = None,
) -> DataFrame:
    """Raw accident rows as they land, oldest files first.

    The file source takes new files in modification-time order;
    ``files_per_trigger`` bounds a micro-batch.
    """
    reader = spark.readStream.schema(ACCIDENT_RECORDS_SCHEMA)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(landing_dir)


def _run(writer) -> None:
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


# ---------------------------------------------------------------------------
# Fact append


def _ensure_weather_table(spark: SparkSession, lake_root: str) -> None:
    path = lake_path(lake_root, "weather_conditions")
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(p):
        spark.createDataFrame([], WEATHER_SCHEMA).write.mode("overwrite").parquet(path)


def _append_new_weather(lake_root: str):
    def append(batch: DataFrame, _epoch: int) -> None:
        spark = batch.sparkSession
        path = lake_path(lake_root, "weather_conditions")
        stored = spark.read.schema(WEATHER_SCHEMA).parquet(path)
        new = weather_from_records(batch).join(
            stored.select("weather_condition_id"), "weather_condition_id", "left_anti"
        )
        new.write.mode("append").parquet(path)

    return append


def _ensure_fact_table(spark: SparkSession, lake_root: str) -> None:
    path = lake_path(lake_root, "accidents")
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    if not p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p):
        empty = spark.createDataFrame([], FACT_SCHEMA).select(*FACT_COLUMNS)
        empty.write.mode("overwrite").partitionBy(*PARTITION_COLUMNS).parquet(path)


def _merge_batch(lake_root: str, stream: str):
    def merge(batch: DataFrame, epoch: int) -> None:
        apply_landing_batch(batch.sparkSession, batch, lake_root, f"stream-{stream}-epoch-{epoch}")

    return merge


def stream_fact_append(
    spark: SparkSession,
    landing_dir: str,
    lake_root: str,
    checkpoint_dir: str,
    files_per_trigger: int | None = None,
    mode: str = "append",
) -> DataFrame:
    """Add landed rows in census cities to the partitioned fact.

    The published cities are joined as a static, broadcast side, and
    weather keys are derived from each row's own triple.

    ``mode="append"``: the fact goes through the file sink, whose commit log
    makes each micro-batch appear exactly once; a second query appends
    weather rows for triples not yet in the dimension (an anti join against
    the stored table makes a replayed batch add nothing).  Cheap per batch,
    but the table belongs to the sink and gathers small files.

    ``mode="merge"``: each micro-batch is folded in with the staged
    partition swap of ``apply_landing_batch``, tagged by its stream and
    epoch, so a replayed epoch changes nothing and the result stays exactly once.
    Each batch rewrites the months it touches, which keeps files large and
    leaves a batch-owned table that refreshes, upserts and compaction can
    work on.

    Returns the fact table as stored.
    """
    _ensure_weather_table(spark, lake_root)
    landed = landing_stream(spark, landing_dir, files_per_trigger)
    if mode == "merge":
        _ensure_fact_table(spark, lake_root)
        _run(
            landed.writeStream.foreachBatch(_merge_batch(lake_root, source_tag(checkpoint_dir)))
            .option("checkpointLocation", table_path(checkpoint_dir, "merge"))
        )
        return read_fact(spark, lake_root)
    if mode != "append":
        raise ValueError(f"unknown mode {mode!r}")
    cities = read_cities(spark, lake_root)
    fact = fact_from_view(accident_view(landed, cities)).select(*FACT_COLUMNS)
    _run(
        fact.writeStream.format("parquet")
        .partitionBy(*PARTITION_COLUMNS)
        .option("checkpointLocation", table_path(checkpoint_dir, "fact"))
        .option("path", lake_path(lake_root, "accidents"))
        .outputMode("append")
    )
    _run(
        landing_stream(spark, landing_dir, files_per_trigger)
        .writeStream.foreachBatch(_append_new_weather(lake_root))
        .option("checkpointLocation", table_path(checkpoint_dir, "weather"))
    )
    return read_fact(spark, lake_root)


# ---------------------------------------------------------------------------
# First version per id

FIRST_VERSION_COLUMNS = ["id", "landed_at", "severity", "start_time", "city", "state"]
FIRST_VERSION_SCHEMA = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("landed_at", T.TimestampNTZType()),
    T.StructField("severity", T.StringType()),
    T.StructField("start_time", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("state", T.StringType()),
])


def stream_dedup_accident_ids(
    spark: SparkSession,
    landing_dir: str,
    out_dir: str,
    checkpoint_dir: str,
    files_per_trigger: int | None = None,
) -> DataFrame:
    """Deliver each accident id once: its first landed version.

    Of each micro-batch the row with the smallest landed_at of an id is new
    unless an earlier batch delivered the id.  Every batch has a folder of its
    own, which a restart writes again, so nothing is delivered twice or lost.
    """
    landed = landing_stream(spark, landing_dir, files_per_trigger).select(*FIRST_VERSION_COLUMNS)

    def deliver(batch: DataFrame, number: int) -> None:
        firsts = earliest_by_key(batch, ["id"], "landed_at")
        if number:
            delivered = delivered_ids(batch.sparkSession, out_dir).where(F.col("batch") < number)
            firsts = firsts.join(delivered.select("id"), "id", "left_anti")
        firsts.write.mode("overwrite").parquet(f"{out_dir}/batch={number}")

    _run(landed.writeStream.foreachBatch(deliver).option("checkpointLocation", checkpoint_dir))
    return delivered_ids(spark, out_dir).drop("batch")


def delivered_ids(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.schema(T.StructType([*FIRST_VERSION_SCHEMA, T.StructField("batch", T.LongType())])).parquet(out_dir)


# ---------------------------------------------------------------------------
# Running daily counts


def _overwrite_table(path: str):
    def write(batch: DataFrame, _epoch: int) -> None:
        batch.write.mode("overwrite").parquet(path)

    return write


def stream_daily_counts_by_state(
    spark: SparkSession,
    landing_dir: str,
    out_dir: str,
    checkpoint_dir: str,
    files_per_trigger: int | None = None,
) -> DataFrame:
    """Running counts per (state, accident date); late rows add to old dates.

    The aggregation state holds one counter per (state, date), bounded by the
    calendar rather than the row count, and no watermark ever drops a count.
    Each micro-batch replaces the result table with the complete counts.
    """
    landed = landing_stream(spark, landing_dir, files_per_trigger)
    day = typed_columns()["start_date"]
    counts = (
        landed.select("state", day.alias("day"))
        .where(F.col("day").isNotNull())
        .groupBy("state", "day")
        .agg(F.count(F.lit(1)).alias("records"))
    )
    _run(
        counts.writeStream.outputMode("complete")
        .foreachBatch(_overwrite_table(out_dir))
        .option("checkpointLocation", checkpoint_dir)
    )
    return spark.read.parquet(out_dir)


# ---------------------------------------------------------------------------
# Dashboard counts that follow revisions

DASHBOARD_GROUP = ["state", "year", "month", "severity"]
DASHBOARD_SCHEMA = "state string, year int, month int, severity int, accidents long"


def stream_dashboard_counts(
    spark: SparkSession,
    landing_dir: str,
    out_dir: str,
    checkpoint_dir: str,
    files_per_trigger: int | None = None,
) -> DataFrame:
    """Accidents per state, year, month and severity, each counted once as its
    latest landed version.

    A batch adds its new accidents to their groups and moves revised ones from
    their old group to the new one.  Only ids of the batch are looked up among
    earlier versions; the counts before are corrected, not counted again.  A
    restarted batch reads what earlier batches left and writes its own folders
    anew, so counts stay exact.
    """
    typed = typed_columns()
    landed = landing_stream(spark, landing_dir, files_per_trigger).select(
        "id", "landed_at", "state", *(typed[c].alias(c) for c in DASHBOARD_GROUP[1:]))
    group = F.struct(*DASHBOARD_GROUP)

    def correct(batch: DataFrame, number: int) -> None:
        session = batch.sparkSession
        newest = latest_by_key(batch, ["id"], "landed_at").select("id", "landed_at", group.alias("now"))
        versions, counts = f"{out_dir}/versions", f"{out_dir}/counts"
        if number:
            earlier = session.read.parquet(versions).where(F.col("batch") < number).select("id", "landed_at", "now")
            known = earlier.join(newest.select("id"), "id", "left_semi").groupBy("id").agg(
                F.max("landed_at").alias("known_at"), F.max_by("now", "landed_at").alias("before"))
            newest = newest.join(known, "id", "left").where(F.col("known_at").isNull() | (F.col("landed_at") > F.col("known_at"))).drop("known_at")
        else:
            newest = newest.withColumn("before", F.lit(None).cast(newest.schema["now"].dataType))
        newest.write.mode("overwrite").parquet(f"{versions}/batch={number}")
        moved = session.read.schema(newest.schema).parquet(f"{versions}/batch={number}")
        steps = moved.select("now.*", F.lit(1).cast("long").alias("accidents")).unionByName(
            moved.where("before is not null").select("before.*", F.lit(-1).cast("long").alias("accidents")))
        if number:
            steps = steps.unionByName(session.read.schema(DASHBOARD_SCHEMA).parquet(f"{counts}/batch={number - 1}"))
        corrected = steps.groupBy(*DASHBOARD_GROUP).agg(F.sum("accidents").alias("accidents")).where("accidents > 0")
        corrected.coalesce(1).write.mode("overwrite").parquet(f"{counts}/batch={number}")

    _run(landed.writeStream.foreachBatch(correct).option("checkpointLocation", checkpoint_dir))
    return dashboard_counts(spark, out_dir)


def dashboard_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """The counts after the last batch that was written in full."""
    pattern = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{out_dir}/counts/batch=*/_SUCCESS")
    done = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(pattern) or []
    if not len(done):
        return spark.createDataFrame([], DASHBOARD_SCHEMA)
    last = max((str(f.getPath().getParent()) for f in done), key=lambda p: int(p.rsplit("=", 1)[1]))
    return spark.read.schema(DASHBOARD_SCHEMA).parquet(last)


# ---------------------------------------------------------------------------
# Watermarked hourly counts


def stream_watermarked_hourly_counts(
    spark: SparkSession,
    landing_dir: str,
    out_dir: str,
    checkpoint_dir: str,
    lateness: str = "30 days",
    files_per_trigger: int | None = None,
) -> DataFrame:
    """Hourly accident counts per state by accident time.

    Each hour closes once the watermark (latest accident time seen minus
    ``lateness``) passes its end; its count is then appended once and the
    state for it is dropped.  Rows arriving for an hour already closed are
    not counted.
    """
    landed = landing_stream(spark, landing_dir, files_per_trigger)
    # Watermarks need an instant: read the zone-free wall clock as UTC, so
    # hours stay local hours whatever the session time zone.
    wall_micros = F.timestamp_diff("MICROSECOND", F.lit(EPOCH_NTZ), typed_columns()["datetime"])
    events = landed.select("state", F.timestamp_micros(wall_micros).alias("event_time")).where(
        F.col("event_time").isNotNull()
    )

    def local(c: str) -> F.Column:
        return F.timestamp_add("MICROSECOND", F.unix_micros(F.col(c)), F.lit(EPOCH_NTZ))

    hourly = (
        events.withWatermark("event_time", lateness)
        .groupBy("state", F.window("event_time", "1 hour").alias("hour"))
        .agg(F.count(F.lit(1)).alias("records"))
        .select("state", local("hour.start").alias("hour_start"), local("hour.end").alias("hour_end"), "records")
    )
    _run(
        hourly.writeStream.format("parquet")
        .option("checkpointLocation", checkpoint_dir)
        .option("path", out_dir)
        .outputMode("append")
    )
    return spark.read.parquet(out_dir)


# ---------------------------------------------------------------------------
# Validation


def stream_quarantine_bad_records(
    spark: SparkSession,
    landing_dir: str,
    out_root: str,
    checkpoint_dir: str,
    files_per_trigger: int | None = None,
) -> DataFrame:
    """Split landed rows into a clean table and a quarantine with reasons.

    Both outputs are file sinks of one query each, so every row is written
    exactly once to exactly one of them.  Returns the quarantine.
    """
    checked = with_reasons(landing_stream(spark, landing_dir, files_per_trigger))
    clean = checked.where(F.size("reasons") == 0).drop("reasons")
    quarantine = checked.where(F.size("reasons") > 0).select("id", "landed_at", "source_file", "reasons")
    _run(
        clean.writeStream.format("parquet")
        .option("checkpointLocation", table_path(checkpoint_dir, "clean"))
        .option("path", table_path(out_root, "clean"))
    )
    _run(
        quarantine.writeStream.format("parquet")
        .option("checkpointLocation", table_path(checkpoint_dir, "quarantine"))
        .option("path", table_path(out_root, "quarantine"))
    )
    return spark.read.parquet(table_path(out_root, "quarantine"))
