"""Readers of small delimited fixture files and of JSON-line event files.

Fixture files carry no arrival position, so line order is the arrival order:
lines are numbered with ``zipWithIndex``, which keeps file order; these readers
are meant for small hand-made files. Event times are made at load time, stepping
back from ``now`` line by line, as the fixtures expect.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.operators.rows import numbered_in_order
from eventlens.settings import micros_of

# Time layout of fixture events: the first line sits this far before now,
# each next line one step earlier.
FIXTURE_OFFSET = timedelta(days=2.7)
FIXTURE_STEP = timedelta(days=0.8)


def _numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    lines = spark.read.text(path)
    numbered = lines.rdd.zipWithIndex().map(lambda p: (p[1], p[0][0]))
    return spark.createDataFrame(numbered, "ingest_seq long, line string").where(F.trim("line") != "")


def _time_text(now: datetime) -> F.Column:
    first = micros_of(now - FIXTURE_OFFSET)
    step = int(FIXTURE_STEP / timedelta(microseconds=1))
    ts = F.timestamp_micros(F.lit(first) - F.col("ingest_seq") * F.lit(step))
    return F.date_format(F.to_utc_timestamp(ts, F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'")


def load_csv_events(spark: SparkSession, path: str, now: datetime) -> DataFrame:
    """Recommender fixture rows ``entity,event,target`` into log rows (ur_events columns).

    ``$set`` rows name an item; their third field is ``property:value1:value2..``
    and becomes ``{"property": ["value1", ...]}``. Other rows are user events on
    the item or category in the third field.
    """
    rows = _numbered_lines(spark, path).select("ingest_seq", F.split("line", ",").alias("f"))
    entity, event, third = F.trim(F.col("f")[0]), F.trim(F.col("f")[1]), F.trim(F.col("f")[2])
    is_set = event == "$set"
    parts = F.split(third, ":")
    props = F.to_json(F.create_map(F.element_at(parts, 1), F.slice(parts, 2, 1_000_000)))
    return rows.select(
        "ingest_seq",
        F.lit(None).cast("string").alias("event_id"),
        event.alias("event"),
        F.when(is_set, F.lit("item")).otherwise(F.lit("user")).alias("entity_type"),
        entity.alias("entity_id"),
        F.when(is_set, F.lit(None)).otherwise(F.lit("item")).cast("string").alias("target_entity_type"),
        F.when(is_set, F.lit(None)).otherwise(third).cast("string").alias("target_entity_id"),
        F.when(is_set, props).alias("properties"),
        _time_text(now).alias("event_time"),
        F.current_timestamp().alias("creation_time"),
    )


def dated_csv_events(lines: DataFrame, now: datetime, order: str = "ingest_seq") -> DataFrame:
    """Delimited lines (``order``, line) of any number as typed rows, and dates for every purchased item.

    Lines are ``user,event,target`` or ``item,$set,categories:value1:value2..``;
    their text is taken as it is. Each purchased item, in the order of first
    purchases, gets one more ``$set`` row behind them: published 0.8 days after
    the item before it, available from a day earlier and until a day later.
    """
    part = F.split("line", ",")
    is_set = part[1] == "$set"
    values = F.split(part[2], ":")
    rows = numbered_in_order(lines, F.col(order)).select(
        "position",
        part[1].alias("event"),
        F.when(is_set, "item").otherwise("user").alias("entity_type"),
        part[0].alias("entity_id"),
        F.when(~is_set, part[2]).alias("target_id"),
        F.when(is_set, F.slice(values, 2, F.greatest(F.size(values) - 1, F.lit(0)))).alias("categories"),
    )
    bought = rows.where("event = 'purchase' and target_id is not null").groupBy(F.col("target_id").alias("entity_id")).agg(F.min("position").alias("first"))
    day = timedelta(days=1) // timedelta(microseconds=1)
    published = F.lit(micros_of(now - FIXTURE_OFFSET)) + F.col("position") * (FIXTURE_STEP // timedelta(microseconds=1))
    dated = numbered_in_order(bought, F.col("first")).select(
        (F.col("position") + rows.count()).alias("position"),
        F.lit("$set").alias("event"),
        F.lit("item").alias("entity_type"),
        "entity_id",
        *(F.timestamp_micros(published + days * day).alias(name) for name, days in (("available_date", -1), ("date", 0), ("expire_date", 1))),
    )
    return rows.unionByName(dated, allowMissingColumns=True)


def load_nav_csv(spark: SparkSession, path: str, now: datetime) -> DataFrame:
    """Navigation fixture rows ``event,user,target,conversion`` into log rows (nav_events columns)."""
    rows = _numbered_lines(spark, path).select("ingest_seq", F.split("line", ",").alias("f"))
    conv = F.lower(F.trim(F.coalesce(F.col("f")[3], F.lit("false")))) == "true"
    return rows.select(
        "ingest_seq",
        F.lit(None).cast("string").alias("event_id"),
        F.trim(F.col("f")[0]).alias("event"),
        F.lit("user").alias("entity_type"),
        F.trim(F.col("f")[1]).alias("entity_id"),
        F.lit("nav").alias("target_entity_type"),
        F.trim(F.col("f")[2]).alias("target_entity_id"),
        F.to_json(F.struct(conv.alias("conversion"))).alias("properties"),
        _time_text(now).alias("event_time"),
        F.current_timestamp().alias("creation_time"),
    )


def read_event_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of JSON event files in a folder as (ingest_seq, file_name, line).

    Spark skips files whose names start with '.' or '_'. ``ingest_seq`` follows
    file and line order within each input split; for exact arrival order use
    the positions a mirror recorded.
    """
    lines = spark.read.text(path).select(F.input_file_name().alias("file_name"), F.col("value").alias("line"))
    return lines.withColumn("ingest_seq", F.monotonically_increasing_id()).select("ingest_seq", "file_name", "line")
