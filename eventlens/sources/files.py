"""Event files: import of mirrored lines, the raw mirror, and export to JSON lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.functions.time import parse_event_time, utc_day
from eventlens.sources.tables import read_if_written

REQUIRED = ("event", "entityType", "entityId", "eventTime")


def _field(v: Column, name: str) -> Column:
    return F.try_variant_get(v, f"$.{name}", "variant")


def _text(v: Column, name: str) -> Column:
    f = _field(v, name)
    return F.when(F.schema_of_variant(f) == "STRING", F.variant_get(f, "$", "string"))


def parse_event_lines(lines: DataFrame) -> DataFrame:
    """Parse imported lines; returns every line with ``ok``, the ``error`` of those that aren't, and the event columns.

    Lines of files whose last path segment starts with '.' are dropped. A line is
    kept (``ok``) when, trimmed of blanks, it is one JSON object whose event,
    entityType, entityId and eventTime are strings and eventTime parses.
    """
    visible = lines.where(~F.element_at(F.split("file_name", "/"), -1).startswith("."))
    v = F.try_parse_json(F.trim(F.col("line")))
    parsed = visible.withColumn("v", v)
    is_obj = F.coalesce(F.schema_of_variant("v").startswith("OBJECT"), F.lit(False))
    strings = [(F.schema_of_variant(_field(F.col("v"), n)) == "STRING") for n in REQUIRED]
    complete = F.lit(True)
    for s in strings:
        complete = complete & F.coalesce(s, F.lit(False))
    t = parse_event_time(_text(F.col("v"), "eventTime"))
    error = F.when(~is_obj, "no_json_object").when(~complete, "missing_field").when(t.isNull(), "bad_event_time")
    props = _field(F.col("v"), "properties")
    return parsed.select(
        "ingest_seq",
        "file_name",
        error.isNull().alias("ok"),
        error.alias("error"),
        _text(F.col("v"), "eventId").alias("event_id"),
        _text(F.col("v"), "event").alias("event"),
        _text(F.col("v"), "entityType").alias("entity_type"),
        _text(F.col("v"), "entityId").alias("entity_id"),
        _text(F.col("v"), "targetEntityId").alias("target_entity_id"),
        t.alias("event_time"),
        F.when(props.isNotNull() & ~F.is_variant_null(props), F.to_json(props)).alias("properties"),
    )


def import_events(lines: DataFrame) -> DataFrame:
    """Valid events of imported lines, in arrival order (ingest_seq)."""
    parsed = parse_event_lines(lines)
    return parsed.where("ok").select(
        "ingest_seq", "event_id", "event", "entity_type", "entity_id", "target_entity_id", "event_time", "properties"
    )


def import_report(lines: DataFrame) -> DataFrame:
    """Per file: lines read, imported and skipped (hidden files count as skipped)."""
    parsed = parse_event_lines(lines).select("file_name", "ok")
    hidden = lines.join(parsed.select("file_name").distinct(), "file_name", "left_anti").select("file_name", F.lit(False).alias("ok"))
    allrows = parsed.unionByName(hidden)
    return allrows.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(F.col("ok").cast("int")).alias("imported"),
        F.sum((~F.col("ok")).cast("int")).alias("skipped"),
    )


def import_new_lines(spark: SparkSession, lines: DataFrame, table_path: str) -> DataFrame:
    """Append the events of lines past the last imported ingest_seq to a table (restartable)."""
    done = read_if_written(spark, table_path, "ingest_seq bigint").agg(F.max("ingest_seq")).first()[0]
    todo = lines if done is None else lines.where(F.col("ingest_seq") > F.lit(done))
    events = import_events(todo)
    events.write.mode("append").parquet(table_path)
    return spark.read.parquet(table_path)


def _flat(c: Column) -> Column:
    return F.regexp_replace(c, r"[\r\n]", " ")


def sender_json(log: DataFrame) -> Column:
    """One JSON line per event with the sender's field names; null fields omitted."""
    props_text = _flat(F.col("properties"))
    props = F.coalesce(F.try_parse_json(props_text), props_text.cast("variant"))
    body = F.struct(
        _flat(F.col("event_id")).alias("eventId"),
        _flat(F.col("event")).alias("event"),
        _flat(F.col("entity_type")).alias("entityType"),
        _flat(F.col("entity_id")).alias("entityId"),
        _flat(F.col("target_entity_type")).alias("targetEntityType"),
        _flat(F.col("target_entity_id")).alias("targetEntityId"),
        F.when(F.col("properties").isNotNull(), props).alias("properties"),
        _flat(F.col("event_time")).alias("eventTime"),
    )
    return _flat(F.to_json(body))


def mirror_summary(log: DataFrame) -> DataFrame:
    """Per UTC arrival day (yy-MM-dd): lines and the least and greatest ingest_seq."""
    day = F.date_format(utc_day("creation_time"), "yy-MM-dd")
    return log.groupBy(day.alias("day")).agg(
        F.count(F.lit(1)).alias("lines"), F.min("ingest_seq").alias("first_seq"), F.max("ingest_seq").alias("last_seq")
    )


def mirror_events(log: DataFrame, path: str) -> DataFrame:
    """Append every event, unvalidated, as a JSON line into one text folder per UTC arrival day.

    A manifest beside the lines (``<path>/_mirrored``) records the ingest_seq of
    every mirrored event; events already listed there are skipped, so mirroring
    the same input again after a restart appends nothing. Returns the events
    appended by this call. Nothing is overwritten or deleted.
    """
    spark = log.sparkSession
    manifest = f"{path}/_mirrored"
    todo = log.join(read_if_written(spark, manifest, "ingest_seq bigint"), "ingest_seq", "left_anti")
    todo = todo.withColumn("day", F.date_format(utc_day("creation_time"), "yy-MM-dd")).withColumn("value", sender_json(log))
    todo = todo.select("day", "ingest_seq", "value")
    # Range partitions on (day, ingest_seq): a busy day is spread over several
    # writers, each file holding lines in arrival order.
    out = todo.repartitionByRange("day", "ingest_seq").sortWithinPartitions("day", "ingest_seq")
    out.select("day", "value").write.mode("append").partitionBy("day").text(path)
    todo.select("ingest_seq").write.mode("append").parquet(manifest)
    return todo


def export_events(log: DataFrame) -> DataFrame:
    """(ingest_seq, json) of valid events in the sender's form with one untyped properties object."""
    t = parse_event_time("event_time")
    valid = (
        F.col("event").isNotNull() & F.col("entity_type").isNotNull() & F.col("entity_id").isNotNull() & t.isNotNull()
    )
    pv = F.try_parse_json("properties")
    non_empty = F.coalesce(F.schema_of_variant(pv).startswith("OBJECT") & (F.schema_of_variant(pv) != "OBJECT<>"), F.lit(False))
    utc_text = F.date_format(F.to_utc_timestamp(t, F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'")
    body = F.struct(
        F.col("event").alias("event"),
        F.col("entity_type").alias("entityType"),
        F.col("entity_id").alias("entityId"),
        F.col("target_entity_type").alias("targetEntityType"),
        F.col("target_entity_id").alias("targetEntityId"),
        F.when(non_empty, pv).alias("properties"),
        utc_text.alias("eventTime"),
        F.col("event_id").alias("eventId"),
    )
    return log.where(F.coalesce(valid, F.lit(False))).select("ingest_seq", F.to_json(body).alias("json"))
