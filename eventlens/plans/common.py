"""Shared inputs of the jobs: tables, settings and the reference instant."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.operators.events import indicator_events, route_recommender
from eventlens.settings import JOURNEYS, RECOMMENDER, Indicators, load_indicators, utc
from eventlens.sources.tables import read_table

# The instant jobs treat as "now" unless told otherwise: the end of the
# 90-day window the stored logs cover, so replays give the same answers.
REFERENCE_NOW: datetime = utc(2026, 4, 1)


def recommender_indicators(spark: SparkSession, folder: str) -> Indicators:
    return load_indicators(read_table(spark, folder, "indicator_settings"), RECOMMENDER)


def journey_indicators(spark: SparkSession, folder: str) -> Indicators:
    return load_indicators(read_table(spark, folder, "indicator_settings"), JOURNEYS)


def routed_log(spark: SparkSession, folder: str, indicators: Indicators | None = None) -> DataFrame:
    ind = indicators or recommender_indicators(spark, folder)
    return route_recommender(read_table(spark, folder, "ur_events"), ind)


def stored_events(spark: SparkSession, folder: str, indicators: Indicators | None = None) -> DataFrame:
    """Valid, alias-mapped indicator events after user deletes.

    Only indicator events and deletes matter here, so the event-name filter is
    applied first, where Spark pushes it into the parquet scan.
    """
    ind = indicators or recommender_indicators(spark, folder)
    log = read_table(spark, folder, "ur_events").where(F.col("event").isin(*ind.all_aliases, "$delete"))
    return indicator_events(route_recommender(log, ind))
