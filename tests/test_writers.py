"""Writers: the raw mirror is append-only and idempotent; model versions publish atomically."""

import tempfile

from pyspark.sql import functions as F

from eventlens.sources import files, models
from eventlens.sources.tables import read_table


def test_mirror_lines_add_up_and_repeat_appends_nothing(spark, data_root):
    log = read_table(spark, str(data_root / "sf0.001"), "ur_events")
    target = tempfile.mkdtemp(prefix="mirror-") + "/m"
    first = files.mirror_events(log, target)
    assert first.count() == log.count()
    written = spark.read.text(target)
    assert written.count() == log.count()
    per_day = {r.day: r["count"] for r in written.groupBy("day").count().collect()}
    summary = {r.day: r.lines for r in files.mirror_summary(log).collect()}
    assert per_day == summary
    again = files.mirror_events(log, target)
    assert again.count() == 0
    assert spark.read.text(target).count() == log.count()
    assert written.where(F.col("value").contains("\n")).count() == 0


def test_publish_switches_alias_to_complete_version(spark):
    root = tempfile.mkdtemp(prefix="models-")
    v1, n1, prev1 = models.publish_model(spark.range(10).withColumnRenamed("id", "item"), root)
    assert prev1 is None and n1 == 10
    v2, n2, prev2 = models.publish_model(spark.range(7).withColumnRenamed("id", "item"), root)
    assert prev2 == v1 and n2 == 7
    assert models.current_version(spark, root) == v2
    assert models.read_current(spark, root).count() == 7


def test_import_report_adds_up(spark, data_root):
    lines = read_table(spark, str(data_root / "sf0.01"), "import_lines")
    report = files.import_report(lines).agg(F.sum("lines"), F.sum("imported"), F.sum("skipped")).first()
    assert report[0] == lines.count()
    assert report[1] == files.import_events(lines).count()
    assert report[0] == report[1] + report[2]
