"""Jobs that write tables: what lies in storage after a second run."""

import pytest

from eventlens.plans import navigation, serving
from eventlens.sources.models import read_current, replace_table

from row_compare import rows_equal


def test_owned_items_beyond_the_history_are_not_recommended(spark, data_root, tmp_path):
    """Made-up log: one user bought 150 items, which is more than a history holds."""
    settings = spark.read.parquet(f"{data_root}/sf0.001/indicator_settings.parquet")
    settings.write.parquet(f"{tmp_path}/indicator_settings.parquet")
    spark.read.parquet(f"{data_root}/sf0.001/rec_queries.parquet").write.parquet(f"{tmp_path}/rec_queries.parquet")
    owned = [("heavy", k) for k in range(150)] + [(f"u{k}", k + d) for k in range(150) for d in range(4)] + [(f"x{k}", k) for k in range(300)]
    columns = "ingest_seq long, event_id string, event string, entity_type string, entity_id string, target_entity_type string, target_entity_id string, properties string, event_time string"
    log = [(i, None, "purchase", "user", u, "item", f"i{k}", None, f"2026-02-{i * 27 // len(owned) + 1:02d}T00:00:00Z") for i, (u, k) in enumerate(owned)]
    spark.createDataFrame(log, columns).selectExpr("*", "timestamp'2026-03-01' as creation_time").write.parquet(f"{tmp_path}/ur_events.parquet")
    recs = [r for r in serving.recommend_all_users(spark, str(tmp_path)).collect() if r.user_id == "heavy"]
    assert all(int(r.item_id[1:]) >= 150 for r in recs)


@pytest.mark.parametrize("interrupted", [False, True])
def test_hints_trained_in_two_runs_equal_those_of_one(spark, data_root, tmp_path, interrupted):
    """The first run sees half of the log; an interrupted one wrote its open trails but no hints."""
    folder, store = str(data_root / "sf0.01"), f"{tmp_path}/store"
    log = spark.read.parquet(f"{folder}/nav_events.parquet")
    half = log.where(f"ingest_seq <= {log.agg({'ingest_seq': 'max'}).first()[0] // 2}")
    half.write.parquet(f"{tmp_path}/nav_events.parquet")
    first = navigation.train_nav_hints(spark, str(tmp_path), store=store).collect()
    open_trails = read_current(spark, f"{store}/open_trails")
    assert open_trails.count() > 0
    if interrupted:
        replace_table(open_trails.selectExpr("* except (last_seq)", "last_seq + 1 as last_seq"), f"{store}/open_trails")
    whole = navigation.train_nav_hints(spark, folder).collect()
    assert rows_equal(navigation.train_nav_hints(spark, folder, store=store).collect(), whole)
    assert not rows_equal(first, whole)
    assert rows_equal(navigation.train_nav_hints(spark, folder, store=store).collect(), whole)
