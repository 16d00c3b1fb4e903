"""Evaluation jobs and carried-over trails against plain Python."""

import math

import pyarrow.compute as pc
import pyarrow.parquet as pq

from eventlens.plans import navigation

from row_compare import rows_equal


def _llr(k11, k12, k21, k22):
    h = lambda *ks: sum(ks) * math.log(sum(ks)) - sum(k * math.log(k) for k in ks if k) if sum(ks) else 0.0
    return max(0.0, 2 * (h(k11 + k12, k21 + k22) + h(k11 + k21, k12 + k22) - h(k11, k12, k21, k22)))


def test_open_trails_go_on_from_the_last_run(spark, data_root, tmp_path):
    folder = str(data_root / "sf0.01")
    whole = [tuple(r) for r in navigation.open_nav_trails(spark, folder).collect()]
    log = pq.read_table(f"{folder}/nav_events.parquet")
    for cut in (700, 2500):
        parts = [log.filter(pc.less(log["ingest_seq"], cut)), log.filter(pc.greater_equal(log["ingest_seq"], cut))]
        for i, part in enumerate(parts):
            (tmp_path / f"{cut}-{i}").mkdir()
            pq.write_table(part, tmp_path / f"{cut}-{i}" / "nav_events.parquet")
            got = navigation.open_nav_trails(spark, str(tmp_path / f"{cut}-{i}"), store=str(tmp_path / f"{cut}"))
        assert rows_equal([tuple(r) for r in got.collect()], whole)
    closed = {r.step_seq for r in navigation.nav_trails(spark, folder).collect()}
    assert whole and not closed & {r[3] for r in whole}
