"""Groups of rows that are compared within themselves, of any size."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def dealt_groups(rows: DataFrame, keys: list[str], member: str, group_rows: int) -> DataFrame:
    """``rows`` with a column ``group``, dealt and sorted by it; rows that share ``keys`` meet in at least one group.

    A key with over ``group_rows`` rows is dealt into strata by ``member``, and
    each pair of strata is a group of its own: no pair is lost, and no task
    holds all rows of a hot key.
    """
    large = rows.groupBy(*keys).count().where(F.col("count") > group_rows)
    large = large.select(*keys, F.ceil(F.col("count") / group_rows).cast("int").alias("strata"))
    strata = F.coalesce("strata", F.lit(1))
    dealt = rows.join(large, keys, "left").withColumn("own", F.pmod(F.xxhash64(member), strata).cast("int"))
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), strata - 1)))
    dealt = dealt.withColumn("group", F.xxhash64(*keys, F.least("own", "other"), F.greatest("own", "other")))
    return dealt.drop(*keys, "strata", "own", "other").repartition("group").sortWithinPartitions("group")


def whole_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Batches sorted by ``group``, cut anew so that no group is in two of them."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        group = batch.column("group")
        others = pc.indices_nonzero(pc.not_equal(group, group[-1]))
        same_as_held = bool(held) and held[-1].column("group")[-1] == group[0]
        last = others[-1].as_py() + 1 if len(others) else 0
        if last or held and not same_as_held:
            yield pa.Table.from_batches([*held, batch.slice(0, last)])
            held = []
        held.append(batch.slice(last))
    if held:
        yield pa.Table.from_batches(held)
