"""Cost models of the bandit: per test group and variant a linear regression of cost on hashed tokens.

The examples of a group are cut into blocks of bounded size, so that a group
holding most of the usage is spread over many tasks. Each block fits its own
weights by gradient descent from the mean cost; a token's weight is the average
over the blocks, weighted by their examples with the token. A last pass over
all examples fits the averaged score to the cost by least squares, so a model
is never worse on its examples than the mean cost.

A model is a table: one row per (group_id, variant_index) with a null bucket,
whose weight is the intercept and which carries the training figures, and one
row per weight. The token naming the group is in every example and is left to
the intercept.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.session import cut_lineage

NUM_BUCKETS = 1 << 24
BLOCK_EXAMPLES = 50_000


def _buckets() -> Column:
    """Distinct hash buckets of the row's tokens, without the group's own token."""
    own = F.regexp_replace(F.concat(F.lit("testGroupId_"), "group_id"), r"[|:]", "")
    others = F.filter("tokens", lambda t: t != own)
    return F.array_distinct(F.transform(others, lambda t: F.pmod(F.xxhash64(t), F.lit(NUM_BUCKETS)).cast("int")))


def _block_fitter(max_passes: int, step: float) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """A function fitting the weights of one block of examples.

    Each pass moves a weight by ``step`` times the mean residual of the examples
    with its token. The step is at most 1 / (most tokens of an example), which
    makes the squared error fall in every pass.
    """

    def fit_block(rows: pd.DataFrame) -> pd.DataFrame:
        residuals = np.stack(rows["costs"].to_list())
        residuals = residuals - residuals.mean(axis=0)
        sizes = rows["buckets"].map(len).to_numpy()
        buckets, token = np.unique(np.concatenate(rows["buckets"].to_list()), return_inverse=True)
        example = np.repeat(np.arange(len(rows)), sizes)
        counts = np.bincount(token, minlength=len(buckets))
        rate = min(step, 1.0 / max(sizes.max(), 1))
        fitted = []
        for index, residual in enumerate(residuals.T):
            weights = np.zeros(len(buckets))
            for _ in range(max_passes if len(buckets) else 0):
                change = rate * np.bincount(token, residual[example], len(buckets)) / counts
                weights += change
                residual = residual - np.bincount(example, change[token], len(rows))
                if np.abs(change).max() < 1e-6:
                    break
            fitted.append(pd.DataFrame({"variant_index": index, "bucket": buckets, "weight": weights, "n": counts}))
        return pd.concat(fitted).assign(group_id=rows["group_id"].iat[0])

    return fit_block


def _scores(rows: DataFrame, weights: DataFrame, key: str) -> DataFrame:
    """(group_id, key, variant_index, score): summed weights of each row's buckets."""
    tokens = rows.select("group_id", key, F.explode("buckets").alias("bucket"))
    return tokens.join(weights, ["group_id", "bucket"]).groupBy("group_id", key, "variant_index").agg(F.sum("weight").alias("score"))


def fit(examples: DataFrame, max_passes: int = 100, step: float = 0.1, block_examples: int = BLOCK_EXAMPLES) -> DataFrame:
    """Models of all groups in ``examples`` (group_id, user_id, tokens, variants, costs; one row per group and user)."""
    rows = cut_lineage(examples.select("group_id", "user_id", "variants", "costs", _buckets().alias("buckets")))
    blocks = rows.groupBy("group_id").agg(F.ceil(F.count(F.lit(1)) / F.lit(block_examples)).alias("n_blocks"))
    blocked = rows.join(blocks, "group_id").withColumn("block", F.pmod(F.xxhash64("user_id"), F.col("n_blocks")))
    parts = blocked.select("group_id", "block", "buckets", "costs").groupBy("group_id", "block").applyInPandas(
        _block_fitter(max_passes, step), "group_id string, variant_index int, bucket int, weight double, n long"
    )
    mean = F.sum(F.col("weight") * F.col("n")) / F.sum("n")
    weights = cut_lineage(parts.groupBy("group_id", "variant_index", "bucket").agg(mean.alias("weight")))

    costs = rows.select("group_id", "user_id", F.posexplode(F.arrays_zip("variants", "costs")).alias("variant_index", "c"))
    scored = costs.join(_scores(rows, weights, "user_id"), ["group_id", "user_id", "variant_index"], "left").select(
        "group_id", "variant_index", F.col("c.variants").alias("variant"), F.col("c.costs").alias("cost"), F.coalesce("score", F.lit(0.0)).alias("score")
    )
    figures = scored.groupBy("group_id", "variant_index", "variant").agg(
        F.count(F.lit(1)).alias("examples"),
        F.avg("cost").alias("baseline_cost"),
        F.avg("score").alias("mean_score"),
        F.var_pop("cost").alias("cost_variance"),
        F.var_pop("score").alias("score_variance"),
        F.covar_pop("cost", "score").alias("covariance"),
    )
    slope = F.when(F.col("score_variance") > 1e-12, F.col("covariance") / F.col("score_variance")).otherwise(0.0)
    figures = cut_lineage(figures.withColumn("slope", slope))
    intercepts = figures.select(
        "group_id", "variant_index", F.lit(None).cast("int").alias("bucket"),
        (F.col("baseline_cost") - F.col("slope") * F.col("mean_score")).alias("weight"),
        "variant", "examples", "baseline_cost",
        F.greatest(F.lit(0.0), F.col("cost_variance") - F.col("slope") * F.col("covariance")).alias("model_mse"),
    )
    scaled = weights.join(figures.select("group_id", "variant_index", "slope"), ["group_id", "variant_index"])
    scaled = scaled.select("group_id", "variant_index", "bucket", (F.col("weight") * F.col("slope")).alias("weight"))
    return intercepts.unionByName(scaled, allowMissingColumns=True)


def predict(model: DataFrame, queries: DataFrame) -> DataFrame:
    """(query_id, group_id, variant_index, variant, prediction) for queries (query_id, group_id, tokens) of groups with a model."""
    rows = queries.select("query_id", "group_id", _buckets().alias("buckets"))
    weights = model.where("bucket is not null").select("group_id", "variant_index", "bucket", "weight")
    variants = model.where("bucket is null").select("group_id", "variant_index", "variant", F.col("weight").alias("intercept"))
    out = rows.join(variants, "group_id").join(_scores(rows, weights, "query_id"), ["group_id", "query_id", "variant_index"], "left")
    return out.select("query_id", "group_id", "variant_index", "variant", (F.col("intercept") + F.coalesce("score", F.lit(0.0))).alias("prediction"))
