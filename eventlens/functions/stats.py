"""Scoring arithmetic as Column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Scores below this are round-off of an exact zero (a pair every user shares).
LLR_ZERO = 1e-9


def _xlx(x: Column) -> Column:
    """x log x of a whole count, 0 for none; each use of ``x`` repeats its formula."""
    return x * F.log(F.greatest(x, F.lit(1.0)))


def _entropy(*parts: Column) -> Column:
    total = parts[0]
    for p in parts[1:]:
        total = total + p
    out = _xlx(total)
    for p in parts:
        out = out - _xlx(p)
    return out


def llr(k11: Column, k12: Column, k21: Column, k22: Column) -> Column:
    """Dunning's log-likelihood ratio of a 2x2 contingency table, floored at 0.

    Unsigned: pairs seen together less often than expected score as well.
    """
    k11, k12, k21, k22 = (c.cast("double") for c in (k11, k12, k21, k22))
    row = _entropy(k11 + k12, k21 + k22)
    col = _entropy(k11 + k21, k12 + k22)
    mat = _entropy(k11, k12, k21, k22)
    raw = F.lit(2.0) * (row + col - mat)
    return F.when(raw < LLR_ZERO, F.lit(0.0)).otherwise(raw)


def uniform_hash(seed: int, *cols: Column | str) -> Column:
    """Deterministic uniform draw in [0, 1) from a seed and key columns."""
    h = F.xxhash64(F.lit(seed), *cols)
    return (h.bitwiseAND(F.lit((1 << 53) - 1))).cast("double") / F.lit(float(1 << 53))
