"""Probabilities of two independent Poisson counts, as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def more_or_equal(one: Column, other: Column) -> Column:
    """Struct of the probabilities that a count with mean ``one`` is ``more`` than, or ``equal`` to, one with mean
    ``other``. Sums go on until what is left is far below 1e-12; logarithms keep large means from underflowing."""
    high = F.greatest(one, other)
    last = F.ceil(high + 12 * F.sqrt(high) + 30).cast("int")
    log_one, log_other = (F.log(F.greatest(m, F.lit(1e-300))) for m in (one, other))

    def add(s: Column, k: Column) -> Column:
        p, q = F.exp(s["p"]), F.exp(s["q"])
        step = F.log(k + F.lit(1.0))
        return F.struct((s["p"] + log_one - step).alias("p"), (s["q"] + log_other - step).alias("q"), (s["below"] + q).alias("below"),
                        (s["more"] + p * s["below"]).alias("more"), (s["equal"] + p * q).alias("equal"))

    zero = F.lit(0.0)
    start = F.struct((-one).alias("p"), (-other).alias("q"), zero.alias("below"), zero.alias("more"), zero.alias("equal"))
    return F.aggregate(F.sequence(F.lit(0), last), start, add, lambda s: F.struct(s["more"].alias("more"), s["equal"].alias("equal")))
