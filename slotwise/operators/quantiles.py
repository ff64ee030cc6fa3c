"""Exact and approximate percentiles per group.

The exact percentile (the smallest value with at least ``ceil(q * n)`` values at
or below it) needs ranks, which a plain sort or window would compute on the whole
group in one task.  Instead:

1. one aggregation gives ``n`` and approximate quantiles just below and above
   each ``q`` (Spark's sketch bounds the rank error by ``n / accuracy``), which
   bracket the exact answer;
2. one more pass counts the values below the bracket and the copies of each
   distinct value inside it, with partial aggregation before the shuffle;
3. a running count picks the answer, in two bounded steps: counts per
   equal-width value bucket of the bracket (at most ``buckets`` rows per group)
   find the bucket holding the target rank, then only that bucket's distinct
   values are ranked.

A bracket holds about ``6 n / accuracy`` values, and the final ranking only the
share of them in one bucket, so a hot group with billions of values never puts
its values into a single task.  Group keys must not be null.
"""

from __future__ import annotations

from decimal import Decimal
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _rank_target(q: float, n):
    """ceil(q * n) computed exactly in decimal arithmetic."""
    return F.ceil(F.lit(Decimal(str(q))) * n.cast("decimal(20,0)")).cast("long")


def exact_percentiles(values: DataFrame, group: list[str], value: str, quantiles=(0.5, 0.9),
                      accuracy: int = 10000, margin: float = 3.0, buckets: int = 4096) -> DataFrame:
    """One row per group with ``n`` and one column ``p<100q>`` per quantile."""
    eps = margin / accuracy
    probes = []
    for q in quantiles:
        probes += [max(0.0, q - eps), min(1.0, q + eps)]
    v = values.where(F.col(value).isNotNull()).select(*group, F.col(value).alias("_v"))
    approx = v.groupBy(*group).agg(F.count(F.lit(1)).alias("n"),
                                   F.percentile_approx("_v", probes, accuracy).alias("_probe"))
    brackets = approx.select(*group, "n", *(F.col("_probe")[i].alias(f"_p{i}") for i in range(len(probes))))
    bounds = [(F.col(f"_p{2 * i}"), F.col(f"_p{2 * i + 1}")) for i in range(len(quantiles))]
    # Outside all brackets it only matters which of them a value has reached, one bit each.
    reached = reduce(Column.bitwiseOR, (F.when(F.col("_v") >= lo, F.lit(1 << i)).otherwise(0) for i, (lo, _) in enumerate(bounds)))
    inside = reduce(or_, ((F.col("_v") >= lo) & (F.col("_v") <= hi) for lo, hi in bounds))
    counted = v.join(brackets, group).groupBy(*brackets.columns, reached.alias("reached"), F.when(inside, F.col("_v")).alias("v")) \
        .agg(F.count(F.lit(1)).alias("c"))

    def bucket(i, lo, hi):
        """Bucket of the value in bracket ``i``: -1 for smaller values, null for greater ones."""
        width = hi - lo
        frac = F.when(width > 0, (F.col("v") - lo) / width).otherwise(F.lit(0.0))
        within = F.when(F.isnan("v") | (frac >= 1), F.lit(buckets - 1)).otherwise(
            F.least(F.greatest(F.floor(frac * buckets), F.lit(0)), F.lit(buckets - 1)))
        return F.when(F.col("reached").bitwiseAND(F.lit(1 << i)) == 0, F.lit(-1)).when(F.col("v") <= hi, within).cast("int")

    cand = counted.select(*group, "n", "v", "c", F.explode(F.array(*[
        F.struct(F.lit(i).alias("qi"), F.greatest(_rank_target(q, F.col("n")), F.lit(1)).alias("k"), bucket(i, *bounds[i]).alias("b"))
        for i, q in enumerate(quantiles)])).alias("e")).select(*group, "n", "v", "c", "e.*").where(F.col("b").isNotNull())
    gq = group + ["qi"]
    per_bucket = cand.groupBy(*gq, "k", "b").agg(F.sum("c").alias("bc"))
    w1 = Window.partitionBy(*gq).orderBy("b").rowsBetween(Window.unboundedPreceding, 0)
    first_hit = per_bucket.withColumn("cum_b", F.sum("bc").over(w1)).groupBy(*gq).agg(F.min(F.when(
        F.col("cum_b") >= F.col("k"), F.struct("b", (F.col("cum_b") - F.col("bc")).alias("before")))).alias("hit"))
    # The sketch's error bound puts the rank inside the bracket; a miss must not pass for an answer.
    target = first_hit.select(*gq, "hit.before", F.when(F.col("hit").isNull() | (F.col("hit.b") < 0), F.raise_error(
        F.lit("percentile outside its bracket: raise accuracy or margin")).cast("int")).otherwise(F.col("hit.b")).alias("b"))
    in_bucket = cand.join(target, gq + ["b"])
    w2 = Window.partitionBy(*gq).orderBy("v").rowsBetween(Window.unboundedPreceding, 0)
    hit = in_bucket.withColumn("cum", F.col("before") + F.sum("c").over(w2)).where(F.col("cum") >= F.col("k"))
    answer = hit.groupBy(*group, "n", "qi").agg(F.min("v").alias("p"))
    cols = [F.max(F.when(F.col("qi") == i, F.col("p"))).alias(f"p{int(round(q * 100))}")
            for i, q in enumerate(quantiles)]
    return answer.groupBy(*group, "n").agg(*cols)


def approx_percentiles(values: DataFrame, group: list[str], value: str, quantiles=(0.5, 0.9),
                       accuracy: int = 1000) -> DataFrame:
    """Sketch-based percentiles (rank error at most ``n / accuracy``); values occur in the group."""
    v = values.where(F.col(value).isNotNull())
    agg = v.groupBy(*group).agg(F.count(F.lit(1)).alias("n"),
                                F.percentile_approx(value, list(quantiles), accuracy).alias("_q"))
    return agg.select(*group, "n", *[F.col("_q")[i].alias(f"p{int(round(q * 100))}") for i, q in enumerate(quantiles)])
