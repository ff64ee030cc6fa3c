"""Mixing sources to target weights by weighted fair queueing.

Each source sends its documents, in shuffled order and again from the start when it runs
out, through one queue.  A document's virtual time is the number of words its source has sent
up to its middle, divided by the source's target.  Taking documents in order of virtual time
serves all sources in proportion to their targets at every moment, so the mix can be cut at
any total.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from slotwise.llm.frames import WORD, written

#: Rows that one ordered running total handles at once, on average.
ROWS_PER_BUCKET = 10_000


def source_targets(sizes: DataFrame, max_repeats: int = 3) -> DataFrame:
    """(``source``, ``source_size``, ``source_rows``, ``target``) of a table of ``source`` and
    ``size``.

    Sources in code point order, null last, weigh 1, 2, 3, 1, ... and share the total size.  A
    target stops at ``max_repeats`` times its source's size and the excess goes to the others
    by weight: all remaining sources get the same amount per unit of weight, the level.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("source_rows"))
    by_name = W.partitionBy(F.lit(0)).orderBy(F.col("source").isNull(), "source")
    sources = sources.select("*", ((F.row_number().over(by_name) - 1) % 3 + 1).alias("weight"),
                             (F.col("source_size") * max_repeats).alias("most"))
    everything = W.partitionBy(F.lit(0))
    fullest = everything.orderBy(F.col("most") / F.col("weight"), "weight", F.col("source").isNull(), "source")
    before = fullest.rowsBetween(W.unboundedPreceding, -1)
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("most").over(before), F.lit(0))
    weights = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0))
    levels = sources.select("*", F.row_number().over(fullest).alias("place"), (left / weights).alias("share"))
    fits = F.when(F.col("share") * F.col("weight") <= F.col("most"), F.col("place"))
    level = F.min_by("share", fits).over(everything)
    return levels.select("source", "source_size", "source_rows",
                         F.least(F.col("most").cast("double"), level * F.col("weight")).alias("target"))


def mix_sources(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                max_repeats: int = 3, carry: list[str] | None = None) -> DataFrame:
    """(id, ``size``, ``source_size``, ``target``, ``copies``, ``taken``, ``times``) of every row; the
    columns named by ``carry``, if any, stand in the struct ``document`` instead of the id.

    ``size`` counts words (null text: 0).  ``copies`` says how often the mix holds the row, at most
    ``max_repeats`` times, and ``taken`` how many words that makes.  ``times`` are the virtual times of
    the copies: sorted by them, the mix serves all sources in proportion.  Targets add up to the table's
    words and are met at time 1, where the mix ends.  A document counts by its middle, so no source
    misses its target by more than half its largest document.

    Order within a source follows a hash of id and text, so reruns agree; null and repeated ids do no
    harm.  Sources without words have target 0 and are left out of the mix.
    """
    def measured(names: list[str]) -> DataFrame:
        size = F.coalesce(F.regexp_count(text_col, F.lit(WORD)), F.lit(0)).cast("long")
        return docs.select(F.struct(*[docs[name] for name in names]).alias("document"), F.col(source_col).alias("source"),
                           size.alias("size"), F.xxhash64(F.col(id_col).cast("string"), text_col).alias("order"))

    def placed(rows: DataFrame) -> DataFrame:
        place = F.shiftrightunsigned("order", 11) / float(1 << 53)  # evenly spread over [0, 1)
        return (rows.join(targets, F.col("source").eqNullSafe(F.col("name"))).drop("name")
                .withColumn("bucket", _bucket(place, F.col("source_rows"))))

    sizes = written(measured([id_col]), "source-sizes")
    targets = written(source_targets(sizes, max_repeats).withColumnRenamed("source", "name"), "source-targets")
    # Measuring carried columns anew takes less than storing them once more.
    rows = running_total(placed(measured(carry) if carry else sizes), ["source"], ["order"], "size", "sent", placed(sizes))
    middle = F.col("sent") - F.col("size") / 2
    times = F.transform(F.sequence(F.lit(0), F.lit(max_repeats - 1)),
                        lambda again: (middle + again * F.col("source_size")) / F.nullif("target", F.lit(0.0)))
    copies = F.size("times").cast("long")
    return rows.withColumn("times", F.filter(times, lambda time: time <= 1)).select(
        "document" if carry else F.col(f"document.{id_col}").alias(id_col), "size", "source_size", "target", copies.alias("copies"),
        (copies * F.col("size")).alias("taken"), "times")


def running_total(rows: DataFrame, keys: list[str], order: list[str], value: str, name: str,
                  narrow: DataFrame | None = None) -> DataFrame:
    """``rows`` with the sum of ``value`` up to and including each row, within ``keys``, in order
    of ``bucket`` and then ``order``.

    Bucket sums are added up first, and each bucket then continues from the sum before it, so
    a key with most of the rows is spread over as many tasks as it has buckets.  ``narrow`` may
    hold the same rows with fewer columns, to take the bucket sums from.
    """
    sums = (rows if narrow is None else narrow).groupBy(*keys, "bucket").agg(F.sum(value).alias("sum"))
    earlier = W.partitionBy(*(keys or [F.lit(0)])).orderBy("bucket").rowsBetween(W.unboundedPreceding, -1)
    sums = written(sums.select(*(F.col(k).alias(f"{k}_of") for k in keys), F.col("bucket").alias("bucket_of"),
                               F.coalesce(F.sum("sum").over(earlier), F.lit(0)).alias("base")), "bucket-sums")
    same = F.col("bucket").eqNullSafe(F.col("bucket_of"))
    for k in keys:
        same &= F.col(k).eqNullSafe(F.col(f"{k}_of"))
    within = W.partitionBy(*keys, "bucket").orderBy(*order).rowsBetween(W.unboundedPreceding, 0)
    return (rows.withColumn("part", F.sum(value).over(within)).join(sums, same)
            .withColumn(name, F.col("base") + F.col("part")).drop("part", "base", "bucket_of", *(f"{k}_of" for k in keys)))


def _bucket(place: Column, count: Column) -> Column:
    return F.floor(place * F.ceil(count / ROWS_PER_BUCKET)).cast("long")
