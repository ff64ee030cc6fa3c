"""Ordered operations on per-location slot series.

A location's series can span years, so ordered windows never take a whole
location at once.  Each operator works in two levels:

1. within (location, day) blocks, which hold at most one day of slots;
2. across the days of a location, on one summary row per block, to carry the
   last known value forward (or the next one backward) between blocks.

The second level sees one row per location and day, so every window partition is
bounded by the calendar, never by the data volume.  Inputs are first reduced to
one row per distinct (location, slot) with partial aggregation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from slotwise.functions.numeric import as_exact
from slotwise.functions.time import MICROS_PER_DAY, MICROS_PER_MINUTE, day_of, micros_of

KEY = "location_id"
TIME = "slot_start"


def slot_points(slots: DataFrame, value: str = "temp_avg") -> DataFrame:
    """One row per distinct (location, slot): exact sum, count and greatest of the non-null values."""
    # Slots rarely repeat, so grouping before the shuffle would only hold a whole scan task's slots in memory.
    return slots.select(KEY, TIME, value).repartition(KEY, TIME).groupBy(KEY, TIME).agg(
        F.try_sum(as_exact(value)).alias("_sum"), F.count(value).alias("_n"), F.max(value).alias("_max"),
        F.avg(value).alias("_davg"), F.count(as_exact(value)).alias("_nexact"))


def point_mean(points: DataFrame) -> Column:
    """Exact mean of a point's values (double fallback for values that do not fit a decimal)."""
    exact = F.try_divide(F.col("_sum"), F.col("_n")).cast("double")
    return F.when(F.col("_n") == 0, F.lit(None).cast("double")) \
        .when((F.col("_n") == F.col("_nexact")) & exact.isNotNull(), exact).otherwise(F.col("_davg"))


def join_points(rows: DataFrame, points: DataFrame) -> DataFrame:
    """``rows`` with the columns of their (location, slot) in ``points``, if any.

    Both sides grow with the series.  A slot table is small on storage but not in memory, so its
    file size must not lead to a broadcast of all points."""
    return rows.join(points.hint("merge"), [KEY, TIME], "left")


def neighbours(points: DataFrame, known: Column, payload: Column, previous: bool = True,
               following: bool = True) -> DataFrame:
    """Add ``prev`` / ``next``: the payload of the nearest strictly earlier / later
    point of the same location where ``known`` holds (null when there is none)."""
    tagged = points.withColumn("_day", day_of(TIME)).withColumn(
        "_p", F.when(known, F.struct(F.col(TIME).alias("t"), payload.alias("v"))))
    in_day = Window.partitionBy(KEY, "_day").orderBy(TIME)
    out = tagged
    if previous:
        out = out.withColumn("_prev_day", F.last("_p", ignorenulls=True).over(
            in_day.rowsBetween(Window.unboundedPreceding, -1)))
    if following:
        out = out.withColumn("_next_day", F.first("_p", ignorenulls=True).over(
            in_day.rowsBetween(1, Window.unboundedFollowing)))
    per_day = tagged.groupBy(KEY, "_day").agg(F.max("_p").alias("_last"), F.min("_p").alias("_first"))
    across = Window.partitionBy(KEY).orderBy("_day")
    carry = per_day.select(
        KEY, "_day",
        F.last("_last", ignorenulls=True).over(across.rowsBetween(Window.unboundedPreceding, -1)).alias("_carry_prev"),
        F.first("_first", ignorenulls=True).over(across.rowsBetween(1, Window.unboundedFollowing))
        .alias("_carry_next"))
    out = out.join(carry, [KEY, "_day"], "left")
    if previous:
        out = out.withColumn("prev", F.coalesce("_prev_day", "_carry_prev"))
    if following:
        out = out.withColumn("next", F.coalesce("_next_day", "_carry_next"))
    return out.drop("_day", "_p", "_prev_day", "_next_day", "_carry_prev", "_carry_next")


def forward_fill(slots: DataFrame) -> DataFrame:
    """Carry the last known slot average forward into slots without one.

    A row with an average keeps it; otherwise it takes the greatest average of
    the latest earlier slot of its location that had one."""
    pts = slot_points(slots)
    nb = neighbours(pts, F.col("_n") > 0, F.col("_max"), following=False).select(KEY, TIME, "prev")
    j = join_points(slots.select(TIME, KEY, "temp_avg"), nb)
    own = F.col("temp_avg").isNotNull()
    return j.select(TIME, KEY,
                    F.when(own, F.col("temp_avg")).otherwise(F.col("prev.v")).alias("filled_avg"),
                    F.when(own, F.col(TIME)).otherwise(F.col("prev.t")).alias("filled_from"))


def interpolate(slots: DataFrame) -> DataFrame:
    """Straight-line interpolation between the nearest known slots before and after."""
    pts = slot_points(slots)
    x = point_mean(pts)
    nb = neighbours(pts.withColumn("x", x), F.col("x").isNotNull(), F.col("x"))
    t, t0, t1 = micros_of(TIME), micros_of(F.col("prev.t")), micros_of(F.col("next.t"))
    line = F.col("prev.v") + (F.col("next.v") - F.col("prev.v")) * ((t - t0) / (t1 - t0))
    known = F.col("x").isNotNull()
    temp = F.when(known, F.col("x")).when(F.col("prev").isNotNull() & F.col("next").isNotNull(), line)
    return nb.select(TIME, KEY, temp.alias("temp"), (~known & temp.isNotNull()).alias("interpolated"))


def trailing_mean(slots: DataFrame, lookback_minutes: int = 45) -> DataFrame:
    """Mean of the non-null averages of each row's location over
    ``[slot_start - lookback, slot_start]`` (repeats included), with the value count.

    Blocks are days; each point is also copied into the next day's block when it
    lies within the lookback of that day's start, so every window stays inside
    one (location, day) block."""
    if lookback_minutes >= 1440:
        raise ValueError("lookback must be shorter than a day")
    back = lookback_minutes * MICROS_PER_MINUTE
    pts = slot_points(slots).withColumn("_m", micros_of(TIME))
    own_block = F.floor(F.col("_m") / MICROS_PER_DAY)
    next_start = (own_block + 1) * MICROS_PER_DAY
    blocks = F.when(F.col("_m") >= next_start - back, F.array(own_block, own_block + 1)).otherwise(F.array(own_block))
    spread = pts.withColumn("_own", own_block).withColumn("_blk", F.explode(blocks))
    w = Window.partitionBy(KEY, "_blk").orderBy("_m").rangeBetween(-back, 0)
    win = spread.select(KEY, TIME, "_own", "_blk",
                        F.sum("_sum").over(w).alias("_s"), F.sum("_n").over(w).alias("_c"),
                        F.sum(F.col("_davg") * F.col("_n")).over(w).alias("_ds"),
                        F.sum("_nexact").over(w).alias("_ce")).where(F.col("_own") == F.col("_blk"))
    exact = F.try_divide(F.col("_s"), F.col("_c")).cast("double")
    mean = F.when(F.col("_c") == 0, F.lit(None).cast("double")) \
        .when((F.col("_c") == F.col("_ce")) & exact.isNotNull(), exact).otherwise(F.col("_ds") / F.col("_c"))
    res = win.select(KEY, TIME, mean.alias("rolling_avg"), F.col("_c").alias("window_rows"))
    return join_points(slots.select(TIME, KEY, "temp_avg"), res) \
        .select(TIME, KEY, "temp_avg", "rolling_avg", "window_rows")


def exponential_smoothing(slots: DataFrame, alpha: float = 0.3) -> DataFrame:
    """``s_1 = x_1``, ``s_k = alpha * x_k + (1 - alpha) * s_(k-1)`` over each location's
    slots with a value, in time order (slots without a value are skipped).

    A parallel scan: each day block runs the recursion from zero and reports its
    length ``n`` and end value ``b``; a block's effect on the running value is
    the affine map ``s -> (1 - alpha)^n * s + b``.  Composing those maps over the
    days of a location gives each block's incoming value ``c``, and the final
    value of the k-th point of a block is ``local_k + (1 - alpha)^k * c``.  The
    first block starts from ``c = x_1`` so that ``s_1 = x_1``."""
    decay = 1.0 - alpha
    pts = slot_points(slots)
    known = pts.where(F.col("_n") > 0).select(KEY, TIME, point_mean(pts).alias("x"))
    blocks = known.groupBy(KEY, day_of(TIME).alias("_day")).agg(
        F.array_sort(F.collect_list(F.struct(TIME, "x"))).alias("pts"))
    local = F.expr(f"""aggregate(pts,
        named_struct('s', CAST(0.0 AS DOUBLE), 'out', CAST(array() AS ARRAY<STRUCT<t: TIMESTAMP, x: DOUBLE, l: DOUBLE, k: INT>>)),
        (acc, p) -> named_struct('s', {decay} * acc.s + {alpha} * p.x,
                                 'out', concat(acc.out, array(named_struct('t', p.{TIME}, 'x', p.x,
                                        'l', {decay} * acc.s + {alpha} * p.x, 'k', size(acc.out) + 1)))))""")
    scanned = blocks.select(KEY, "_day", local.alias("r"), F.size("pts").alias("n"), F.col("pts")[0]["x"].alias("x1"))
    summary = scanned.groupBy(KEY).agg(F.array_sort(F.collect_list(
        F.struct("_day", "n", F.col("r.s").alias("b"), "x1"))).alias("bl"))
    carries = summary.select(KEY, F.explode(F.expr(f"""aggregate(bl,
        named_struct('c', bl[0].x1, 'out', CAST(array() AS ARRAY<STRUCT<d: DATE, c: DOUBLE>>)),
        (acc, b) -> named_struct('c', pow({decay}, b.n) * acc.c + b.b,
                                 'out', concat(acc.out, array(named_struct('d', b._day, 'c', acc.c))))).out""")).alias("cd"))
    carries = carries.select(KEY, F.col("cd.d").alias("_day"), F.col("cd.c").alias("c"))
    j = scanned.join(carries, [KEY, "_day"]).select(KEY, "c", F.explode("r.out").alias("p"))
    return j.select(F.col("p.t").alias(TIME), KEY, F.col("p.x").alias("x"),
                    (F.col("p.l") + F.pow(F.lit(decay), F.col("p.k")) * F.col("c")).alias("smoothed"))


def occupancy_sessions(slots: DataFrame, minutes: int = 15) -> DataFrame:
    """Runs of consecutive occupied slots per location (each exactly one width after the previous)."""
    occ = slots.where(F.col("presence")).select(KEY, TIME).distinct()
    shifted = occ.select(KEY, F.timestamp_add("MINUTE", F.lit(minutes), TIME).alias(TIME),
                         F.lit(True).alias("_has_prev"))
    flagged = join_points(occ, shifted)
    is_start = F.col("_has_prev").isNull()
    nb = neighbours(flagged, is_start, F.col(TIME), following=False)
    start = F.when(is_start, F.col(TIME)).otherwise(F.col("prev.v"))
    return nb.groupBy(KEY, start.alias("session_start")).agg(
        F.timestamp_add("MINUTE", F.lit(minutes), F.max(TIME)).alias("session_end"),
        F.count(F.lit(1)).alias("slots"))


def occupancy_changes(slots: DataFrame) -> DataFrame:
    """Slots where a location's occupancy differs from its previous slot, plus its first slot.

    A slot is occupied when any of its rows says so; ``previous_slot`` is the
    location's preceding slot (null for the first)."""
    pts = slots.groupBy(KEY, TIME).agg(F.bool_or("presence").alias("occ"))
    nb = neighbours(pts, F.lit(True), F.col("occ"), following=False)
    changed = F.col("prev").isNull() | ~F.col("occ").eqNullSafe(F.col("prev.v"))
    return nb.where(changed).select(TIME, KEY, F.col("occ").alias("presence"),
                                    F.col("prev.t").alias("previous_slot"))
