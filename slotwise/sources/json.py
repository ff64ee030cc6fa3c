"""JSON export of rolled-up summaries.

Field names follow the exchange format of hourly reports: ``timeslotStart``,
``locationId``, ``tempMin``, ``tempMax``, ``tempAvg``, ``tempCnt``, ``presence``
and ``presenceCnt``.  Timestamps are ``yyyy-MM-ddTHH:mm:ss`` text and absent
(null) temperatures are omitted from the objects.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from slotwise.functions.time import day_of, format_timestamp

# Exported field names, in output order, for the columns of a rolled-up row.
JSON_FIELDS = [
    ("timeslotStart", "hour_start"),
    ("locationId", "location_id"),
    ("tempMin", "temp_min"),
    ("tempMax", "temp_max"),
    ("tempAvg", "temp_avg"),
    ("tempCnt", "temp_cnt"),
    ("presence", "presence"),
    ("presenceCnt", "presence_cnt"),
]


def json_struct(time_col: str = "hour_start") -> Column:
    cols = []
    for name, col in JSON_FIELDS:
        src = time_col if col == "hour_start" else col
        c = format_timestamp(src) if col == "hour_start" else F.col(src)
        if col == "location_id":
            c = F.coalesce(c, F.lit(""))  # only temperatures are ever left out
        cols.append(c.alias(name))
    return F.struct(*cols)


def write_rollup_json(rows: DataFrame, path: str, mode: str = "errorifexists", time_col: str = "hour_start") -> None:
    """One JSON object per line, ordered by time then location, in part files."""
    out = rows.orderBy(time_col, "location_id").select(json_struct(time_col).alias("j")).select("j.*")
    out.write.mode(mode).option("ignoreNullFields", "true").json(path)


def daily_json_documents(rows: DataFrame, time_col: str = "hour_start") -> DataFrame:
    """One JSON array document per UTC day: the day's rows ordered by time then location.

    A day's document holds at most 24 rows per location, so each group is bounded
    by the number of locations, not by the data volume."""
    keyed = rows.select(day_of(time_col).alias("day"),
                        F.struct(F.col(time_col).alias("_t"), F.col("location_id").alias("_l"),
                                 json_struct(time_col).alias("_o")).alias("e"))
    docs = keyed.groupBy("day").agg(F.array_sort(F.collect_list("e")).alias("es"))
    return docs.select("day", F.to_json(F.transform("es", lambda e: e["_o"]),
                                        {"ignoreNullFields": "true"}).alias("json"))


def write_daily_json(rows: DataFrame, path: str, mode: str = "errorifexists", time_col: str = "hour_start") -> None:
    """Write each UTC day's rows as one JSON array to a file of its own, under ``day=YYYY-MM-DD/``.

    The file has one line per object, so its writer never holds a whole day."""
    in_order = Window.partitionBy("day").orderBy(time_col, "location_id")
    opening = F.when(F.row_number().over(in_order) == 1, "[").otherwise("")
    closing = F.when(F.lead(F.lit(1)).over(in_order).isNull(), "]").otherwise(",")
    lines = rows.withColumn("day", day_of(time_col)).select(
        "day", F.concat(opening, F.to_json(json_struct(time_col), {"ignoreNullFields": "true"}), closing).alias("line"))
    lines.write.mode(mode).partitionBy("day").text(path)
