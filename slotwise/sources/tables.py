"""Typed access to a folder of telemetry tables stored as Parquet.

A folder holds one ``<name>.parquet`` per table (``readings``, ``channels``,
``slot_summaries``, ``reading_lines``, ``occupancy_audits``).  Readers select
the declared columns only, so the scan reads no other column.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from slotwise import schemas
from slotwise.session import ensure_utc

_COLUMNS = {
    "readings": [f.name for f in schemas.READINGS.fields],
    "channels": [f.name for f in schemas.CHANNELS.fields],
    "slot_summaries": schemas.SLOT_COLUMNS,
    "reading_lines": [f.name for f in schemas.READING_LINES.fields],
    "occupancy_audits": [f.name for f in schemas.OCCUPANCY_AUDITS.fields],
}


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One table of the folder, declared columns only.  Pins the session to UTC,
    in which all slot keys, days and timestamp text are defined."""
    ensure_utc(spark)
    df = spark.read.parquet(table_path(tables_dir, name))
    cols = _COLUMNS.get(name)
    return df.select(*cols) if cols else df


def readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings, with the ``ts_day`` partition column when the table is laid out by day."""
    ensure_utc(spark)
    df = spark.read.parquet(table_path(tables_dir, "readings"))
    cols = _COLUMNS["readings"] + (["ts_day"] if "ts_day" in df.columns else [])
    return df.select(*cols)


def write_readings_by_day(readings_df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Store readings partitioned by the UTC day of their device time (``ts_day``),
    sorted by sensor and time inside each file, so date filters prune folders and
    row groups.  Rows without a time go to the null partition.

    Range partitioning on (day, sensor, time) samples the data for its
    boundaries, so a sensor holding a large share of a day is split over many
    write tasks instead of landing in one."""
    from slotwise.functions.time import day_of
    out = readings_df.withColumn("ts_day", day_of("ts"))
    (out.repartitionByRange("ts_day", "sensor_id", "ts").sortWithinPartitions("ts_day", "sensor_id", "ts")
        .write.mode(mode).partitionBy("ts_day").parquet(path))


def channels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "channels")


def slot_summaries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "slot_summaries")


def reading_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "reading_lines")


def occupancy_audits(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "occupancy_audits")
