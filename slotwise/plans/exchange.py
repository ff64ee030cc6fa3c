"""The positional CSV exchange between the two stages, as a job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


from slotwise.schemas import SLOT_COLUMNS
from slotwise.sources.csv import read_slots_csv, slot_csv_line, write_slots_csv


def slot_csv_lines(slots: DataFrame) -> DataFrame:
    """Each slot row with its eight-field CSV line (location trimmed in the line only)."""
    return slots.select("slot_start", "location_id", slot_csv_line(slots).alias("line"))


def write_slot_lines(lines: DataFrame, path: str) -> None:
    """Write the lines as headerless CSV part files to a folder that must not exist."""
    lines.select("line").write.mode("errorifexists").text(path)


def csv_roundtrip(spark: SparkSession, slots: DataFrame, path: str) -> DataFrame:
    """Write slot rows as CSV parts to a new folder and read them back strictly."""
    write_slots_csv(slots.select(*SLOT_COLUMNS), path, sort=False)
    return read_slots_csv(spark, path)




# Reference SQL (DuckDB): the slot rows after a CSV round trip -- unchanged but for
# the location, which loses its surrounding white space.
SLOT_CSV_ROUNDTRIP_SQL = """
SELECT slot_start, trim(location_id) AS location_id, temp_min, temp_max, temp_avg, temp_cnt, presence, presence_cnt
FROM slot_summaries
"""
