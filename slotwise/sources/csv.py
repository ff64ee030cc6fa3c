"""Positional, headerless CSV: the exchange format between the two stages.

Readings and catalog files are read leniently (a bad field becomes null); slot
summary files are read strictly (a malformed field fails the job, whether or not
its column is used; only the location and the temperatures may be empty).
Slot summaries are written as eight fields -- slot start as
``yyyy-MM-ddTHH:mm:ss``, location, temperature min/max/mean, count, presence and
presence count -- with nulls as empty fields and double quotes around fields
that hold a comma, a quote or a line break (quotes doubled inside).

A quoted field may run over several lines, so only a file's beginning is sure to be the beginning of a
row, and each file is read by one task.  Writers therefore bound the rows of a file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from slotwise import schemas
from slotwise.functions.text import strip_space
from slotwise.functions.time import TIMESTAMP_FORMAT, format_timestamp, parse_timestamp

CSV_OPTIONS = {
    "header": "false",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "timestampFormat": TIMESTAMP_FORMAT,
}

#: Options of whole files, for reading and writing: fields keep the white space and line breaks in
#: them, and times may have a fraction of a second.
FILE_OPTIONS = {
    **CSV_OPTIONS,
    "timestampFormat": TIMESTAMP_FORMAT + "[.SSSSSS]",
    "multiLine": "true",
    "lineSep": "\n",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
#: Rows of a written file: about 300 MB of slots, a few seconds' work for the task that reads them.
ROWS_PER_FILE = 4_000_000


def _line_end(spark: SparkSession, path: str) -> str:
    """How the lines of CSV files end, by their first row (its quotes are even in number)."""
    row = ""
    for line in spark.read.option("lineSep", "\n").text(path).take(100):
        row += line.value
        if row.count('"') % 2 == 0:
            return "\r\n" if row.endswith("\r") else "\n"
    return "\n"


def _read_lenient(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return (spark.read.schema(schema).options(**FILE_OPTIONS).option("lineSep", _line_end(spark, path))
            .option("mode", "PERMISSIVE").csv(path))


def read_readings_csv(spark: SparkSession, path: str) -> DataFrame:
    """Headerless ``sensor,channel,time,value`` files; bad and empty fields become null."""
    return _read_lenient(spark, path, schemas.READINGS_CSV)


def read_channels_csv(spark: SparkSession, path: str) -> DataFrame:
    """Headerless ``sensor,channel,type,location`` catalog files, not trimmed."""
    return _read_lenient(spark, path, schemas.CHANNELS)


def _slot_text_fields(slots: DataFrame) -> list[Column]:
    return [
        format_timestamp("slot_start").alias("slot_start"),
        strip_space("location_id").alias("location_id"),
        *[F.col(c) for c in ("temp_min", "temp_max", "temp_avg", "temp_cnt", "presence", "presence_cnt")],
    ]


def slot_csv_line(slots: DataFrame) -> Column:
    """The eight-field CSV text of each slot row (no line terminator)."""
    return F.to_csv(F.struct(*_slot_text_fields(slots)), {k: v for k, v in CSV_OPTIONS.items() if k != "header"})


def write_slots_csv(slots: DataFrame, path: str, mode: str = "errorifexists", sort: bool = True) -> None:
    """Write headerless CSV part files, sorted by slot then location.

    The default save mode fails when the output folder exists, so a run never
    mixes its parts with an earlier run's."""
    out = slots.orderBy("slot_start", "location_id") if sort else slots
    (out.select(*_slot_text_fields(out)).write.mode(mode).options(**FILE_OPTIONS)
        .option("maxRecordsPerFile", ROWS_PER_FILE).csv(path))


def parse_slot_fields(text_rows: DataFrame) -> DataFrame:
    """Typed slot rows from eight text fields.

    Blank temperatures are null and a blank location is the empty text; anything else that
    is blank or malformed fails the job.  One filter checks all eight fields of a row, so
    a column that the job does not use is read and checked all the same."""
    text = {name: F.trim(name) for name in schemas.SLOT_COLUMNS}
    flag = F.lower(text["presence"])
    typed = {
        "slot_start": parse_timestamp(F.col("slot_start")),
        "location_id": F.when(text["location_id"] != "", F.col("location_id")).otherwise(""),
        **{name: text[name].try_cast("double") for name in ("temp_min", "temp_max", "temp_avg")},
        "temp_cnt": text["temp_cnt"].try_cast("long"),
        "presence": F.when(flag == "true", True).when(flag == "false", False),
        "presence_cnt": text["presence_cnt"].try_cast("long"),
    }
    optional = ("temp_min", "temp_max", "temp_avg")
    faults = [F.when(typed[name].isNull() & ((text[name] != "") if name in optional else F.lit(True)),
                     F.concat(F.lit(f"malformed slot summary field {name}: "), F.coalesce(F.col(name), F.lit("<empty>"))))
              for name in schemas.SLOT_COLUMNS]
    fault = F.coalesce(*faults)
    return text_rows.where(F.when(fault.isNull(), True).otherwise(F.raise_error(fault))).select(
        *[column.alias(name) for name, column in typed.items()])


_TEXT_SLOTS = T.StructType([T.StructField(n, T.StringType()) for n in schemas.SLOT_COLUMNS])


def read_slots_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read slot summary CSV parts (a file or a folder) strictly.

    A row with the wrong number of fields fails the read; empty input gives an
    empty result."""
    text = (spark.read.schema(_TEXT_SLOTS).options(**FILE_OPTIONS).option("lineSep", _line_end(spark, path)).option("nullValue", None)
            .option("mode", "FAILFAST").option("enforceSchema", "true").csv(path))
    return parse_slot_fields(text)
