"""Fixed schemas of the telemetry tables.

Text inputs have no header, so their column order is part of the format and
schemas are never inferred.
"""

from pyspark.sql import types as T

# Raw readings, in file order: device, channel, device time, measured value.
READINGS_CSV = T.StructType([
    T.StructField("sensor_id", T.StringType()),
    T.StructField("channel_id", T.StringType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("value", T.DoubleType()),
])

# Readings as stored in tables, with the collector's arrival time.
READINGS = T.StructType(READINGS_CSV.fields + [T.StructField("received_at", T.TimestampType())])

# Channel catalog, in file order.
CHANNELS = T.StructType([
    T.StructField("sensor_id", T.StringType()),
    T.StructField("channel_id", T.StringType()),
    T.StructField("channel_type", T.StringType()),
    T.StructField("location_id", T.StringType()),
])

# Slot summary: one row per slot and location (also the shape of hourly rows).
SLOT_SUMMARY = T.StructType([
    T.StructField("slot_start", T.TimestampType()),
    T.StructField("location_id", T.StringType()),
    T.StructField("temp_min", T.DoubleType()),
    T.StructField("temp_max", T.DoubleType()),
    T.StructField("temp_avg", T.DoubleType()),
    T.StructField("temp_cnt", T.LongType()),
    T.StructField("presence", T.BooleanType()),
    T.StructField("presence_cnt", T.LongType()),
])

SLOT_COLUMNS = [f.name for f in SLOT_SUMMARY.fields]
MEASURE_COLUMNS = SLOT_COLUMNS[2:]
HOURLY_COLUMNS = ["hour_start"] + SLOT_COLUMNS[1:]

# Raw upload files, one row per text line.
READING_LINES = T.StructType([
    T.StructField("file_path", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])

OCCUPANCY_AUDITS = T.StructType([
    T.StructField("audit_id", T.LongType()),
    T.StructField("location_id", T.StringType()),
    T.StructField("slot_start", T.TimestampType()),
    T.StructField("occupied", T.BooleanType()),
    T.StructField("audited_at", T.TimestampType()),
    T.StructField("method", T.StringType()),
])

# Channel types the slot summary uses; battery is reported separately.
TEMPERATURE = "temperature"
PRESENCE = "presence"
BATTERY = "battery"
