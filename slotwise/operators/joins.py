"""Joins of readings with the channel catalog.

The catalog is a dimension table: one row per (sensor, channel) with its type and
location, tiny next to the readings.  No broadcast is forced: Spark broadcasts
the catalog when its measured size is under ``autoBroadcastJoinThreshold``
(re-checked at run time by adaptive execution) and falls back to a shuffled
sort-merge join beyond it, where adaptive skew handling splits hot sensors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotwise.functions.text import strip_space

KEY = ["sensor_id", "channel_id"]


def attach_channels(readings: DataFrame, channels: DataFrame,
                    columns=("channel_type", "location_id")) -> DataFrame:
    """Inner equi-join on the exact (sensor_id, channel_id) text.

    Unknown channels drop; a catalog key listed k times yields k copies of each
    of its readings, one per catalog row.  Nothing is deduplicated.
    """
    return readings.join(channels.select(*KEY, *columns), KEY, "inner")


def room_channels(channels: DataFrame, *channel_types: str) -> DataFrame:
    """Catalogued channels of the given types, each once per room.

    A room is a location without the white space around it; channels without location have none."""
    own = channels.where(F.col("channel_type").isin(*channel_types) & F.col("location_id").isNotNull())
    return own.select(*KEY, "channel_type", strip_space("location_id").alias("location_id")).distinct()


def catalog_keys(channels: DataFrame) -> DataFrame:
    """Distinct catalogued (sensor_id, channel_id) keys."""
    return channels.select(*KEY).distinct()


def keep_catalogued(readings: DataFrame, channels: DataFrame, channel_type: str | None = None) -> DataFrame:
    """Readings whose key is in the catalog (optionally with a given type), never multiplied."""
    cat = channels if channel_type is None else channels.where(channels.channel_type == channel_type)
    return readings.join(cat.select(*KEY), KEY, "left_semi")


def drop_catalogued(readings: DataFrame, channels: DataFrame) -> DataFrame:
    """Readings whose key the catalog does not know."""
    return readings.join(channels.select(*KEY), KEY, "left_anti")
