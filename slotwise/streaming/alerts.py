"""Presence sensors that contradict a manual audit, found by ``applyInPandasWithState``.

This module is shipped to the Python workers by value, so executors need no
installed copy of the package."""

from __future__ import annotations

import json

import pandas as pd

ALERT_SCHEMA = "audit_id LONG, sensor_id STRING, location_id STRING, slot_start TIMESTAMP, occupied BOOLEAN, sensed BOOLEAN"
ALERT_STATE = "seen STRING"


def audit_alerts(key, batches, state):
    """Gather the sensors and audits of a room's slots of one day.  Once a slot is ``due``, name the sensors
    that saw the opposite of an audit.  Repeated readings and audits change nothing."""
    slots = json.loads(state.get[0]) if state.exists else {}

    def known(slot, due):
        return slots.setdefault(str(slot), (int(due), {}, {}))

    for rows in [] if state.hasTimedOut else batches:
        heard = rows["sensor_id"].notna()
        readings = rows[heard].astype({"sensed": bool}).groupby(["slot", "due", "sensor_id"])["sensed"].any()
        for (slot, due, sensor), sensed in readings.items():
            sensors = known(slot, due)[1]
            sensors[sensor] = bool(sensed) or sensors.get(sensor, False)
        asked = rows[~heard]
        for slot, due, audit, location, occupied in zip(*(asked[x] for x in ("slot", "due", "audit_id", "location_id", "occupied"))):
            known(slot, due)[2][audit] = location, bool(occupied)
    now = state.getCurrentWatermarkMs()
    alerts = [(int(audit), sensor, location, pd.Timestamp(int(slot), unit="us", tz="UTC"), occupied, sensed)
              for slot, (due, sensors, audits) in slots.items() if due < now
              for audit, (location, occupied) in audits.items() for sensor, sensed in sensors.items() if sensed != occupied]
    slots = {slot: x for slot, x in slots.items() if x[0] >= now}
    if slots:
        state.update((json.dumps(slots),))
        state.setTimeoutTimestamp(min(due for due, _, _ in slots.values()))
    elif state.exists:
        state.remove()
    if alerts:
        yield pd.DataFrame(alerts, columns=["audit_id", "sensor_id", "location_id", "slot_start", "occupied", "sensed"])
