"""Per-location presence-change detection, run by ``applyInPandasWithState``.

This module is shipped to the Python workers by value, so executors need no
installed copy of the package."""

from __future__ import annotations

import pandas as pd

CHANGE_SCHEMA = "slot_start TIMESTAMP, location_id STRING, presence BOOLEAN, previous_slot TIMESTAMP"
CHANGE_STATE = "last_slot TIMESTAMP, last_presence BOOLEAN"


def presence_changes(key, batches, state):
    """Emit the first row of a location and every row whose presence differs from the
    previous row's, in slot order; remember the last row between batches."""
    rows = pd.concat(list(batches), ignore_index=True).sort_values("slot_start", kind="stable")
    if state.exists:
        last_slot, last_presence = state.get
        seen = True
    else:
        last_slot, last_presence, seen = None, None, False
    out = []
    for slot, presence in zip(rows["slot_start"], rows["presence"]):
        p = None if pd.isna(presence) else bool(presence)
        if not seen or p != last_presence:
            out.append((slot, key[0], p, last_slot))
        last_slot, last_presence, seen = slot, p, True
    state.update((last_slot, last_presence))
    yield pd.DataFrame(out, columns=["slot_start", "location_id", "presence", "previous_slot"])
