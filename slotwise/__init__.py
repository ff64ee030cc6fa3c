"""slotwise: building-telemetry summaries as composable Spark DataFrame jobs.

Raw device readings are joined to a channel catalog, summarised per location in
fixed time slots, made dense over a calendar, and rolled up to hourly or daily
reports.  Every step is a lazy DataFrame-to-DataFrame function; input and output
happen only at the edges (``slotwise.sources``).

Sub-packages:

* ``functions``  -- column expressions (rounding, exact means, slot arithmetic, text)
* ``sources``    -- table, CSV, text-line and JSON readers and writers
* ``operators``  -- filters, joins, slot measures, calendars, rollups, series
* ``plans``      -- composed reports: the two stages, data-quality and analytics jobs
* ``streaming``  -- Structured Streaming versions of the slot summary and ingest
"""

__version__ = "0.1.0"
