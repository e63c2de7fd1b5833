"""flightdeck: flight punctuality analytics on Spark.

Raw flight, airline and airport tables are landed as bronze tables, cleaned,
classified and enriched into a silver fact table, and summarised into gold
punctuality and cancellation reports. Every step is a DataFrame function built
from Spark's own expressions, so Catalyst plans the whole chain and the same
code runs on one machine or on a cluster.

Packages:

- ``sources``: table schemas, CSV and Parquet readers and sinks, lake layout.
- ``functions``: column expressions (dates, casts, status labels, rates).
- ``operators``: DataFrame-to-DataFrame steps (cleaning, lookups, summaries,
  integrity checks, version handling, validation, sketches).
- ``plans``: the reports and the bronze, silver and gold jobs, incremental
  refreshes and audits.
- ``streaming``: Structured Streaming versions of the landing, enrichment and
  report maintenance.
- ``queries``: every named query as a function of a session and a folder of
  raw tables.

``python -m flightdeck`` runs the layer jobs and named queries from the command
line.
"""

__version__ = "0.1.0"
