"""roadlake: fleet and driving-event analytics on Spark.

The package turns raw truck-fleet data (driver lists, weekly timesheets,
dangerous-driving event deliveries, CSV files arriving in a folder and
records read from a message topic) into warehouse tables, a keyed event
table with upserts, reports, data-quality checks and streaming jobs.

Every function takes a ``SparkSession`` or ``DataFrame`` and returns a
``DataFrame`` (or a ``StreamingQuery``); all work is expressed with the
DataFrame / SQL / Structured Streaming APIs so Catalyst plans it.
"""

__version__ = "0.1.0"
