"""Jobs over the fleet tables in a folder (``<folder>/<table>.parquet``).

Each function takes ``(spark, folder)`` and returns a lazy DataFrame, so a
caller can inspect the plan, write it, or collect it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadlake.functions import columns as C
from roadlake.operators import analytics, approx, feed, graph, models, quality, reports, safety, weeks
from roadlake.sources.csv_folder import check_unique_table_names, with_dataset_names
from roadlake.session import new_work_dir
from roadlake.sources.tables import read_table


def _t(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return read_table(spark, folder, name)


# Driver reports -----------------------------------------------------------

def driver_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Hours and miles logged per driver (driverId, name) over the driver-timesheet join."""
    return reports.driver_totals(_t(spark, folder, "drivers"), _t(spark, folder, "timesheet"))


def driver_totals_by_measure(spark: SparkSession, folder: str) -> DataFrame:
    """The report grouped by driver, name and both measures, so each sum is a value times its repeats."""
    return reports.driver_totals_by_measure(_t(spark, folder, "drivers"), _t(spark, folder, "timesheet"))


def join_driver_timesheet(spark: SparkSession, folder: str) -> DataFrame:
    """Every driver row paired with each timesheet row of the same driverId."""
    return reports.join_driver_timesheet(_t(spark, folder, "drivers"), _t(spark, folder, "timesheet"))


def project_qualified(spark: SparkSession, folder: str) -> DataFrame:
    """Driver id, name, hours and miles of the driver-timesheet join, picked through side aliases."""
    return reports.project_qualified(_t(spark, folder, "drivers"), _t(spark, folder, "timesheet"))


# Safety -------------------------------------------------------------------

def events_nearby(spark: SparkSession, folder: str, km: float = 1.0) -> DataFrame:
    """For each dangerous event with a position, how many others happened at most ``km`` away."""
    return safety.events_nearby(_t(spark, folder, "driving_events"), km)


def driver_group_safety(spark: SparkSession, folder: str) -> DataFrame:
    """Dangerous events per 1000 miles by certificate, wage plan and home city of the drivers."""
    return safety.driver_group_safety(*(_t(spark, folder, name) for name in ("drivers", "driving_events", "timesheet")))


# Event reports and transforms -------------------------------------------

def route_report(spark: SparkSession, folder: str, city: str = "Los Angeles") -> DataFrame:
    """Events whose route name contains ``city`` ignoring case (origin-or-destination search)."""
    return reports.route_report(_t(spark, folder, "driving_events"), city)


def project_event_report(spark: SparkSession, folder: str, city: str = "Los Angeles") -> DataFrame:
    """Driver name, event type and UTC event-time text of events whose route mentions ``city``."""
    return reports.project_event_report(_t(spark, folder, "driving_events"), city)


def preview(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 events with the smallest eventId: a checkable console preview."""
    return reports.preview(_t(spark, folder, "driving_events"))


def composite_key(spark: SparkSession, folder: str) -> DataFrame:
    """Each event's row key: driverId and eventId in decimal joined by '|'."""
    e = _t(spark, folder, "driving_events")
    return e.select("eventId", "driverId", C.composite_key("driverId", "eventId").alias(C.ROW_KEY))


def timestamp_to_string(spark: SparkSession, folder: str) -> DataFrame:
    """Each event's time as UTC text, as the keyed table stores it."""
    e = _t(spark, folder, "driving_events")
    return C.timestamp_to_text(e.select("eventId", "eventTime"), "eventTime")


def replace_value(spark: SparkSession, folder: str, old: str = "Santa Clara to San Diego",
                  new: str = "Los Angeles to Santa Clara") -> DataFrame:
    """Route names equal to ``old`` (any case) replaced by ``new``; other values kept."""
    e = _t(spark, folder, "driving_events")
    return e.select("eventId", C.replace_value("routeName", old, new).alias("routeName"))


def replace_value_or_null(spark: SparkSession, folder: str, old: str = "Santa Clara to San Diego",
                          new: str = "Los Angeles to Santa Clara") -> DataFrame:
    """Route names equal to ``old`` (any case) replaced by ``new``; every other value nulled."""
    e = _t(spark, folder, "driving_events")
    return e.select("eventId", C.replace_value("routeName", old, new, keep_others=False).alias("routeName"))


def json_payload(spark: SparkSession, folder: str) -> DataFrame:
    """Each event's eventId and driverId packed into the JSON message text of the event stream."""
    e = _t(spark, folder, "driving_events")
    return e.select(C.json_payload(["eventId", "driverId"]).alias("value"))


def payload_to_string(spark: SparkSession, folder: str) -> DataFrame:
    """Each topic record's value decoded as UTF-8 text, unparsed."""
    return _t(spark, folder, "topic_records").select(C.payload_text("value").alias("value"))


# Analytics ------------------------------------------------------------------

def driver_weekly_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Hours, miles and timesheet rows per (driverId, week)."""
    return analytics.driver_weekly_totals(_t(spark, folder, "timesheet"))


def driver_event_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct dangerous events per (driverId, eventType)."""
    return analytics.driver_event_counts(_t(spark, folder, "driving_events"))


def events_per_1000_miles(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct events per thousand miles logged, per driver."""
    return analytics.events_per_1000_miles(_t(spark, folder, "driving_events"), _t(spark, folder, "timesheet"))


def route_endpoints(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct route name split into normalised origin and destination cities."""
    return analytics.route_endpoints(_t(spark, folder, "driving_events"))


def city_event_report(spark: SparkSession, folder: str, city: str = "Los Angeles") -> DataFrame:
    """Events whose route starts or ends exactly in ``city`` (neighbouring cities excluded)."""
    return analytics.city_event_report(_t(spark, folder, "driving_events"), city)


def route_name_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Raw route-name spellings, events and rows per normalised route."""
    return analytics.route_name_variants(_t(spark, folder, "driving_events"))


def driver_event_type_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Per driver and case-folded event type, distinct events and their share."""
    return analytics.driver_event_type_mix(_t(spark, folder, "driving_events"))


def route_event_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct events and drivers per route id."""
    return analytics.route_event_counts(_t(spark, folder, "driving_events"))


def latest_event_per_driver(spark: SparkSession, folder: str) -> DataFrame:
    """Each driver's most recent event (ties by the greatest eventId)."""
    return analytics.latest_event_per_driver(_t(spark, folder, "driving_events"))


def top_drivers_by_miles(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The ``k`` drivers with the most miles logged, ranked, with their names."""
    return analytics.top_drivers_by_miles(_t(spark, folder, "drivers"), _t(spark, folder, "timesheet"), k)


def drivers_without_timesheet(spark: SparkSession, folder: str) -> DataFrame:
    """Listed drivers without any timesheet row."""
    return analytics.drivers_without_timesheet(_t(spark, folder, "drivers"), _t(spark, folder, "timesheet"))


def driver_event_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Seconds between each driver's consecutive events."""
    return analytics.driver_event_gaps(_t(spark, folder, "driving_events"))


# Quality ---------------------------------------------------------------------

def _split_and_read(spark: SparkSession, tagged: DataFrame, label: str, quarantine_dir: str | None,
                    reason: str = "reason", ok_value: str | None = None) -> DataFrame:
    """Write valid rows to the clean table and bad rows to the quarantine (one pass), then
    return all rows read back from both."""
    root = quarantine_dir or new_work_dir(spark, label)
    quality.split_quarantine(tagged, root, reason=reason, ok_value=ok_value)
    return quality.read_both(spark, root, tagged.schema)


def timesheet_quarantine(spark: SparkSession, folder: str, quarantine_dir: str | None = None) -> DataFrame:
    """Every timesheet row with the first validation rule it breaks (null when valid); valid rows
    land in ``<quarantine_dir>/quarantined=false``, bad rows with their reason in ``quarantined=true``."""
    tagged = quality.timesheet_quarantine(_t(spark, folder, "timesheet"), _t(spark, folder, "drivers"))
    return _split_and_read(spark, tagged, "timesheet-quarantine", quarantine_dir)


def event_quarantine(spark: SparkSession, folder: str, quarantine_dir: str | None = None) -> DataFrame:
    """Every event row's id, driver and first broken validation rule (null when valid); full valid
    rows are passed on to the clean table, bad rows go to the quarantine with their reason."""
    tagged = quality.tag_events(_t(spark, folder, "driving_events"), _t(spark, folder, "drivers"))
    both = _split_and_read(spark, tagged, "event-quarantine", quarantine_dir)
    return both.select("eventId", "driverId", "reason")


def duplicate_event_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Event ids delivered in more than one row of the first delivery, with copy counts."""
    return quality.duplicate_event_rows(_t(spark, folder, "driving_events"))


def driver_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """One row per driver id."""
    return quality.driver_dedup(_t(spark, folder, "drivers"))


def orphan_timesheet_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Timesheet rows naming a driver id missing from the driver list."""
    return quality.orphan_timesheet_rows(_t(spark, folder, "timesheet"), _t(spark, folder, "drivers"))


COMPOSITE_KEY_SQL = """
SELECT eventId, driverId, CAST(driverId AS VARCHAR) || '|' || CAST(eventId AS VARCHAR) AS rowkeyid
FROM driving_events
"""

TIMESTAMP_TO_STRING_SQL = """
SELECT eventId,
       regexp_replace(strftime(eventTime AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S.%f'), '\\.?0*$', '') AS eventTime
FROM driving_events
"""

REPLACE_VALUE_SQL = """
SELECT eventId,
       CASE WHEN lower(routeName) = lower('Santa Clara to San Diego') THEN 'Los Angeles to Santa Clara'
            ELSE routeName END AS routeName
FROM driving_events
"""

REPLACE_VALUE_OR_NULL_SQL = """
SELECT eventId,
       CASE WHEN lower(routeName) = lower('Santa Clara to San Diego') THEN 'Los Angeles to Santa Clara' END AS routeName
FROM driving_events
"""

JSON_PAYLOAD_SQL = """
SELECT CASE WHEN eventId IS NULL AND driverId IS NULL THEN '{}'
            WHEN eventId IS NULL THEN '{"driverId":"' || CAST(driverId AS VARCHAR) || '"}'
            WHEN driverId IS NULL THEN '{"eventId":"' || CAST(eventId AS VARCHAR) || '"}'
            ELSE '{"eventId":"' || CAST(eventId AS VARCHAR) || '","driverId":"' || CAST(driverId AS VARCHAR) || '"}'
       END AS value
FROM driving_events
"""


def dataset_name(spark: SparkSession, folder: str) -> DataFrame:
    """Dataset and table names of each distinct arriving file name; a table-name clash fails."""
    files = _t(spark, folder, "event_feed").select("file_name").distinct()
    return check_unique_table_names(with_dataset_names(files)).select("file_name", "dataset_name", "table_name")


DATASET_NAME_SQL = r"""
WITH f AS (SELECT DISTINCT file_name FROM event_feed),
     d AS (SELECT file_name,
             CASE WHEN contains(file_name, '.')
                  THEN translate(regexp_replace(file_name, '\.[^.]*$', ''), '/\:*?"<>|', '')
                  ELSE file_name END AS dataset_name FROM f)
SELECT file_name, dataset_name, regexp_replace(dataset_name, '[^A-Za-z0-9_]', '_', 'g') AS table_name FROM d
"""


def feed_parse_typed(spark: SparkSession, folder: str, quarantine_dir: str | None = None) -> DataFrame:
    """Every data line of the arriving event files, typed, with a parse status; lines not 'ok'
    are written to the quarantine as they came, with their status."""
    parsed = feed.parse_feed_lines(_t(spark, folder, "event_feed"))
    return _split_and_read(spark, parsed, "feed-quarantine", quarantine_dir, reason="status", ok_value="ok").drop("raw")


def message_payload_parse(spark: SparkSession, folder: str, quarantine_dir: str | None = None) -> DataFrame:
    """Every topic record's payload parsed into typed ids, with a status; records not 'ok' are
    written to the quarantine as they came, with their status."""
    parsed = feed.parse_payloads(_t(spark, folder, "topic_records"))
    return _split_and_read(spark, parsed, "payload-quarantine", quarantine_dir, reason="status", ok_value="ok").drop("raw")


def feed_redelivered_files(spark: SparkSession, folder: str) -> DataFrame:
    """Arriving files that repeat an earlier file's content under a new name."""
    return feed.redelivered_files(_t(spark, folder, "event_feed"))


FEED_REDELIVERED_FILES_SQL = """
WITH c AS (SELECT file_name, min(arrived_at) AS arrived_at,
                  coalesce(string_agg(CASE WHEN line_no > 1 THEN line END, chr(10) ORDER BY line_no), '') AS content,
                  count(*) FILTER (WHERE line_no > 1) AS n
           FROM event_feed GROUP BY file_name),
     f AS (SELECT content, n, arg_min(file_name, (arrived_at, file_name)) AS first, min(arrived_at) AS since FROM c GROUP BY content, n)
SELECT c.file_name, f.first AS copy_of FROM c JOIN f USING (content, n) WHERE c.arrived_at > f.since
"""


def weekly_fleet_report(spark: SparkSession, folder: str) -> DataFrame:
    """Fleet-wide hours, miles, events and events per 1000 miles for each week."""
    return weeks.weekly_fleet_report(*(_t(spark, folder, name) for name in ("timesheet", "timesheet_weeks", "driving_events")))


def unlogged_driving_weeks(spark: SparkSession, folder: str) -> DataFrame:
    """Drivers with dangerous events in a week for which they logged no hours."""
    return weeks.unlogged_driving_weeks(*(_t(spark, folder, name) for name in ("driving_events", "timesheet", "timesheet_weeks")))


# Estimates, graphs and models ----------------------------------------------

def approx_distinct_drivers_per_route(spark: SparkSession, folder: str) -> DataFrame:
    """HyperLogLog estimate of distinct drivers per route."""
    return approx.approx_distinct_drivers_per_route(_t(spark, folder, "driving_events"))


def approx_weekly_miles_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Median and 90th percentile of miles per driver-week, per week, from quantile sketches."""
    return approx.approx_weekly_miles_quantiles(_t(spark, folder, "timesheet"))


def approx_heavy_drivers(spark: SparkSession, folder: str) -> DataFrame:
    """Drivers sending at least 1% of all parsed topic messages, with their counts."""
    return approx.approx_heavy_drivers(_t(spark, folder, "topic_records"))


def sampled_events_per_type(spark: SparkSession, folder: str, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """A reproducible Bernoulli sample of events (``fraction`` of each event type)."""
    return approx.sampled_events_per_type(_t(spark, folder, "driving_events"), fraction, seed, ("_metadata.file_name", "_metadata.row_index"))


def city_reachability(spark: SparkSession, folder: str) -> DataFrame:
    """Cities reachable from each city over the routes driven, with the fewest legs."""
    legs = graph.route_legs(_t(spark, folder, "driving_events"), _t(spark, folder, "event_updates"))
    return graph.city_reachability(spark, legs)


def truck_sharing_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Each driver's group of drivers linked by sharing trucks (smallest driverId as group id)."""
    return graph.truck_sharing_groups(spark, _t(spark, folder, "driving_events"))


def event_hotspot_clusters(spark: SparkSession, folder: str, k: int = 12) -> DataFrame:
    """Event positions clustered into ``k`` hotspots with their size and spread."""
    return models.event_hotspots(_t(spark, folder, "driving_events"), k=k)


def driver_risk_model(spark: SparkSession, folder: str) -> DataFrame:
    """Per-driver risk of a dangerous event next week, from a model trained on past weeks."""
    return models.driver_risk_scores(_t(spark, folder, "drivers"), _t(spark, folder, "timesheet"),
                                     _t(spark, folder, "driving_events"))
