"""Keyed event table jobs: load deliveries, correct a route, search, scan and audit.

Delivery 0 is the first event file (``driving_events``); each later
delivery ``b`` is the rows of ``event_updates`` with ``batch = b``. Rows are
keyed by ``driverId|eventId`` and their event time is stored as UTC text.
A job makes a new table under ``warehouse_dir`` (by default a fresh folder under
the session's shared checkpoint folder), unless it is given a ``table``: reading
jobs then load nothing, and ``keyed_events_job`` adds its deliveries to that table.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlake.functions.columns import (
    ROW_KEY, composite_key, contains_ignore_case, replace_value, utc_text,
)
from roadlake.functions.parsing import parse_utc_text
from roadlake.functions.routes import normalize_city
from roadlake.sources import keyed
from roadlake.sources.csv_folder import CSV_READ_OPTIONS, list_csv_files
from roadlake.sources.tables import read_table
from roadlake.session import new_work_dir

EVENT_FIELDS = [n for n, _ in keyed.EVENT_COLUMN_TYPES]
# One task writes or reads a whole bucket; this many event rows are about 50 MB in a shuffle.
ROWS_PER_BUCKET = 500_000


def prepare_delivery(rows: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Event rows as the keyed table stores them: key column added, event time as UTC text."""
    return rows.select(
        composite_key("driverId", "eventId").alias(ROW_KEY),
        *[utc_text(c).alias(c) if c == "eventTime" else F.col(c) for c in EVENT_FIELDS],
        *keep,
    )


def new_event_table(spark: SparkSession, warehouse_dir: str | None = None,
                    name: str | None = None, buckets: int | None = None, version: str | None = None,
                    rows: int = 0) -> keyed.KeyedTable:
    """Declare (not yet create) an event table in a fresh database under ``warehouse_dir``.

    It gets as many buckets as the session has shuffle partitions, or more if the
    expected number of ``rows`` needs them, unless told otherwise.
    """
    buckets = buckets or max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-rows // ROWS_PER_BUCKET))
    root = warehouse_dir or new_work_dir(spark, "keyed")
    db = f"fleet_{uuid.uuid4().hex[:10]}"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {db} LOCATION '{root}/{db}.db'")
    return keyed.event_table(name or f"{db}.dangerous_driving", location=f"{root}/{db}.db/dangerous_driving",
                             buckets=buckets, version=version)


def new_table_for(spark: SparkSession, folder: str, warehouse_dir: str | None = None) -> keyed.KeyedTable:
    """Declare an event table with enough buckets for all deliveries of ``folder``."""
    rows = sum(read_table(spark, folder, name).count() for name in ("driving_events", "event_updates"))
    return new_event_table(spark, warehouse_dir, rows=rows)


def open_event_table(spark: SparkSession, name: str) -> keyed.KeyedTable:
    """The existing event table ``name``, with the bucket count that it was created with."""
    buckets = spark.sql(f"DESCRIBE EXTENDED {name}").where("col_name = 'Num Buckets'").first()
    return keyed.event_table(name, buckets=int(buckets["data_type"]))


def read_event_files(spark: SparkSession, path: str) -> DataFrame:
    """Typed event rows of a CSV file or folder whose header names the event columns; times are UTC text.

    A line or value that does not fit, or a header without one of the columns,
    fails the job that reads it, so no cell is lost unseen. Empty text counts as null.
    """
    schema = ", ".join(f"{name} {kind}" for name, kind in keyed.EVENT_COLUMN_TYPES)
    rows = spark.read.options(**CSV_READ_OPTIONS, mode="FAILFAST", enforceSchema="false").schema(schema).csv(path)
    rows = rows.select(*[F.nullif(c, F.lit("")).alias(c) if kind == "string" else F.col(c) for c, kind in keyed.EVENT_COLUMN_TYPES])
    text, time = F.col("eventTime"), parse_utc_text(F.col("eventTime"))
    wrong = F.raise_error(F.concat(F.lit("not a UTC time: "), text)).cast("timestamp")
    return rows.withColumn("eventTime", F.when(text.isNotNull() & time.isNull(), wrong).otherwise(time))


def event_file_number(file_name: str) -> int:
    """The delivery that a file holds: 0 for the first file, else the number at the end of the name."""
    found = re.search(r"([0-9]+)\.csv$", file_name)
    return int(found[1]) if found else 0


def load_event_files(spark: SparkSession, landing: str, table: keyed.KeyedTable) -> None:
    """Upsert every event file of ``landing`` as its own delivery, in the order of the numbers in their names."""
    files = sorted((event_file_number(name), path) for name, path in list_csv_files(spark, landing))
    if len({number for number, _ in files}) < len(files):
        raise ValueError(f"two event files in {landing} have the same number")
    keyed.create_keyed_table(spark, table)
    for number, path in files:
        keyed.upsert(spark, table, prepare_delivery(read_event_files(spark, path)), number)


def update_batches(updates: DataFrame) -> list[int]:
    """Delivery numbers present in the updates (a handful of small integers)."""
    return sorted(r[0] for r in updates.select("batch").distinct().collect())


def apply_deliveries(spark: SparkSession, table: keyed.KeyedTable, events: DataFrame,
                     updates: DataFrame, through: int | None = None) -> None:
    """Create the table if absent, then upsert delivery 0 and each update batch in order."""
    keyed.create_keyed_table(spark, table)
    keyed.upsert(spark, table, prepare_delivery(events), 0)
    for b in update_batches(updates):
        if through is not None and b > through:
            break
        keyed.upsert(spark, table, prepare_delivery(updates.where(F.col("batch") == b)), b)


def backfill_deliveries(spark: SparkSession, table: keyed.KeyedTable, events: DataFrame,
                        updates: DataFrame, through: int | None = None) -> None:
    """Create the table if absent and write delivery 0 and every update batch (up to
    ``through``) in one job, each batch as its own delivery partition."""
    keyed.create_keyed_table(spark, table)
    later = updates if through is None else updates.where(F.col("batch") <= through)
    first = prepare_delivery(events).withColumn("batch", F.lit(0))
    rest = prepare_delivery(later, keep=("batch",))
    keyed.upsert_many(spark, table, first.unionByName(rest))


def _loaded_table(spark: SparkSession, folder: str, through: int | None = None,
                  warehouse_dir: str | None = None, one_by_one: bool = False,
                  table: keyed.KeyedTable | None = None) -> keyed.KeyedTable:
    table = table or new_table_for(spark, folder, warehouse_dir)
    load = apply_deliveries if one_by_one else backfill_deliveries
    load(spark, table, read_table(spark, folder, "driving_events"), read_table(spark, folder, "event_updates"), through)
    return table


def take_in(spark: SparkSession, table: keyed.KeyedTable, offered: dict[int, DataFrame]) -> DataFrame:
    """Apply the ``offered`` deliveries that the table doesn't hold yet, in order, and report what each one changed.

    A run that broke off is repeated as it is: a delivery counts as held only
    when it was written completely, and writing it again replaces its own rows.
    """
    lacking = sorted(set(offered) - keyed.held_deliveries(spark, table))
    changes = {}
    if lacking:
        if lacking[0] <= keyed.compacted_through(spark, table):
            raise ValueError(f"delivery {lacking[0]} is older than the snapshot of {table.name}; nothing written")
        for batch in lacking:
            keyed.upsert(spark, table, prepare_delivery(offered[batch]), batch)
        changes = {batch: counts for batch, *counts in keyed.delivery_changes(spark, table, lacking).collect()}
    report = [(batch, "applied", *changes.get(batch, (0, 0, 0))) if batch in lacking else (batch, "skipped", None, None, None)
              for batch in sorted(offered)]
    return spark.createDataFrame(report, "batch int, status string, new_keys bigint, changed_keys bigint, unchanged_keys bigint")


def keyed_resume_deliveries(spark: SparkSession, folder: str, n: int = 6, warehouse_dir: str | None = None) -> DataFrame:
    """A table that holds deliveries 0 to ``n`` is opened by its name and offered all; what each delivery changed."""
    loaded = _loaded_table(spark, folder, through=n, warehouse_dir=warehouse_dir, one_by_one=True)
    updates = read_table(spark, folder, "event_updates")
    offered = {0: read_table(spark, folder, "driving_events")} | {b: updates.where(F.col("batch") == b) for b in update_batches(updates)}
    return take_in(spark, open_event_table(spark, loaded.name), offered)


def keyed_validity_periods(spark: SparkSession, folder: str, warehouse_dir: str | None = None) -> DataFrame:
    """From when to when each version of an event's row was valid, stored as a table beside the keyed one."""
    table = _loaded_table(spark, folder, warehouse_dir=warehouse_dir)
    periods = keyed.validity_periods(spark, table, read_table(spark, folder, "event_deliveries"))
    name = f"{table.name}_periods"
    periods.write.bucketBy(table.buckets, table.key).sortBy(table.key).format("parquet").saveAsTable(name)
    return spark.table(name)


def keyed_batches_apply(spark: SparkSession, folder: str, warehouse_dir: str | None = None) -> DataFrame:
    """All deliveries applied in order, each as its own upsert; the table's current rows."""
    return keyed.scan(spark, _loaded_table(spark, folder, warehouse_dir=warehouse_dir, one_by_one=True))


def keyed_scan(spark: SparkSession, folder: str, warehouse_dir: str | None = None,
               table: keyed.KeyedTable | None = None) -> DataFrame:
    """One current, typed row per key after every delivery."""
    return keyed.scan(spark, table or _loaded_table(spark, folder, warehouse_dir=warehouse_dir))


def keyed_scan_as_of(spark: SparkSession, folder: str, n: int = 6, warehouse_dir: str | None = None,
                     table: keyed.KeyedTable | None = None) -> DataFrame:
    """The table as it stood after delivery ``n``, read from a table holding every delivery."""
    return keyed.scan(spark, table or _loaded_table(spark, folder, warehouse_dir=warehouse_dir), as_of=n)


def keyed_scan_at_time(spark: SparkSession, folder: str, time: str = "2027-03-15 06:00:00+00:00",
                       warehouse_dir: str | None = None) -> DataFrame:
    """The table as it stood at a wall-clock ``time``: only deliveries that had arrived by then are applied."""
    arrived = (read_table(spark, folder, "event_deliveries")
               .where(F.col("delivered_at") <= F.lit(time).cast("timestamp")).select("batch").distinct())
    events = prepare_delivery(read_table(spark, folder, "driving_events")).withColumn("batch", F.lit(0))
    updates = prepare_delivery(read_table(spark, folder, "event_updates"), keep=("batch",))
    table = new_table_for(spark, folder, warehouse_dir)
    keyed.create_keyed_table(spark, table)
    keyed.upsert_many(spark, table, events.unionByName(updates).join(F.broadcast(arrived), "batch", "left_semi"))
    return keyed.scan(spark, table)


def keyed_lookup(spark: SparkSession, folder: str, key: str = "78|1", warehouse_dir: str | None = None,
                 table: keyed.KeyedTable | None = None) -> DataFrame:
    """The current row of one key (zero or one row)."""
    return keyed.lookup(spark, table or _loaded_table(spark, folder, warehouse_dir=warehouse_dir), key)


def keyed_changed_cells(spark: SparkSession, folder: str, warehouse_dir: str | None = None,
                        table: keyed.KeyedTable | None = None) -> DataFrame:
    """Every cell each later delivery changed, with the old and new values as text."""
    return keyed.changed_cells(spark, table or _loaded_table(spark, folder, warehouse_dir=warehouse_dir))


def keyed_create(spark: SparkSession, folder: str, warehouse_dir: str | None = None) -> DataFrame:
    """Create the table, load the first delivery, create again (only warns); key columns of a scan."""
    table = new_table_for(spark, folder, warehouse_dir)
    keyed.create_keyed_table(spark, table)
    keyed.upsert(spark, table, prepare_delivery(read_table(spark, folder, "driving_events")), 0)
    keyed.create_keyed_table(spark, table)
    return keyed.scan(spark, table).select(ROW_KEY, "eventId", "driverId")


def keyed_column_mapping(spark: SparkSession, folder: str, warehouse_dir: str | None = None) -> DataFrame:
    """Write the first delivery through the declared mapping and read it back typed."""
    table = new_table_for(spark, folder, warehouse_dir)
    keyed.create_keyed_table(spark, table)
    keyed.upsert(spark, table, prepare_delivery(read_table(spark, folder, "driving_events")), 0)
    return keyed.scan(spark, table)


def keyed_upsert(spark: SparkSession, folder: str, warehouse_dir: str | None = None) -> DataFrame:
    """First delivery, then update batch 1 upserted: key, event type and route of every key."""
    table = _loaded_table(spark, folder, through=1, warehouse_dir=warehouse_dir)
    return keyed.scan(spark, table).select(ROW_KEY, "eventType", "routeName")


def correct_route(spark: SparkSession, table: keyed.KeyedTable, key: str = "78|1",
                  old: str = "Santa Clara to San Diego", new: str = "Los Angeles to Santa Clara") -> int:
    """Replace one key's route ``old`` (any case) by ``new``, written back as a new delivery."""
    return keyed.update_key(spark, table, key, "routeName", lambda c: replace_value(c, old, new))


def one_spelling_per_route(spark: SparkSession, table: keyed.KeyedTable) -> DataFrame:
    """Give each route of the table the spelling that most of its rows have; (rowkeyid, old_name, new_name) of changed keys.

    Spellings that differ in case or white space only are one route's. Of
    equally frequent ones the smallest text counts. Only changed keys are
    written, as a correction of the latest delivery, so a second run finds nothing to do.
    """
    current = keyed.scan(spark, table).where("routeName is not null")
    spellings = current.groupBy("routeName").agg(F.count("*").alias("n")).withColumn("route", normalize_city(F.col("routeName")))
    standard = spellings.groupBy("route").agg(F.min(F.struct(-F.col("n"), "routeName"))["routeName"].alias("new_name"))
    renamed = (spellings.join(standard, "route").where("routeName <> new_name")
               .select(F.col("routeName").alias("old_name"), "new_name"))
    changed = current.join(renamed, F.col("routeName") == F.col("old_name"))
    order = [table.version] if table.version else []
    written = keyed.correct(spark, table, changed.select(table.key, F.col("new_name").alias("routeName"), "old_name", *order))
    return written.select(table.key, "old_name", F.col("routeName").alias("new_name"))


def keyed_route_cleanup(spark: SparkSession, folder: str, warehouse_dir: str | None = None,
                        table: keyed.KeyedTable | None = None) -> DataFrame:
    """Every event whose route name was changed to its route's standard spelling, after all deliveries."""
    return one_spelling_per_route(spark, table or _loaded_table(spark, folder, warehouse_dir=warehouse_dir))


def keyed_compact(spark: SparkSession, folder: str, warehouse_dir: str | None = None) -> DataFrame:
    """All deliveries applied, then folded into one snapshot delivery; the current rows."""
    table = _loaded_table(spark, folder, warehouse_dir=warehouse_dir)
    keyed.compact(spark, table)
    return keyed.scan(spark, table)


def keyed_update(spark: SparkSession, folder: str, key: str = "78|1", warehouse_dir: str | None = None) -> DataFrame:
    """First delivery and batch 1 loaded, then the route of ``key`` corrected; key and route of every key."""
    table = _loaded_table(spark, folder, through=1, warehouse_dir=warehouse_dir)
    correct_route(spark, table, key)
    return keyed.scan(spark, table).select(ROW_KEY, "routeName")


def keyed_events_job(spark: SparkSession, folder: str, city: str = "Los Angeles",
                     key: str = "78|1", warehouse_dir: str | None = None,
                     table: keyed.KeyedTable | None = None) -> DataFrame:
    """Create the table, load delivery 0 and batch 1, correct key 78|1's route, then list
    driver name, event type and event time of every key whose route mentions ``city``.

    A ``table`` that exists is left as it is, with a warning; deliveries 0 and 1 are then written again.
    """
    table = _loaded_table(spark, folder, through=1, warehouse_dir=warehouse_dir, one_by_one=True, table=table)
    correct_route(spark, table, key)
    current = keyed.scan(spark, table)
    return current.where(contains_ignore_case("routeName", city)).select("driverName", "eventType", "eventTime")


# Brute-force statements of the keyed results: deliveries unioned, then per key and
# column the value of the latest delivery where it is non-null.
_DELIVERIES = """
WITH deliveries AS (
  SELECT 0 AS batch, * FROM driving_events
  UNION ALL BY NAME SELECT * FROM event_updates
)"""

_EVENT_TIME_TEXT = "regexp_replace(strftime(eventTime AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S.%f'), '\\.?0*$', '')"


def _current_rows_sql(last_batch: int | None = None) -> str:
    where = f"WHERE batch <= {last_batch}" if last_batch is not None else ""
    cols = ",\n  ".join(
        f"arg_max({c}, batch) FILTER (WHERE {c} IS NOT NULL) AS {c}" for c in EVENT_FIELDS if c != "eventTime"
    )
    return _DELIVERIES + f""",
current AS (
  SELECT CAST(driverId AS VARCHAR) || '|' || CAST(eventId AS VARCHAR) AS rowkeyid,
  arg_max({_EVENT_TIME_TEXT}, batch) FILTER (WHERE eventTime IS NOT NULL) AS eventTime,
  {cols}
  FROM deliveries {where} GROUP BY driverId, eventId
)"""


_ALL_COLUMNS = ("rowkeyid, eventId, driverId, driverName, eventTime, eventType, latitudeColumn, "
                "longitudeColumn, routeId, routeName, truckId")

KEYED_SCAN_SQL = _current_rows_sql() + f"\nSELECT {_ALL_COLUMNS} FROM current"
KEYED_BATCHES_APPLY_SQL = KEYED_SCAN_SQL
KEYED_COMPACT_SQL = KEYED_SCAN_SQL
KEYED_SCAN_AS_OF_SQL = _current_rows_sql(6) + f"\nSELECT {_ALL_COLUMNS} FROM current"
KEYED_LOOKUP_SQL = _current_rows_sql() + f"\nSELECT {_ALL_COLUMNS} FROM current WHERE rowkeyid = '78|1'"
KEYED_COLUMN_MAPPING_SQL = _current_rows_sql(0) + f"\nSELECT {_ALL_COLUMNS} FROM current"
KEYED_CREATE_SQL = _current_rows_sql(0) + "\nSELECT rowkeyid, eventId, driverId FROM current"
KEYED_UPSERT_SQL = _current_rows_sql(1) + "\nSELECT rowkeyid, eventType, routeName FROM current"
_CORRECTED_ROUTE = """CASE WHEN rowkeyid = '78|1' AND lower(routeName) = lower('Santa Clara to San Diego')
       THEN 'Los Angeles to Santa Clara' ELSE routeName END"""
KEYED_UPDATE_SQL = _current_rows_sql(1) + f"\nSELECT rowkeyid, {_CORRECTED_ROUTE} AS routeName FROM current"
KEYED_EVENTS_JOB_SQL = _current_rows_sql(1) + f"""
SELECT driverName, eventType, eventTime FROM current
WHERE contains(lower({_CORRECTED_ROUTE}), 'los angeles')"""

KEYED_ROUTE_CLEANUP_SQL = _current_rows_sql() + """,
spellings AS (
  SELECT routeName, lower(trim(regexp_replace(routeName, '\\s+', ' ', 'g'))) AS route, count(*) AS n
  FROM current WHERE routeName IS NOT NULL GROUP BY routeName
),
standard AS (SELECT route, routeName AS new_name FROM spellings QUALIFY row_number() OVER (PARTITION BY route ORDER BY n DESC, routeName) = 1)
SELECT rowkeyid, routeName AS old_name, new_name
FROM current JOIN spellings USING (routeName) JOIN standard USING (route) WHERE routeName <> new_name
"""

KEYED_CHANGED_CELLS_SQL = _DELIVERIES + """,
rows AS (SELECT DISTINCT batch,
    CAST(driverId AS VARCHAR) || '|' || CAST(eventId AS VARCHAR) AS rowkeyid,
    CAST(eventId AS VARCHAR) AS eventId, CAST(driverId AS VARCHAR) AS driverId, driverName,
    """ + _EVENT_TIME_TEXT + """ AS eventTime, eventType,
    latitudeColumn, longitudeColumn, CAST(routeId AS VARCHAR) AS routeId, routeName,
    CAST(truckId AS VARCHAR) AS truckId
  FROM deliveries),
cells AS (
  SELECT rowkeyid, batch, 'eventId' AS column_name, eventId AS v, NULL::DOUBLE AS d FROM rows
  UNION ALL SELECT rowkeyid, batch, 'driverId', driverId, NULL FROM rows
  UNION ALL SELECT rowkeyid, batch, 'driverName', driverName, NULL FROM rows
  UNION ALL SELECT rowkeyid, batch, 'eventTime', eventTime, NULL FROM rows
  UNION ALL SELECT rowkeyid, batch, 'eventType', eventType, NULL FROM rows
  UNION ALL SELECT rowkeyid, batch, 'latitudeColumn', NULL, latitudeColumn FROM rows
  UNION ALL SELECT rowkeyid, batch, 'longitudeColumn', NULL, longitudeColumn FROM rows
  UNION ALL SELECT rowkeyid, batch, 'routeId', routeId, NULL FROM rows
  UNION ALL SELECT rowkeyid, batch, 'routeName', routeName, NULL FROM rows
  UNION ALL SELECT rowkeyid, batch, 'truckId', truckId, NULL FROM rows
),
seq AS (
  SELECT *, last(v IGNORE NULLS) OVER w AS old_v, last(d IGNORE NULLS) OVER w AS old_d
  FROM cells
  WINDOW w AS (PARTITION BY rowkeyid, column_name ORDER BY batch ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT rowkeyid, CAST(batch AS INTEGER) AS batch, column_name,
       coalesce(old_v, CAST(old_d AS VARCHAR)) AS old_value, coalesce(v, CAST(d AS VARCHAR)) AS new_value
FROM seq
WHERE batch >= 1 AND (v IS NOT NULL OR d IS NOT NULL)
  AND ((v IS NOT NULL AND (old_v IS NULL OR old_v <> v)) OR (d IS NOT NULL AND (old_d IS NULL OR old_d <> d)))
"""

# What each delivery after the sixth changed, from the last value before it of every cell.
KEYED_RESUME_DELIVERIES_SQL = _DELIVERIES + """,
rows AS (SELECT DISTINCT * FROM deliveries),
seen AS (
  SELECT *, row_number() OVER w AS place, """ + ", ".join(f"last({c} IGNORE NULLS) OVER before AS old_{c}" for c in EVENT_FIELDS) + """
  FROM rows
  WINDOW w AS (PARTITION BY driverId, eventId ORDER BY batch),
         before AS (PARTITION BY driverId, eventId ORDER BY batch ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
),
told AS (SELECT *, """ + " OR ".join(f"({c} IS NOT NULL AND {c} IS DISTINCT FROM old_{c})" for c in EVENT_FIELDS) + """ AS differs FROM seen)
SELECT CAST(batch AS INTEGER) AS batch, CASE WHEN batch <= 6 THEN 'skipped' ELSE 'applied' END AS status,
       CASE WHEN batch > 6 THEN count(*) FILTER (WHERE place = 1) END AS new_keys,
       CASE WHEN batch > 6 THEN count(*) FILTER (WHERE place > 1 AND differs) END AS changed_keys,
       CASE WHEN batch > 6 THEN count(*) FILTER (WHERE place > 1 AND NOT differs) END AS unchanged_keys
FROM told GROUP BY batch
"""
