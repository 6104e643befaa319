"""Keyed event table: a row-keyed, column-mapped table with upserts, on plain Parquet.

Storage
    One catalog table ``USING PARQUET PARTITIONED BY (batch) CLUSTERED BY
    (key) INTO n BUCKETS``. Every upsert (a *delivery*) is written with
    ``INSERT OVERWRITE ... PARTITION (batch = n)``, so a write costs only its
    own rows and re-running the same delivery number is an idempotent retry.
    Each stored column is named ``family:qualifier`` by the declared mapping.
    Rows are sorted by key inside each bucket file, so Parquet row-group
    statistics let a key lookup skip most of a large bucket file.

Reads
    The current row of a key takes, per column, the value of the latest
    delivery in which that cell is non-null (a null cell means "not
    supplied" and keeps the stored value). Because the table is bucketed by
    the key, the per-key aggregation reads each bucket locally with no
    shuffle, and a point lookup prunes to one bucket and pushes the key
    filter into the Parquet scan.

Order
    Deliveries count in the order of their numbers. A table with a ``version``
    column instead orders rows by it, cell by cell, whatever delivery brought
    them; so rows of a stream end up the same however they were grouped.

Record
    The table's properties name the deliveries it holds, and the last one that
    compaction has folded away.
"""

from __future__ import annotations

import json
import logging
import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadlake.session import ensure_checkpoint_dir, partition_overwrite, shuffle_partitions

log = logging.getLogger(__name__)

BATCH = "batch"
# Corrections of a delivery have numbers from 1 and come after it; the delivery itself is 0.
CORRECTION = "correction"
_COMPACTED, _HELD = "compacted_through", "deliveries_held"
_TYPE_NAMES = {"int": "int", "integer": "int", "bigint": "bigint", "long": "bigint",
               "double": "double", "float": "double", "string": "string", "boolean": "boolean"}


@dataclass(frozen=True)
class MappedColumn:
    name: str
    family: str
    qualifier: str
    type: str

    @property
    def stored(self) -> str:
        return f"{self.family}:{self.qualifier}"

    @property
    def ref(self) -> Column:
        return F.col(f"`{self.stored}`")


@dataclass(frozen=True)
class KeyedTable:
    """A keyed table: catalog name, key column, column mapping, bucket count and the column that orders rows, if any."""

    name: str
    columns: tuple[MappedColumn, ...]
    key: str = "rowkeyid"
    buckets: int = 64
    location: str | None = None
    version: str | None = None

    def __post_init__(self) -> None:
        seen: dict[str, str] = {}
        for c in self.columns:
            if c.stored in seen:
                raise ValueError(f"columns {seen[c.stored]!r} and {c.name!r} share {c.stored!r}")
            seen[c.stored] = c.name
            if c.type not in _TYPE_NAMES.values():
                raise ValueError(f"unsupported type {c.type!r} for {c.name!r}")

    @staticmethod
    def from_json(catalog: str, location: str | None = None, buckets: int = 64) -> "KeyedTable":
        """Parse a JSON mapping: {"table": {"namespace", "name"}, "rowkey": ..., "columns": {...}}.

        The column whose family is ``rowkey`` is the key; every other column
        gives its family ``cf``, qualifier ``col`` and ``type``.
        """
        spec = json.loads(catalog)
        table = spec["table"]
        name = f"{table.get('namespace', 'default')}.{table['name']}"
        key, cols = None, []
        for col_name, c in spec["columns"].items():
            if c["cf"] == "rowkey":
                key = col_name
                continue
            cols.append(MappedColumn(col_name, c["cf"], c["col"], _TYPE_NAMES[c["type"].lower()]))
        if key is None:
            raise ValueError("mapping has no rowkey column")
        return KeyedTable(name, tuple(cols), key=key, buckets=buckets, location=location)

    def column(self, name: str) -> MappedColumn:
        for c in self.columns:
            if c.name == name:
                return c
        raise KeyError(name)


# The event table: key driverId|eventId, every column in family 'cf' under its own name.
EVENT_COLUMN_TYPES = (
    ("eventId", "bigint"), ("driverId", "bigint"), ("driverName", "string"), ("eventTime", "string"),
    ("eventType", "string"), ("latitudeColumn", "double"), ("longitudeColumn", "double"),
    ("routeId", "bigint"), ("routeName", "string"), ("truckId", "bigint"),
)


def event_table(name: str, location: str | None = None, buckets: int = 64, family: str = "cf",
                version: str | None = None) -> KeyedTable:
    """The event table; ``version`` names one more column, of text that sorts rows from old to new."""
    cols = tuple(MappedColumn(n, family, n, t) for n, t in EVENT_COLUMN_TYPES)
    order = (MappedColumn(version, "order", version, "string"),) if version else ()
    return KeyedTable(name, cols + order, key="rowkeyid", buckets=buckets, location=location, version=version)


def create_keyed_table(spark: SparkSession, table: KeyedTable) -> bool:
    """Create the table if absent (True); an existing table is left alone with a warning (False)."""
    if spark.catalog.tableExists(table.name):
        log.warning("keyed table %s already exists; left as it is", table.name)
        return False
    db = table.name.rsplit(".", 1)[0] if "." in table.name else None
    if db:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {db}")
    cols = ", ".join([f"`{table.key}` STRING"] + [f"`{c.stored}` {c.type.upper()}" for c in table.columns])
    where = f" LOCATION '{table.location}'" if table.location else ""
    spark.sql(
        f"CREATE TABLE {table.name} ({cols}, {BATCH} INT, {CORRECTION} INT) USING PARQUET PARTITIONED BY ({BATCH}, {CORRECTION}) "
        f"CLUSTERED BY (`{table.key}`) SORTED BY (`{table.key}`) INTO {table.buckets} BUCKETS{where}"
    )
    return True


def to_stored(table: KeyedTable, df: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Map a frame's columns onto the stored layout; columns it lacks become null cells."""
    if table.key not in df.columns:
        raise ValueError(f"delivery has no key column {table.key!r}; nothing written")
    cells = [
        (F.col(c.name).cast(c.type) if c.name in df.columns else F.lit(None).cast(c.type)).alias(c.stored)
        for c in table.columns
    ]
    return df.select(F.col(table.key).cast("string").alias(table.key), *cells, *keep)


def _checked_delivery(table: KeyedTable, df: DataFrame, by_batch: bool = False) -> DataFrame:
    """One row per key (and delivery); fails the write job on a null key or on differing
    rows for one key within a delivery.

    Repeated identical rows collapse to one. The checks run inside the same
    distributed aggregation that de-duplicates, so nothing is collected.
    """
    stored = to_stored(table, df, keep=(BATCH,) if by_batch else ())
    if by_batch:
        stored = stored.withColumn(BATCH, F.col(BATCH).cast("int"))
    cells = F.struct(*[c.ref for c in table.columns])
    # The aggregation combines repeated rows map-side, so even a huge group of
    # copies shrinks before the shuffle.
    keys = [table.key, *([BATCH] if by_batch else []), *([table.column(table.version).ref] if table.version else [])]
    per_key = stored.groupBy(*keys).agg(F.min(cells).alias("lo"), F.max(cells).alias("hi"))
    key = F.col(table.key)
    guarded_key = (
        F.when(key.isNull(), F.raise_error(F.lit(f"null {table.key} in delivery")))
        .when(~F.col("lo").eqNullSafe(F.col("hi")),
              F.raise_error(F.concat(F.lit(f"differing rows for one {table.key} in delivery: "), key)))
        .otherwise(key)
    )
    checked = per_key.select(guarded_key.alias(table.key),
                             *[F.col(f"lo.`{c.stored}`").alias(c.stored) for c in table.columns],
                             *([BATCH] if by_batch else []))
    # Hash partitioning the de-duplicated rows by the key into the bucket count puts
    # each bucket in one task (bucket ids use the same hash), so a delivery writes
    # one file per bucket.
    return checked.repartition(table.buckets, table.key)


def table_properties(spark: SparkSession, table: KeyedTable) -> dict[str, str]:
    return {row["key"]: row["value"] for row in spark.sql(f"SHOW TBLPROPERTIES {table.name}").collect()}


def compacted_through(spark: SparkSession, table: KeyedTable) -> int:
    """The last delivery folded into a snapshot, or -1."""
    return int(table_properties(spark, table).get(_COMPACTED, -1))


def held_deliveries(spark: SparkSession, table: KeyedTable) -> set[int]:
    """Numbers of the deliveries that the table has taken in completely, as recorded with it."""
    held: set[int] = set()
    for part in filter(None, table_properties(spark, table).get(_HELD, "").split(",")):
        first, _, last = part.partition("-")
        held.update(range(int(first), int(last or first) + 1))
    return held


def _record(spark: SparkSession, table: KeyedTable, batches: set[int]) -> None:
    """Add ``batches`` to the record, which lists runs of numbers such as 0-12."""
    held = sorted(held_deliveries(spark, table) | batches)
    starts = [b for b in held if b - 1 not in held]
    ends = [b for b in held if b + 1 not in held]
    text = ",".join(f"{a}-{b}" if b > a else str(a) for a, b in zip(starts, ends))
    spark.sql(f"ALTER TABLE {table.name} SET TBLPROPERTIES ('{_HELD}' = '{text}')")


def upsert(spark: SparkSession, table: KeyedTable, df: DataFrame, batch: int) -> None:
    """Write ``df`` as delivery ``batch``: new keys insert, non-null cells replace stored ones.

    Writing the same delivery number again replaces that delivery but not its
    corrections, so a retry is idempotent. A delivery that compaction has folded
    into the snapshot is skipped with a warning. A frame without the key column
    is refused.
    """
    if int(batch) <= compacted_through(spark, table):
        log.warning("delivery %s of %s is part of the snapshot; skipped", batch, table.name)
        return
    _write_part(spark, table, df, batch, 0)
    if int(batch) not in held_deliveries(spark, table):
        _record(spark, table, {int(batch)})


def _write_part(spark: SparkSession, table: KeyedTable, df: DataFrame, batch: int, correction: int) -> None:
    checked = _checked_delivery(table, df)
    view = f"_keyed_delivery_{uuid.uuid4().hex[:10]}"
    checked.createOrReplaceTempView(view)
    try:
        with shuffle_partitions(spark, table.buckets):
            spark.sql(f"INSERT OVERWRITE TABLE {table.name} PARTITION ({BATCH} = {int(batch)}, {CORRECTION} = {int(correction)}) "
                      f"SELECT * FROM {view}")
    finally:
        spark.catalog.dropTempView(view)


def upsert_many(spark: SparkSession, table: KeyedTable, df: DataFrame, batch_column: str = BATCH) -> None:
    """Write several deliveries in one job; each value of ``batch_column`` is its own delivery.

    The result equals upserting each delivery in turn: every delivery still
    lands in its own partition (replacing only that partition, so a retry is
    idempotent), and the checks apply per key within each delivery. Use it to
    backfill a table from stored deliveries. Those folded into a snapshot are skipped.
    """
    rows = df.withColumnRenamed(batch_column, BATCH) if batch_column != BATCH else df
    rows = rows.where(F.col(BATCH) > compacted_through(spark, table))
    checked = _checked_delivery(table, rows, by_batch=True)
    ordered = checked.select(table.key, *[c.stored for c in table.columns], BATCH, F.lit(0).alias(CORRECTION))
    with partition_overwrite(spark), shuffle_partitions(spark, table.buckets):
        ordered.write.insertInto(table.name, overwrite=True)
    _record(spark, table, set(deliveries(spark, table)))


def _parts(spark: SparkSession, table: KeyedTable) -> list[tuple[int, int]]:
    """(delivery, correction) numbers written so far, from the catalog's partition list."""
    listed = spark.sql(f"SHOW PARTITIONS {table.name}").collect()
    return sorted(tuple(int(part.split("=")[1]) for part in row[0].split("/")) for row in listed)


def deliveries(spark: SparkSession, table: KeyedTable) -> list[int]:
    """Delivery numbers written so far."""
    return sorted({batch for batch, _ in _parts(spark, table)})


def scan(spark: SparkSession, table: KeyedTable, as_of: int | None = None) -> DataFrame:
    """One current, typed row per key; with ``as_of``, the table as it stood after that delivery.

    A delivery older than the snapshot that compaction has made is refused: its rows are gone.
    """
    stored = spark.table(table.name)
    if as_of is not None:
        _check_not_folded(spark, table, int(as_of))
        stored = stored.where(F.col(BATCH) <= F.lit(int(as_of)))
    order = F.struct(*([table.column(table.version).ref] if table.version else []), BATCH, CORRECTION)
    latest = [F.max_by(c.ref, F.when(c.ref.isNotNull(), order)).alias(c.name) for c in table.columns]
    current = stored.groupBy(table.key).agg(*latest)
    return current.select(table.key, *[F.col(c.name).cast(c.type) for c in table.columns])


def _check_not_folded(spark: SparkSession, table: KeyedTable, batch: int) -> None:
    if batch < (folded := compacted_through(spark, table)):
        raise ValueError(f"{table.name} no longer tells deliveries up to {folded} apart; delivery {batch} cannot be read by itself")


def delivery_changes(spark: SparkSession, table: KeyedTable, batches: list[int]) -> DataFrame:
    """(batch, new_keys, changed_keys, unchanged_keys) of stored deliveries, each held against the rows just before it.

    A key is changed if a cell that the delivery supplies differs from the
    stored one. A delivery without rows gets no row. The table is read once for
    all ``batches``, bucket by bucket, so nothing is shuffled but the counts.
    """
    _check_not_folded(spark, table, min(batches) - 1)
    key = Window.partitionBy(table.key)
    if table.version:  # the newest cell can be in any of the earlier deliveries
        before = key.orderBy(BATCH).rangeBetween(Window.unboundedPreceding, -1)
        order = F.struct(table.column(table.version).ref, BATCH, CORRECTION)
        cells = [F.max_by(c.ref, F.when(c.ref.isNotNull(), order)) for c in table.columns]
    else:
        before = key.orderBy(BATCH, CORRECTION).rowsBetween(Window.unboundedPreceding, -1)
        cells = [F.last(c.ref, ignorenulls=True) for c in table.columns]
    compared = spark.table(table.name).where(F.col(BATCH) <= max(batches)).select(
        BATCH, CORRECTION, *[c.ref for c in table.columns], F.count("*").over(before).alias("_rows_before"),
        *[cell.over(before).alias(f"_before_{c.name}") for c, cell in zip(table.columns, cells)])
    known, differs = F.col("_rows_before") > 0, F.lit(False)
    for c in table.columns:
        differs = differs | (c.ref.isNotNull() & ~c.ref.eqNullSafe(F.col(f"_before_{c.name}")))
    return compared.where(F.col(BATCH).isin(batches) & (F.col(CORRECTION) == 0)).groupBy(BATCH).agg(
        F.count_if(~known).alias("new_keys"), F.count_if(known & differs).alias("changed_keys"), F.count_if(known & ~differs).alias("unchanged_keys"))


def lookup(spark: SparkSession, table: KeyedTable, key_value: str) -> DataFrame:
    """The current row of one key (zero or one row); the key filter reaches the Parquet scan."""
    return scan(spark, table).where(F.col(table.key) == F.lit(key_value))


def correct(spark: SparkSession, table: KeyedTable, rows: DataFrame) -> DataFrame:
    """Write ``rows`` as one correction of the latest delivery and return them as written.

    Cells that are null or whose column is missing keep their stored values. Without rows nothing is written.
    """
    ensure_checkpoint_dir(spark)
    staged = rows.checkpoint(eager=True)
    if not staged.isEmpty():
        batch, correction = _parts(spark, table)[-1]
        _write_part(spark, table, staged, batch, correction + 1)
    return staged


def update_key(spark: SparkSession, table: KeyedTable, key_value: str, column: str,
               rewrite) -> int:
    """Rewrite one column of one key's current row and write the row back as a correction.

    ``rewrite`` maps the current value Column to the new one. Only a value that
    actually changes is written, so running the update again changes nothing.
    A correction belongs to the latest delivery and outlives its retries; only
    later deliveries that supply the cell replace it. The changed row is
    checkpointed first: the write must not read the table it overwrites. Returns the number of rows written.
    """
    current = lookup(spark, table, key_value)
    changed = (current.withColumn("_new", rewrite(F.col(column)))
               .where(~F.col("_new").eqNullSafe(F.col(column)))
               .withColumn(column, F.col("_new")).drop("_new"))
    return correct(spark, table, changed).count()


def changed_cells(spark: SparkSession, table: KeyedTable, first_batch: int = 1) -> DataFrame:
    """Every cell a delivery (from ``first_batch`` on) changed, with old and new values as text.

    A cell changes when the delivered value is non-null and differs from the
    value the table held just before that delivery. Corrections count as part of
    the delivery they belong to. The window per key spans only that key's
    deliveries, and the bucketed layout avoids a shuffle. Deliveries folded into a
    snapshot can't be listed any more and are refused.
    """
    _check_not_folded(spark, table, first_batch - 1)
    stored = spark.table(table.name)
    if any(correction for _, correction in _parts(spark, table)):
        corrected = [F.max_by(c.ref, F.when(c.ref.isNotNull(), F.col(CORRECTION))).alias(c.stored) for c in table.columns]
        stored = stored.groupBy(table.key, BATCH).agg(*corrected)
    before = Window.partitionBy(table.key).orderBy(BATCH).rowsBetween(Window.unboundedPreceding, -1)
    with_prev = stored.select(
        table.key, F.col(BATCH).alias("batch"),
        *[c.ref.alias(f"new_{i}") for i, c in enumerate(table.columns)],
        *[F.last(c.ref, ignorenulls=True).over(before).alias(f"old_{i}") for i, c in enumerate(table.columns)],
    ).where(F.col("batch") >= first_batch)
    parts = []
    for i, c in enumerate(table.columns):
        new, old = F.col(f"new_{i}"), F.col(f"old_{i}")
        parts.append(F.struct(
            F.lit(c.name).alias("column_name"),
            old.cast("string").alias("old_value"),
            new.cast("string").alias("new_value"),
            (new.isNotNull() & (old.isNull() | (old != new))).alias("changed"),
        ))
    cells = with_prev.select(table.key, "batch", F.explode(F.array(*parts)).alias("cell"))
    return (cells.where(F.col("cell.changed"))
            .select(table.key, F.col("batch").cast("int"), "cell.column_name", "cell.old_value", "cell.new_value"))


def compact(spark: SparkSession, table: KeyedTable, through: int | None = None) -> int:
    """Fold deliveries up to ``through`` (default: the latest) into one snapshot delivery.

    The current rows as of ``through`` are checkpointed (the write must not read
    the table it overwrites), written as delivery ``through``, and the older
    partitions are emptied and dropped. The table remembers the number first, so
    that a late retry of a folded delivery cannot replace the snapshot. Scans return the same rows afterwards and
    read one row per key for the compacted span; the cell history of the folded
    deliveries is given up. Running it again is a no-op. Returns the snapshot's
    delivery number.
    """
    done = deliveries(spark, table)
    if not done:
        raise ValueError(f"{table.name} has no deliveries")
    upto = done[-1] if through is None else int(through)
    ensure_checkpoint_dir(spark)
    snapshot = scan(spark, table, as_of=upto).checkpoint(eager=True)
    spark.sql(f"ALTER TABLE {table.name} SET TBLPROPERTIES ('{_COMPACTED}' = '{max(upto, compacted_through(spark, table))}')")
    _write_part(spark, table, snapshot, upto, 0)
    for batch, correction in _parts(spark, table):
        if batch < upto or batch == upto and correction:
            _write_part(spark, table, snapshot.limit(0), batch, correction)
            spark.sql(f"ALTER TABLE {table.name} DROP IF EXISTS PARTITION ({BATCH} = {batch}, {CORRECTION} = {correction})")
    return upto


def validity_periods(spark: SparkSession, table: KeyedTable, arrivals: DataFrame) -> DataFrame:
    """(valid_from, valid_to, key and columns): each key's row for every stretch of time in which it stayed the same.

    ``arrivals`` (batch, delivered_at) tells when deliveries came; later ones
    must have higher numbers. ``valid_to`` is null for the current row.
    Deliveries of one moment make one change, and those without an arrival
    never took effect. The windows span a key's deliveries and follow the buckets.
    """
    _check_not_folded(spark, table, 0)
    # One row for each delivery, as few as the table has partitions.
    came = F.broadcast(arrivals.groupBy(F.col("batch").alias(BATCH)).agg(F.min("delivered_at").alias("valid_from")))
    in_order = Window.partitionBy(table.key).orderBy(BATCH, CORRECTION)
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    row = F.struct(*[F.last(c.ref, ignorenulls=True).over(so_far).alias(c.name) for c in table.columns])
    states = spark.table(table.name).join(came, BATCH).select(
        table.key, BATCH, CORRECTION, "valid_from", row.alias("row"), F.lead("valid_from").over(in_order).alias("next"))
    last_of_moment = states.where(~F.col("next").eqNullSafe(F.col("valid_from")))
    changed = last_of_moment.withColumn("before", F.lag("row").over(in_order)).where(~F.col("row").eqNullSafe(F.col("before")))
    return changed.select("valid_from", F.lead("valid_from").over(in_order).alias("valid_to"), table.key, "row.*")


def rows_at(periods: DataFrame, wanted: DataFrame, key: str = "rowkeyid") -> DataFrame:
    """The row of every key and time in ``wanted`` (key, time), from stored validity periods; none before a key's first."""
    during = (F.col("time") >= F.col("valid_from")) & (F.col("valid_to").isNull() | (F.col("time") < F.col("valid_to")))
    return wanted.join(periods, key).where(during)
