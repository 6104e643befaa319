"""Jobs over names, which Arrow-batched Python brings into composed Unicode form: Spark has no function for that."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadlake.operators import safety
from roadlake.sources.tables import read_table


def unknown_driver_names(spark: SparkSession, folder: str) -> DataFrame:
    """Which listed driver an event with an unknown driver id may belong to, by name."""
    return safety.unknown_driver_names(read_table(spark, folder, "driving_events"), read_table(spark, folder, "drivers"))
