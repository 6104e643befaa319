"""Dataset and table names derived from landed file names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters removed from a file stem to get a dataset name.
STEM_DROPPED_CHARS = '/\\:*?"<>|'


def dataset_name(file_name: str | Column) -> Column:
    """Drop the last extension of a file name, then delete the characters in STEM_DROPPED_CHARS.

    A name without a dot is unchanged.
    """
    n = F.col(file_name) if isinstance(file_name, str) else file_name
    stem = F.regexp_replace(n, r"\.[^.]*$", "")
    return F.when(n.contains("."), F.translate(stem, STEM_DROPPED_CHARS, "")).otherwise(n)


def table_name(dataset: str | Column) -> Column:
    """A catalog-safe name: every character but ASCII letters, digits and '_' becomes '_'."""
    d = F.col(dataset) if isinstance(dataset, str) else dataset
    return F.regexp_replace(d, r"[^A-Za-z0-9_]", "_")


def dataset_name_py(file_name: str) -> str:
    """The same rule as :func:`dataset_name` for names already on the driver (file listings)."""
    if "." not in file_name:
        return file_name
    stem = file_name.rsplit(".", 1)[0]
    return "".join(ch for ch in stem if ch not in STEM_DROPPED_CHARS)


def table_name_py(dataset: str) -> str:
    return "".join(ch if (ch.isascii() and (ch.isalnum() or ch == "_")) else "_" for ch in dataset)
