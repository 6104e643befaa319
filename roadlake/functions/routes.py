"""Route names of the form 'Origin to Destination'."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# First ' to ' without regard to case; (?s) lets the city text hold line breaks.
_ROUTE_SPLIT = r"(?is)^(.*?) to (.*)$"


def normalize_city(c: Column) -> Column:
    """Collapse every run of white space to one space, trim it and lower-case the text."""
    return F.lower(F.trim(F.regexp_replace(c, r"\s+", " ")))


def normalize_city_py(city: str) -> str:
    return " ".join(city.split()).lower()


def route_origin(route: str | Column) -> Column:
    r = F.col(route) if isinstance(route, str) else route
    return F.when(r.rlike(_ROUTE_SPLIT), normalize_city(F.regexp_extract(r, _ROUTE_SPLIT, 1)))


def route_destination(route: str | Column) -> Column:
    r = F.col(route) if isinstance(route, str) else route
    return F.when(r.rlike(_ROUTE_SPLIT), normalize_city(F.regexp_extract(r, _ROUTE_SPLIT, 2)))
