"""Parsing of raw feed lines and message payloads with built-in expressions.

CSV lines are split by one regular expression (comma separated, double-quote
quoting, '""' for a quote inside quotes), so the split runs inside the JVM
for every row without a Python round trip. Times and numbers are checked by
pattern first and converted with ``try_*`` functions, so bad text becomes a
status instead of a failed job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One field: a quoted field (quotes doubled inside) or an unquoted run without commas,
# standing between the line start or a comma and the next comma or the line end.
CSV_FIELD = r'(?<=^|,)("[^"]*+(?:""[^"]*+)*+"|[^,]*)(?=,|$)'
_QUOTED = r'^"[^"]*+(?:""[^"]*+)*+"$'
# A line of nothing but spaces or control characters is blank.
BLANK_LINE = r"^[\x00-\x20]*$"
DECIMAL_INTEGER = r"^-?[0-9]+$"
DECIMAL_NUMBER = r"^-?[0-9]+(\.[0-9]+)?$"
# UTC times 'YYYY-MM-DD HH:MM:SS' or 'YYYY-MM-DDTHH:MM:SSZ'.
UTC_TIME = r"^([0-9]{4})-([0-9]{2})-([0-9]{2})(?: ([0-9]{2}):([0-9]{2}):([0-9]{2})|T([0-9]{2}):([0-9]{2}):([0-9]{2})Z)$"


def split_csv_line(line: Column) -> Column:
    """The fields of one CSV line as an array of text; an empty unquoted field is null."""
    raw = F.regexp_extract_all(line, F.lit(CSV_FIELD), 1)

    def field(f: Column) -> Column:
        unquoted = F.regexp_replace(F.substring(f, 2, F.length(f) - 2), '""', '"')
        return F.when(f == "", F.lit(None).cast("string")).when(f.rlike(_QUOTED), unquoted).otherwise(f)

    return F.transform(raw, field)


def is_blank(line: Column) -> Column:
    return line.rlike(BLANK_LINE)


def parse_utc_time(text: Column) -> Column:
    """A timestamp from UTC text in either accepted form; null for any other text."""
    def part(i: int, j: int) -> Column:
        return F.coalesce(F.nullif(F.regexp_extract(text, UTC_TIME, i), F.lit("")),
                          F.nullif(F.regexp_extract(text, UTC_TIME, j), F.lit(""))).cast("int")

    date = [F.regexp_extract(text, UTC_TIME, i).cast("int") for i in (1, 2, 3)]
    ts = F.try_make_timestamp(*date, part(4, 7), part(5, 8), part(6, 9), F.lit("UTC"))
    return F.when(text.rlike(UTC_TIME), ts)


def parse_utc_text(text: Column) -> Column:
    """A timestamp from UTC text 'YYYY-MM-DD HH:MM:SS', with up to six decimals of a second; null for any other text."""
    form = r"^([0-9]{4})-([0-9]{2})-([0-9]{2}) ([0-9]{2}):([0-9]{2}):([0-9]{2}(?:\.[0-9]{1,6})?)$"
    parts = [F.regexp_extract(text, form, i).try_cast("decimal(8,6)" if i == 6 else "int") for i in range(1, 7)]
    return F.try_make_timestamp(*parts, F.lit("UTC"))


def decimal_integer(text: Column) -> Column:
    """A bigint from decimal-integer text; null when the text is not one or does not fit."""
    return F.when(text.rlike(DECIMAL_INTEGER), text.try_cast("bigint"))


def decimal_number(text: Column) -> Column:
    return F.when(text.rlike(DECIMAL_NUMBER), text.try_cast("double"))


def is_json_object(text: Column) -> Column:
    """Whether ``text`` is valid UTF-8 and holds one JSON object and nothing else.

    The parsers stop reading after the first value. Text after it shows when
    the whole is taken as the only item of an array and as a member of an object:
    what closes the one too early is an error in the other. They also take text in
    single quotes and with control characters, which is left over when all proper
    strings are cut out. An object may repeat a member.
    """
    outside = F.regexp_replace(F.regexp_replace(text, r"\\.", ""), r'"[^"\x00-\x1f]*+"', "")
    item = F.concat(F.lit("["), text, F.lit("]"))
    member = F.concat(F.lit('{"a":'), text, F.lit("}"))
    return F.coalesce(F.is_valid_utf8(text) & ~outside.rlike("[\"']") & F.json_object_keys(text).isNotNull()
                      & (F.json_array_length(item) == 1) & F.json_object_keys(member).isNotNull(), F.lit(False))


def json_integer_member(payload: Column, member: str) -> Column:
    """A member of a JSON object as bigint when it is a decimal-integer string or a JSON integer.

    Reading the member with a string schema yields the text of a JSON string
    or the literal of a number, so both forms pass the same decimal check;
    JSON strings are told apart from fractional or exponent numbers by the
    pattern, and objects, arrays, booleans and nulls fail it.
    """
    raw = F.get_json_object(payload, f"$.{member}")
    return decimal_integer(raw)
