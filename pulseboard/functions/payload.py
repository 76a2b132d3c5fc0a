"""Column functions for feed payloads.

All of them are built-in Spark expressions (no Python UDFs), so decoding runs
inside whole-stage code generation on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pulseboard.functions.times import ntz_micros
from pulseboard.schemas import PAYLOAD_SCHEMA

# Key of the end mark appended after the payload when it is parsed.
_END_KEY = "__pulseboard_payload_end__"

# Strict standard JSON: no single quotes, NaN/Infinity, comments, unquoted
# names, leading zeros, raw control characters or arbitrary escapes.
JSON_OPTIONS = {
    "mode": "PERMISSIVE",
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "allowComments": "false",
    "allowUnquotedFieldNames": "false",
    "allowNumericLeadingZeros": "false",
    "allowUnquotedControlChars": "false",
    "allowBackslashEscapingAnyCharacter": "false",
    # The parser's own limits on depth and length would reject valid payloads.
    "maxNestingDepth": "2147483647",
    "maxNumLen": "2147483647",
    "maxStringLen": "2147483647",
}

# Event-time text accepted by the store: date, 'T' or one space, time with an
# optional 1-6 digit fraction, and an optional zone ('Z' or +HH:MM / -HH:MM)
# that is ignored. Group 1 is the wall-clock part without the zone.
EVENT_TIME_PATTERN = (
    r"\A([0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]{1,6})?)"
    r"(?:Z|[+-][0-9]{2}:[0-9]{2})?\z"
)

# Time statuses of a payload's timestamp field.
TIME_OK = "ok"
TIME_MISSING = "missing"
TIME_BAD = "bad_timestamp"


def valid_utf8(value: Column) -> Column:
    """True for valid UTF-8 bytes, false for invalid ones, NULL for NULL.

    Stray continuation bytes, cut-off sequences, overlong forms, encoded
    surrogates and code points past U+10FFFF are all invalid.
    """
    return F.is_valid_utf8(value.cast("string"))


def payload_text(value: Column) -> Column:
    """The binary payload as UTF-8 text, character for character.

    NULL when the value is NULL or not valid UTF-8; an empty value gives the
    empty string. Nothing is trimmed or normalised.
    """
    return F.when(valid_utf8(value), value.cast("string"))


def parse_json_text(text: Column, schema: T.StructType = PAYLOAD_SCHEMA) -> Column:
    """One strict JSON pass over text, followed by an end mark with the text's hash.

    Both stand in an array. Text that holds more than one value gives more than two
    elements, and it can't forge the end mark, which depends on all of it. The result
    feeds `json_is_object` and `json_fields`.
    """
    marked = T.StructType([*schema.fields, T.StructField(_END_KEY, T.LongType(), True)])
    wrapped = F.concat(F.lit("["), text, F.lit('\n,{"' + _END_KEY + '":'), F.xxhash64(text), F.lit("}]"))
    return F.from_json(wrapped, T.ArrayType(marked), JSON_OPTIONS)


def json_is_object(parsed: Column, text: Column) -> Column:
    """True only for text that is standard JSON of one object (never NULL)."""
    ok = (
        (F.size(parsed) == 2)
        & F.get(parsed, F.lit(0)).isNotNull()
        & (F.get(parsed, F.lit(1)).getField(_END_KEY) == F.xxhash64(text))
    )
    return F.coalesce(ok, F.lit(False))


def json_fields(parsed: Column, text: Column) -> Column:
    """The object's fields, NULL unless the text is one JSON object.

    Fields are read by exact, case-sensitive key; a missing key or JSON null
    gives NULL, a string is kept as sent and any other value gives its JSON
    text, in which the parser may write numbers anew (see `maybe_rewritten`).
    """
    return F.when(json_is_object(parsed, text), F.get(parsed, F.lit(0)))


# Text that the parser may have written in place of a number: 1.5 for 1.50, 0 for -0, Infinity for 1e400.
_REWRITTEN_NUMBER = r'^(?:0|"?-?Infinity"?|-?[0-9]+\.[0-9]+(?:E-?[0-9]+)?|-?[0-9]+E-?[0-9]+)$'

# A number outside of strings, and what stands between it and the one before.
_NEXT_NUMBER = (
    r'\G((?:[^"0-9-]|"[^"\\]*+(?:\\.[^"\\]*+)*+")*+)(-?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)'
)


def maybe_rewritten(value: Column) -> Column:
    """Whether a field's text may differ from the number that was sent (never NULL)."""
    return F.coalesce(value.rlike(_REWRITTEN_NUMBER), F.lit(False))


def quote_numbers(text: Column) -> Column:
    """JSON text with each number as a string, so that parsing keeps it as written."""
    return F.regexp_replace(text, F.lit(_NEXT_NUMBER), F.lit('$1"$2"'))


def event_time(raw: Column) -> Column:
    """Zone-less event time of timestamp text, NULL unless it is well formed.

    The written wall-clock time is kept, the fraction padded to microseconds;
    a zone suffix is ignored, not applied. Impossible dates and times (month
    13, 30 February, hour 24, second 60) give NULL. One regular-expression
    pass checks the form and cuts off the zone; the cast checks the calendar.
    """
    wall_clock = F.regexp_extract(raw, EVENT_TIME_PATTERN, 1)
    return F.nullif(wall_clock, F.lit("")).try_cast(T.TimestampNTZType())


def time_status(raw: Column, parsed_time: Column) -> Column:
    """'missing' for NULL text, 'ok' when it parsed, else 'bad_timestamp'."""
    return (
        F.when(raw.isNull(), F.lit(TIME_MISSING))
        .when(parsed_time.isNotNull(), F.lit(TIME_OK))
        .otherwise(F.lit(TIME_BAD))
    )


def iso_micros(ts: Column) -> Column:
    """Zone-less time as YYYY-MM-DDTHH:MM:SS.ffffff, always six digits.

    Built from the time's own fields: formatting through a pattern goes via
    the session zone, which moves wall-clock times in a daylight-saving gap.
    """
    fraction = F.pmod(ntz_micros(ts), F.lit(1_000_000))
    text = F.format_string(
        "%04d-%02d-%02dT%02d:%02d:%02d.%06d",
        F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.minute(ts), F.second(ts), fraction,
    )
    return F.when(ts.isNotNull(), text)


def encode_json(columns: list[str], time_columns: tuple[str, ...] = ("timestamp",)) -> Column:
    """UTF-8 JSON bytes of one object with the given columns as string values.

    Times are written with six fraction digits and no zone; NULL columns
    are written as JSON null so every key is present.
    """
    fields = [
        (iso_micros(F.col(c)) if c in time_columns else F.col(c).cast("string")).alias(c)
        for c in columns
    ]
    return F.to_json(F.struct(*fields), {"ignoreNullFields": "false"}).cast("binary")
