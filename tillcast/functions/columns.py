"""Column-level rules used across cleaning, parsing and reporting.

Everything here returns a ``Column`` built from Spark built-ins, so the
rules run inside whole-stage code generation with no Python in the path.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Text that stands for a missing value once leading and trailing blanks are
# removed; the match is case-sensitive.
NULL_TOKENS = ["", "nan", "NaN", "None", "none"]

# Placeholder descriptions that name no product; matched exactly.
JUNK_DESCRIPTIONS = [
    "21494", "22719", "22467", "20713",
    "?", "??", "???", "????",
    "?missing", "?? missing", "???missing", "????missing",
    "? sold as sets?", "?sold as sets?",
    "?lost", "???lost", "????damages????",
    "?display?", "?sold individually?",
]

# The zone-free epoch, written as text: casting text to timestamp_ntz does not
# involve any time zone.
_EPOCH_NTZ = "1970-01-01 00:00:00"


def null_token(col: Column, data_type: T.DataType | None = None) -> Column:
    """NULL when the value's text, trimmed of blanks, is a null token.

    For text the rule is applied as stated.  A floating-point value prints
    as a token only when it is NaN, and integers, dates and timestamps
    never do, so those columns get the equivalent type-specific test; this
    keeps filters on them pushable to the Parquet scan and avoids a string
    conversion per value.
    """
    if data_type is None or isinstance(data_type, T.StringType):
        return F.when(F.trim(col.cast("string")).isin(NULL_TOKENS), F.lit(None)).otherwise(col)
    if isinstance(data_type, (T.DoubleType, T.FloatType)):
        return F.when(F.isnan(col), F.lit(None)).otherwise(col)
    if isinstance(data_type, (T.NumericType, T.DateType, T.TimestampType, T.TimestampNTZType, T.BooleanType)):
        return col
    return F.when(F.trim(col.cast("string")).isin(NULL_TOKENS), F.lit(None)).otherwise(col)


def _starts_with_digit(code: Column) -> Column:
    first = F.substring(code, 1, 1)
    return (first >= F.lit("0")) & (first <= F.lit("9"))


def has_product_number(code: Column) -> Column:
    """True exactly when ``product_number(code)`` is not NULL (the code starts with a digit).

    Used to drop lines without a product code with a cheap test rather than
    the extraction itself.
    """
    return F.coalesce(_starts_with_digit(code), F.lit(False))


def product_number(code: Column) -> Column:
    """The first run of five ASCII digits of a code that starts with a digit.

    A code starting with a digit but holding no such run gives ``''``; any
    other code (a leading blank, a letter, NULL) gives NULL.
    """
    return F.when(_starts_with_digit(code), F.regexp_extract(code, "([0-9]{5})", 1))


def is_product_description(description: Column) -> Column:
    """True exactly when ``without_junk(description)`` is not NULL."""
    return description.isNotNull() & ~description.isin(JUNK_DESCRIPTIONS)


def without_junk(description: Column) -> Column:
    """NULL for a known junk description, otherwise the text minus one leading ``*``."""
    stripped = F.when(description.startswith("*"), description.substr(F.lit(2), F.length(description))).otherwise(description)
    return F.when(~description.isin(JUNK_DESCRIPTIONS), stripped)


def starts_cancelled(invoice: Column) -> Column:
    """True when the invoice text starts with an upper-case ``C``."""
    return invoice.startswith("C")


def date_from_text(text: Column) -> Column:
    """Parse a calendar date at the start of a text, or NULL.

    After trimming blanks the text must begin with ``yyyy-m-d`` (one- or
    two-digit month and day) naming a real date, followed by nothing or by
    a blank or ``T`` and a time.  ``2011-02-30``, ``12/05/2011`` and
    ``tomorrow`` give NULL.
    """
    trimmed = F.trim(text)
    head = F.regexp_extract(
        trimmed, r"^([0-9]{4}-[0-9]{1,2}-[0-9]{1,2})(?:[ T][0-9]{1,2}:[0-9]{1,2}.*)?$", 1)
    return F.when(head != "", F.try_to_date(head, "yyyy-M-d"))


def utc_timestamp_from_iso(text: Column) -> Column:
    """An ISO-8601 text with offset read as an instant, as a zone-free UTC timestamp.

    The result does not depend on the session time zone: the instant is
    turned into microseconds since the epoch and added to the zone-free
    epoch.  Unreadable text, and text without a date, time or offset, gives
    NULL.
    """
    whole = text.rlike(r"^\s*\d{4}-\d{1,2}-\d{1,2}[T ]\d{1,2}:\d{1,2}(:\d{1,2}(\.\d*)?)?\s*(Z|[+-]\d{1,2}(:?\d{2})?)\s*$")
    parsed = F.when(whole, text.try_cast("timestamp"))
    micros = F.unix_micros(parsed)
    return F.when(parsed.isNotNull(),
                  F.timestamp_add("MICROSECOND", micros, F.lit(_EPOCH_NTZ).cast("timestamp_ntz")))
