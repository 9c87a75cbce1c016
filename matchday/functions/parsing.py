"""Column expressions that read the store's text values.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation.  Text is checked against a regular expression before it is
parsed, because Spark's lenient parser also accepts a bare year or a time of
day.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO date and time with a space or T, optional fraction, optional Z or offset.
ISO_DATETIME = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?$"
# The application's own kickoff form, like 6/27/2026 22:00.
US_DATETIME = r"^\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{2}$"
US_PATTERN = "M/d/yyyy H:mm"
# ISO 8601 as a feed writes it: a date, optionally a time, optionally a zone.
FEED_DATETIME = (
    r"^\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}(:\d{2}(\.\d+)?)?)?(Z|[+-]\d{2}:\d{2})?$"
)
# The same without separators, in the date and time and in the offset.
BASIC_DATETIME = r"^(\d{4})(\d{2})(\d{2})T(\d{2})(\d{2})(\d{2})"
BASIC_OFFSET = r"(:\d{2}|\.\d+)([+-]\d{2})(\d{2})$"
# An optional sign followed by digits.
INTEGER_TEXT = r"^[+-]?\d+$"


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def blank_to_null(c: str | Column) -> Column:
    """Empty text becomes null; any other text is kept exactly."""
    c = col_of(c)
    return F.when(c != F.lit(""), c)


def is_true_text(c: str | Column) -> Column:
    """True only for the exact text ``True``; null and every other text are false."""
    return col_of(c).eqNullSafe(F.lit("True"))


def strip_spaces_tabs(c: str | Column) -> Column:
    """Remove leading and trailing spaces and tabs, nothing else."""
    return F.regexp_replace(col_of(c), r"^[ \t]+|[ \t]+$", "")


def parse_iso_timestamp(c: str | Column) -> Column:
    """ISO date-time text to a UTC timestamp; text without a zone is UTC."""
    c = col_of(c)
    return F.when(c.rlike(ISO_DATETIME), F.try_to_timestamp(c))


def parse_kickoff(c: str | Column) -> Column:
    """A stored kickoff in any of its text forms to one UTC timestamp, else null."""
    c = col_of(c)
    return (
        F.when(c.rlike(ISO_DATETIME), F.try_to_timestamp(c))
        .when(c.rlike(US_DATETIME), F.try_to_timestamp(c, F.lit(US_PATTERN)))
    )


def parse_feed_timestamp(c: str | Column) -> Column:
    """A feed's ISO 8601 date or date-time to UTC; null when it does not parse."""
    c = F.regexp_replace(col_of(c), BASIC_DATETIME, "$1-$2-$3T$4:$5:$6")
    c = F.regexp_replace(c, BASIC_OFFSET, "$1$2:$3")
    return F.when(c.rlike(FEED_DATETIME), F.try_to_timestamp(c))


def parse_int_text(c: str | Column) -> Column:
    """Signed decimal text within the 32-bit range to an int, else null."""
    c = col_of(c)
    return F.when(c.rlike(INTEGER_TEXT), c.try_cast("int"))
