"""Column expressions for questionnaire text.

Answers arrive as free text.  The audit compares text with configured
literals ignoring case and trailing spaces, converts score and yes/no text
to integers, and fails loudly on text it cannot convert rather than
silently dropping it, unless asked to be lenient.  All helpers are built-in Spark expressions, so they
stay inside whole-stage code generation.
"""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

# Integer text: optional sign and decimal digits, spaces around allowed.
INTEGER_TEXT = r"\A *[+-]?[0-9]+ *\z"


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def fold(c: ColumnOrName) -> Column:
    """Lower-case text with trailing spaces removed; leading spaces stay."""
    return F.lower(F.rtrim(_col(c)))


def text_match_folded(c: ColumnOrName, literal: str) -> Column:
    """True where the text equals ``literal`` ignoring case and trailing spaces."""
    return fold(c) == F.lit(literal.lower().rstrip(" "))


def text_to_int(c: ColumnOrName, what: str = "answer", lenient: bool = False) -> Column:
    """Integer value of text: blank is 0, integer text its value, NULL NULL.

    Any other text, and a number too large for an int, raises an error that fails
    the query, naming the text; with ``lenient`` it gives NULL instead.
    """
    c = _col(c)
    value = (F.when(c.isNull(), F.lit(None).cast("int"))
             .when(F.trim(c) == "", F.lit(0))
             .when(c.rlike(INTEGER_TEXT), F.trim(c).try_cast("int") if lenient else F.trim(c).cast("int")))
    if not lenient:
        value = value.otherwise(F.raise_error(
            F.concat(F.lit(f"{what} is not integer text: '"), c, F.lit("'"))))
    return value.cast("int")


def decode_yes_no(c: ColumnOrName, what: str = "answer", lenient: bool = False) -> Column:
    """'yes' is 1 and 'no' 0 (ignoring case and trailing spaces), else as :func:`text_to_int`."""
    c = _col(c)
    f = fold(c)
    return (F.when(f == "yes", F.lit(1))
            .when(f == "no", F.lit(0))
            .otherwise(text_to_int(c, what, lenient))
            .cast("int"))


def band_flag(value: ColumnOrName, lo: int, hi: int) -> Column:
    """1 inside ``[lo, hi]``, 0 outside, NULL for NULL."""
    v = _col(value)
    return F.when(v.isNull(), F.lit(None).cast("int")).otherwise(
        v.between(lo, hi).cast("int"))


def recode_sentinel(c: ColumnOrName, old: int, new: int) -> Column:
    """Replace the sentinel ``old`` by ``new``; other values and NULL pass."""
    c = _col(c)
    return F.when(c == old, F.lit(new)).otherwise(c).cast("int")


def timestamp_to_date(c: ColumnOrName) -> Column:
    """Calendar date of a timestamp without zone, no shift."""
    return F.to_date(_col(c))


def date_add_days(c: ColumnOrName, days: int) -> Column:
    """Date ``days`` after (or before, when negative) the date of ``c``."""
    return F.date_add(F.to_date(_col(c)), days)


def day_start(d: ColumnOrName, days: int = 0) -> Column:
    """Midnight starting the day ``days`` after date ``d``, as timestamp_ntz."""
    return F.date_add(_col(d), days).cast("timestamp_ntz")


def concat_strict(*cols: ColumnOrName) -> Column:
    """Concatenation in which any NULL part makes the result NULL."""
    return F.concat(*[_col(c) for c in cols])


def row_total(cols: list[ColumnOrName]) -> Column:
    """Sum of several int columns across one row."""
    return reduce(add, [_col(c) for c in cols])


def zero_or_null(c: ColumnOrName) -> Column:
    """True where the value is 0 or NULL."""
    return F.coalesce(_col(c), F.lit(0)) == 0


def is_true(c: ColumnOrName) -> Column:
    """0/1 form of a condition: unknown (NULL) counts as false."""
    return F.when(_col(c), F.lit(1)).otherwise(F.lit(0))


def elapsed_seconds(later: ColumnOrName, earlier: ColumnOrName) -> Column:
    """Seconds between two timestamps without zone, fractions included, in any session time zone."""
    gap = _col(later) - _col(earlier)
    parts = zip(("DAY", "HOUR", "MINUTE", "SECOND"), (86400, 3600, 60, 1))
    return reduce(add, [F.extract(F.lit(unit), gap).cast("decimal(20,6)") * seconds for unit, seconds in parts])
