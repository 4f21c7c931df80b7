"""Built-in column expressions with the numeric and text rules of the warehouse.

Everything here is a JVM-side expression, so it stays inside whole-stage code
generation; nothing calls back into Python per row.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from tripmart.schemas import KEY_NULL_SENTINEL


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: str | Column) -> Column:
    """A double with NaN turned into null (NaN never survives a load)."""
    # ``nanvl`` names its input once.  A CASE names it twice, and nested ones made the code of a
    # staged row too long for the JVM's compiler, which then interpreted it.
    return F.nanvl(_col(c).cast("double"), F.lit(None).cast("double"))


def int_half_even(c: str | Column) -> Column:
    """A double code made int: rounded half to even first, NaN and null give null."""
    return F.bround(nan_to_null(_col(c).cast("double")), 0).cast("int")


def money(c: str | Column, precision: int = 10, scale: int = 2) -> Column:
    """A double as decimal(10,2), rounded half away from zero; overflow is an error."""
    value = nan_to_null(_col(c).cast("double"))
    # Spark makes a decimal from the double's text, which is slow.  A double that is the nearest one
    # to a whole number of hundredths is that number, so it needs no text.
    units = F.rint(value * 10 ** scale)
    whole = (F.abs(units) < 10.0 ** min(precision, 15)) & (units / 10 ** scale == value)
    exact = units.cast("long").cast(f"decimal({min(precision, 15)},0)") * F.lit(Decimal(1).scaleb(-scale))
    return F.when(whole, exact.cast(f"decimal({precision},{scale})")).otherwise(value.cast(f"decimal({precision},{scale})"))


def round_half_up(c: str | Column, places: int) -> Column:
    """Round a decimal or double half away from zero to ``places`` decimals."""
    return F.round(_col(c), places)


def ratio(num: str | Column, den: str | Column) -> Column:
    """num / den as a double; null when the denominator is zero or null."""
    return F.try_divide(_col(num).cast("double"), _col(den).cast("double"))


def wall_clock_micros(start: str | Column, end: str | Column) -> Column:
    """Microseconds from ``start`` to ``end`` on wall-clock (time-zone free) values."""
    return F.timestamp_diff("MICROSECOND", _col(start), _col(end))


def weekday_sunday0(d: str | Column) -> Column:
    """Day of week with Sunday = 0 ... Saturday = 6."""
    return (F.dayofweek(_col(d)) - 1).cast("int")


def weekday_monday0(d: str | Column) -> Column:
    """Day of week with Monday = 0 ... Sunday = 6."""
    return F.weekday(_col(d)).cast("int")


def timestamp_text(c: str | Column) -> Column:
    """A timestamp as ``yyyy-MM-dd HH:mm:ss``, with a fraction only when non-zero."""
    return _col(c).cast("string")


def surrogate_key(*cols: str | Column) -> Column:
    """Lower-case hex MD5 of the fields as text joined by '-', nulls as a sentinel."""
    parts = [F.coalesce(_col(c).cast("string"), F.lit(KEY_NULL_SENTINEL)) for c in cols]
    return F.md5(F.concat_ws("-", *parts))


def file_name(path: str | Column) -> Column:
    """The last path segment of a landing path."""
    return F.substring_index(_col(path), "/", -1)


def _file_stem(path: str | Column) -> Column:
    return F.regexp_replace(file_name(path), r"\.[^.]*$", "")


def file_month(path: str | Column) -> Column:
    """The month token of a landing file: the last '_' token of its name's stem."""
    return F.substring_index(_file_stem(path), "_", -1)


def file_fleet(path: str | Column) -> Column:
    """The fleet of a landing file: the first '_' token of its name."""
    return F.substring_index(file_name(path), "_", 1)


def mean_of(c: str | Column) -> Column:
    """Unrounded mean of the non-null values as a double; null over no values.

    The sum is exact (integer or decimal) and divided once, so the result does
    not depend on how rows are split across partitions.
    """
    c = _col(c)
    return F.try_divide(F.sum(c).cast("double"), F.count(c).cast("double"))


def _whole_quotient(num: Column, den: Column) -> Column:
    """``num / den`` without the fraction; a decimal quotient would be rounded to six places first."""
    return F.call_function("div", num, F.nullif(den, F.lit(0)))


def pct_half_up(num: str | Column, den: str | Column, places: int, precision: int = 10) -> Column:
    """Exact ``num / den x 100`` of non-negative integer counts, rounded half up.

    Integer arithmetic keeps the tie decision exact at any row count; the
    result is a decimal with ``places`` decimals, null when ``den`` is zero.
    """
    scale = 10 ** places
    n = _col(num).cast("decimal(38,0)")
    d = _col(den).cast("decimal(38,0)")
    scaled = _whole_quotient(n * (200 * scale) + d, d * 2)
    return F.when(d > 0, (scaled / scale).cast(f"decimal({precision},{places})"))


def cents(c: str | Column) -> Column:
    """A decimal(…,2) amount as an exact whole number of hundredths."""
    return (_col(c) * 100).cast("long")


def quotient_half_up(num: str | Column, den: str | Column, places: int, scale_by: int = 1) -> Column:
    """``num / den x scale_by`` for whole numbers, rounded half away from zero, exactly.

    Returns a double carrying the rounded decimal value; null when ``den`` is
    zero or null.  Integer arithmetic keeps ties exact (36.90 / 0.80 rounds to
    46.13, where a double quotient would land just below the tie).
    """
    n = _col(num).cast("decimal(38,0)")
    d = _col(den).cast("decimal(38,0)")
    k = scale_by * 10 ** places
    mag = _whole_quotient(F.abs(n) * (2 * k) + F.abs(d), F.abs(d) * 2)
    signed = F.when(F.signum(n) * F.signum(d) < 0, -mag).otherwise(mag)
    return F.when(d != 0, (signed.cast("decimal(38,0)") / 10 ** places).cast("double"))
