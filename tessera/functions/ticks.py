"""Column expressions for tick lines ``yyyyMMdd:HH:mm:ss.ffffff,price,units``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tessera.functions.patterns import DECIMAL, TICK_LINE, TICK_TS


def strip_cr(line: Column) -> Column:
    """Remove one trailing carriage return; NULL stays NULL."""
    return F.when(line.endswith("\r"), line.substr(F.lit(1), F.length(line) - 1)).otherwise(line)


def field(line: Column, i: int) -> Column:
    """The i-th (1-based) comma-separated field, NULL when absent."""
    return F.try_element_at(F.split(line, ",", -1), F.lit(i))


def parse_decimal(text: Column) -> Column:
    """A plain decimal number as double; NULL for anything else."""
    return F.when(text.rlike(DECIMAL), text.try_cast("double"))


def parse_tick_ts(text: Column) -> Column:
    """Parse ``yyyyMMdd:HH:mm:ss.fraction`` to timestamp_ntz.

    The fraction is cut to 6 digits.  A field that does not match, or names a
    time that does not exist (month 13, Feb 30, hour 25, second 60), gives
    NULL.  One pattern test checks the shape; the parts are then fixed-width
    substrings.  The result does not depend on the session time zone.
    """
    def part(pos: int, n: int) -> Column:
        return F.substring(text, pos, n).cast("int")

    frac = F.rpad(F.substring(text, 19, 6), 6, "0")
    seconds = F.concat(F.substring(text, 16, 2), F.lit("."), frac).try_cast("decimal(8,6)")
    ts = F.try_make_timestamp_ntz(part(1, 4), part(5, 2), part(7, 2), part(10, 2), part(13, 2), seconds)
    return F.when(text.rlike(TICK_TS) & (part(16, 2) < 60), ts)


def is_well_formed(line: Column) -> Column:
    """True when the line matches the tick pattern and both numbers parse."""
    return (line.isNotNull() & line.rlike(TICK_LINE)
            & parse_decimal(field(line, 2)).isNotNull()
            & parse_decimal(field(line, 3)).isNotNull())


def format_tick_ts(ts: Column) -> Column:
    """Render a timestamp as ``yyyyMMdd:HH:mm:ss.ffffff``."""
    return F.date_format(ts, "yyyyMMdd:HH:mm:ss.SSSSSS")


def format_units(units: Column) -> Column:
    """Render units without trailing zeros, as an integer when whole."""
    text = units.cast("decimal(38,10)").cast("string")
    return F.regexp_replace(F.regexp_replace(text, r"(\.[0-9]*[1-9])0+$", "$1"), r"\.0+$", "")


def format_price(price: Column) -> Column:
    """Render a price with exactly two decimals."""
    return F.format_string("%.2f", price)
