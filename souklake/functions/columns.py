"""Column expressions shared by every job.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation and need no Python on the executors.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Layout of order times in order records.
ORDER_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
# The same layout as a full-match pattern; a bare cast would also accept a 'T'
# separator or single-digit fields.
ORDER_TIME_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\z"

# Price text conventions of the shop: '1 299,000 DT' is 1299.000 dinars.
CURRENCY_TOKEN = "DT"
DECIMAL_MARK = ","
MONEY_TYPE = "decimal(18,3)"
ON_ORDER_TEXT = "sur commande"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalize_sku(c: Column | str) -> Column:
    """Remove every U+0020 from a SKU; case, tabs and newlines stay."""
    return F.replace(_col(c), F.lit(" "), F.lit(""))


def price_text(c: Column | str, unicode_spaces: bool = False,
               currency: str = CURRENCY_TOKEN, decimal_mark: str = DECIMAL_MARK) -> Column:
    """Price text made castable: decimal mark to '.', currency token and spaces removed.

    The steps run in this order, so 'D T' is not a currency token. By default only
    U+0020 is removed; ``unicode_spaces`` removes every white-space and
    space-separator character (U+00A0, newlines, ...).
    """
    t = F.replace(_col(c), F.lit(decimal_mark), F.lit("."))
    t = F.replace(t, F.lit(currency), F.lit(""))
    if unicode_spaces:
        return F.regexp_replace(t, r"[\s\p{Z}]", "")
    return F.replace(t, F.lit(" "), F.lit(""))


def parse_price(c: Column | str, unicode_spaces: bool = False) -> Column:
    """Price text to DECIMAL(18,3); NULL when it is not a number.

    Exact decimals keep distributed sums independent of row order. The cast
    ignores surrounding control white space and rounds a fourth decimal.
    """
    return price_text(c, unicode_spaces).try_cast(MONEY_TYPE)


def is_on_order(c: Column | str) -> Column:
    """True when the price text announces an orderable item without price."""
    return F.lower(F.trim(_col(c))) == F.lit(ON_ORDER_TEXT)


def parse_order_time(c: Column | str) -> Column:
    """Order time text 'yyyy-MM-dd HH:mm:ss' to TIMESTAMP_NTZ, else NULL."""
    c = _col(c)
    return F.when(c.rlike(ORDER_TIME_PATTERN), c.try_cast("timestamp_ntz"))


def order_time_text(c: Column | str) -> Column:
    """Format a timestamp the way order records carry it."""
    return F.date_format(_col(c), ORDER_TIME_FORMAT)


def date_parts(c: Column | str) -> dict[str, Column]:
    """year, month and day of a date or timestamp as INT columns."""
    c = _col(c)
    return {"year": F.year(c), "month": F.month(c), "day": F.dayofmonth(c)}


def day_literal_parts(day: dt.date) -> dict[str, Column]:
    """year, month, day of a fixed run date as literals."""
    return {"year": F.lit(day.year), "month": F.lit(day.month), "day": F.lit(day.day)}


def hour_start(ts: Column | str) -> Column:
    """A timestamp without zone cut to its hour, whatever the session's time zone."""
    ts = _col(ts)
    return F.make_timestamp_ntz(F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.lit(0), F.lit(0))


def landing_time(day: Column | str, hour: Column | str) -> Column:
    """The start of a landing hour, from its date and hour of day."""
    day = _col(day)
    return F.make_timestamp_ntz(F.year(day), F.month(day), F.dayofmonth(day), _col(hour), F.lit(0), F.lit(0))


def ntz_lit(value: dt.datetime | str) -> Column:
    """A TIMESTAMP_NTZ literal, built from text so no time zone is involved."""
    text = value if isinstance(value, str) else value.isoformat(sep=" ")
    return F.lit(text).cast("timestamp_ntz")


def on_day(c: Column | str, day: dt.date) -> Column:
    """Range predicate ``day <= c < day + 1``, which Parquet scans can push down."""
    c = _col(c)
    start = dt.datetime.combine(day, dt.time())
    return (c >= ntz_lit(start)) & (c < ntz_lit(start + dt.timedelta(days=1)))


def on_days(c: Column | str, first: dt.date, last: dt.date) -> Column:
    """Range predicate for the days ``first..last`` inclusive."""
    c = _col(c)
    start = dt.datetime.combine(first, dt.time())
    end = dt.datetime.combine(last, dt.time()) + dt.timedelta(days=1)
    return (c >= ntz_lit(start)) & (c < ntz_lit(end))


def parts_equal_day(day: dt.date, prefix: str = "") -> Column:
    """Predicate on year/month/day columns; prunes partitions of stored tables."""
    return (
        (F.col(prefix + "year") == day.year)
        & (F.col(prefix + "month") == day.month)
        & (F.col(prefix + "day") == day.day)
    )


def as_date(value: str | dt.date) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(value)


def money_out(c: Column | str) -> Column:
    """Exact decimal money to DOUBLE for query output."""
    return _col(c).cast("double")


def time_in_last_hour(run_ts: Column, draw: Column) -> Column:
    """``run_ts - 1 h`` plus 0..3600 whole seconds, both ends included."""
    return F.timestamp_add("SECOND", F.pmod(draw, F.lit(3601)) - F.lit(3600), run_ts)


def trim_lower(c: Column | str) -> Column:
    return F.lower(F.trim(_col(c)))
