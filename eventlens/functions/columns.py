"""Time, text and hashing expressions.

Every time computation here works on epoch numbers and is independent of the
session time zone: days and hours are UTC and epoch-aligned.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400

# Visitor bitmap hash: fold the decimal digits of the user id with this seed,
# keeping the value below this many slots (2^29 bits, one hash).
SLOT_SEED = 61
SLOT_BITS = 1 << 29

# Largest epoch second accepted by the feed parsers (9999-12-31 23:59:59 UTC).
MAX_EPOCH_SECOND = 253402300799


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def floor_div(c: Column | str, n: int) -> Column:
    """Exact floor division of a bigint column by a positive constant."""
    c = _c(c)
    return ((c - F.pmod(c, F.lit(n))) / F.lit(n)).cast("long")


def to_ts(epoch_seconds: Column | str) -> Column:
    """Epoch seconds to a timestamp (an instant; no zone involved)."""
    return F.timestamp_seconds(_c(epoch_seconds))


def to_ts_millis(epoch_millis: Column | str) -> Column:
    return F.timestamp_millis(_c(epoch_millis))


def utc_day(epoch_seconds: Column | str) -> Column:
    """The UTC calendar date of an epoch second."""
    return F.date_from_unix_date(floor_div(epoch_seconds, SECONDS_PER_DAY).cast("int"))


def utc_text(epoch_seconds: Column | str) -> Column:
    """An epoch second as UTC text ``yyyy-MM-dd HH:mm:ss.S`` (tenths are 0)."""
    e = _c(epoch_seconds)
    sod = F.pmod(e, F.lit(SECONDS_PER_DAY))

    def two(x: Column) -> Column:
        return F.lpad(x.cast("string"), 2, "0")

    return F.concat(
        F.date_format(utc_day(e), "yyyy-MM-dd"), F.lit(" "),
        two(floor_div(sod, 3600)), F.lit(":"),
        two(floor_div(F.pmod(sod, F.lit(3600)), 60)), F.lit(":"),
        two(F.pmod(sod, F.lit(60))), F.lit(".0"),
    )


def is_page_view(behavior: Column | str = "behavior") -> Column:
    """``pv`` after removing leading and trailing blanks; case matters."""
    return F.trim(_c(behavior)) == F.lit("pv")


def strip_controls(c: Column | str) -> Column:
    """Remove leading and trailing characters up to U+0020 (blanks, tabs,
    line breaks and other control characters)."""
    return F.regexp_replace(_c(c), r"^[\x00-\x20]+|[\x00-\x20]+$", "")


def plain_integer(text: Column | str, type_name: str = "bigint",
                  lo: int | None = None, hi: int | None = None) -> Column:
    """Parse a plain, optionally signed decimal integer; NULL when the text is
    anything else or falls outside the type or ``[lo, hi]``."""
    t = _c(text)
    v = F.when(t.rlike(r"^[+-]?[0-9]+$"), t.try_cast(type_name))
    if lo is not None:
        v = F.when(v >= F.lit(lo), v)
    if hi is not None:
        v = F.when(v <= F.lit(hi), v)
    return v


def visitor_slot(user_id: Column | str, seed: int = SLOT_SEED, bits: int = SLOT_BITS) -> Column:
    """Slot of a user id in the visitor bitmap.

    Folds the characters of the decimal id left to right,
    ``h = (h * seed + code) mod bits`` from ``h = 0``. ``bits`` must be a power
    of two so that reducing at every step equals reducing once at the end.
    """
    if bits <= 0 or bits & (bits - 1):
        raise ValueError("bits must be a positive power of two")
    chars = F.split(_c(user_id).cast("string"), "")
    return F.aggregate(
        chars, F.lit(0).cast("long"),
        lambda h, ch: F.pmod(h * F.lit(seed) + F.ascii(ch), F.lit(bits)),
    )
