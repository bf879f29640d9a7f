"""Parsing raw web-server access-log lines.

Layout: ``ip user - dd/MM/yyyy:HH:mm:ss +0000 METHOD url [status bytes]``,
fields split by single blanks, so a doubled blank yields an empty token.
Tokens 0, 1, 3, 5 and 6 are kept (each stripped of leading and trailing
characters up to U+0020); the time is read as UTC whatever the zone token
says, and tokens 2, 4 and any after 6 are ignored. A line is rejected when it
has fewer than 7 tokens (``too_few_tokens``) or its time is not a real
calendar time in exactly that layout (``bad_time``): 30 February, a one-digit
day or another time layout are all rejected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.functions.columns import strip_controls
from eventlens.sources.feed import fail_on_rejects

TOO_FEW_TOKENS, BAD_TIME = "too_few_tokens", "bad_time"
TIME_LAYOUT = "dd/MM/yyyy:HH:mm:ss"
TIME_SHAPE = r"^[0-9]{2}/[0-9]{2}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2}$"


def epoch_of(text: Column, tz: str = "UTC") -> Column:
    """Epoch seconds of a ``dd/MM/yyyy:HH:mm:ss`` time in the zone ``tz``, NULL if invalid.

    An explicit ``+0000`` offset is appended so that the session time zone
    plays no part; the reading is then moved to its own zone.
    """
    parsed = F.try_to_timestamp(F.concat(text, F.lit(" +0000")), F.lit(TIME_LAYOUT + " Z"))
    if tz != "UTC":
        parsed = F.to_utc_timestamp(parsed, tz)
    return F.when(text.rlike(TIME_SHAPE), F.unix_seconds(parsed))


def parse_lines(lines: DataFrame, tz: str = "UTC") -> DataFrame:
    """Add ``ip, user_id, t (epoch seconds), method, url`` and ``reason``
    (NULL for accepted lines) to distinct access-log lines, whose times are in
    the zone ``tz``."""
    tokens = F.split(F.col("line"), " ", -1)
    tok = [strip_controls(F.get(tokens, i)) for i in range(7)]
    t = epoch_of(tok[3], tz)
    reason = (F.when(F.size(tokens) < 7, F.lit(TOO_FEW_TOKENS))
              .when(t.isNull(), F.lit(BAD_TIME)))
    return lines.select("*", tok[0].alias("ip"), tok[1].alias("user_id"), t.alias("t"),
                        tok[5].alias("method"), tok[6].alias("url"), reason.alias("reason"))


REQUEST_COLUMNS = ("ip", "user_id", "t", "method", "url")


def requests(raw: DataFrame, columns: tuple[str, ...] = REQUEST_COLUMNS,
             on_error: str = "quarantine", tz: str = "UTC") -> DataFrame:
    """Accepted requests, one per distinct line: ``line_id`` and ``columns``.
    With ``on_error="fail"`` any unparsable line raises ``RejectedInput``.

    Lines are parsed before de-duplication: a repeated line parses the same
    way, so de-duplicating the few parsed fields is exact and shuffles far
    less than the raw text, whose URLs can be thousands of characters long.
    """
    if on_error not in ("quarantine", "fail"):
        raise ValueError("on_error must be 'quarantine' or 'fail'")
    parsed = parse_lines(raw, tz)
    if on_error == "fail":
        fail_on_rejects(parsed.where(F.col("reason").isNotNull()), "access log")
    ok = parsed.where(F.col("reason").isNull())
    return ok.select("line_id", *columns).distinct()


def rejected_lines(raw: DataFrame) -> DataFrame:
    """Distinct lines that cannot be parsed, unchanged, with the reason."""
    bad = parse_lines(raw).where(F.col("reason").isNotNull())
    return bad.select("line_id", "file_name", "line", "reason").distinct()
