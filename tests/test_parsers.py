"""Raw text parsers: padding, extra fields, short and malformed lines.

All lines here are made up for the tests.
"""

from __future__ import annotations

import pytest

from eventlens.plans import access, feed
from tests.helpers import rows, write_logs

T0 = 1772323202


@pytest.fixture()
def root(tmp_path):
    return str(tmp_path)


def _feed(*values, topic="user_behavior"):
    return {"feed_messages": [(topic, 0, i, None, v) for i, v in enumerate(values)]}


def test_feed_fields_are_stripped_and_extra_fields_ignored(spark, root):
    write_logs(spark, root, _feed(f" 7,\t42 ,3,pv ,{T0}", f"8,43,4,cart,{T0},extra",
                                  f"+9,44,5,pv,{T0}"))
    out = rows(feed.ingest_user_behavior(spark, root).select("kafka_offset", "user_id", "item_id",
                                                             "category_id", "behavior"))
    assert out == [(0, 7, 42, 3, "pv"), (1, 8, 43, 4, "cart"), (2, 9, 44, 5, "pv")]


def test_feed_rejections_and_reasons(spark, root):
    write_logs(spark, root, _feed("", "7,42,3,pv", f"7,x,3,pv,{T0}", f"7,42,3,pv,{T0}000",
                                  f"7,42,99999999999,pv,{T0}", f"7,42,3,pv,{T0}"))
    out = rows(feed.feed_quarantine(spark, root).select("kafka_offset", "reason"))
    assert out == [(0, "too_few_fields"), (1, "too_few_fields"), (2, "bad_number"),
                   (3, "bad_number"), (4, "bad_number")]
    assert feed.ingest_user_behavior(spark, root).count() == 1


def test_empty_transaction_id_stays_empty(spark, root):
    write_logs(spark, root, _feed(f"5,create,,{T0}", topic="orders"))
    assert rows(feed.ingest_orders(spark, root).select("tx_id")) == [("",)]


def _lines(*lines):
    return {"access_log_lines": [(i, "web-00/a.log", ln) for i, ln in enumerate(lines)]}


def test_access_log_layout_and_rejections(spark, root):
    write_logs(spark, root, _lines(
        "10.0.0.1 u1 - 01/03/2026:00:12:35 +0000 GET /p/1?q=A 200 99",
        "10.0.0.2 - - 30/02/2026:00:00:00 +0000 GET /p/2",
        "10.0.0.3 - - 2026-03-01T00:00:00 +0000 GET /p/3",
        "10.0.0.4 - - 01/03/2026:00:12:35",
        "",
        "10.0.0.5 -  - 01/03/2026:00:12:35 +0000 GET /p/5"))
    ok = access.ingest_access_log(spark, root).collect()
    assert [(r.line_id, r.user_id, r.method, r.url, int(r.ts.timestamp())) for r in ok] == \
        [(0, "u1", "GET", "/p/1?q=A", 1772323955)]
    bad = rows(access.access_log_quarantine(spark, root).select("line_id", "reason"))
    assert bad == [(1, "bad_time"), (2, "bad_time"), (3, "too_few_tokens"),
                   (4, "too_few_tokens"), (5, "bad_time")]


def test_text_files_feed_the_same_parsers(spark, tmp_path):
    from eventlens.sources import feed as feed_parser
    from eventlens.sources.sinks import write_labelled
    from eventlens.sources.text import as_messages, read_log_files

    folder = tmp_path / "orders"
    folder.mkdir()
    (folder / "a.csv").write_text(f"5,create,,{T0}\n6,pay,tx6,{T0 + 9}\nbroken\n")
    lines = read_log_files(spark, str(folder))
    assert lines.count() == 3 and lines.first().file_name.endswith("a.csv")
    msgs = as_messages(lines, "orders")
    assert rows(feed_parser.accepted(msgs, "orders").select("order_id", "tx_id")) == \
        [(5, ""), (6, "tx6")]
    assert rows(feed_parser.rejected(msgs).select("value", "reason")) == \
        [("broken", "too_few_fields")]
    out = str(tmp_path / "labelled")
    write_labelled(feed_parser.rejected(msgs), "orders_quarantine", out)
    assert rows(spark.read.parquet(out).select("label", "value")) == [("orders_quarantine", "broken")]


def test_strict_mode_fails_on_bad_input(spark, root):
    from eventlens.sources import feed as feed_parser
    from eventlens.sources.access_log import requests
    from eventlens.sources.tables import read_log

    write_logs(spark, root, {**_feed(f"7,42,3,pv,{T0}", "7,x"),
                             **_lines("10.0.0.4 - - 01/03/2026:00:12:35")})
    msgs = read_log(spark, root, "feed_messages")
    with pytest.raises(feed_parser.RejectedInput, match="too_few_fields"):
        feed_parser.accepted(msgs, "user_behavior", on_error="fail")
    assert feed_parser.accepted(msgs, "user_behavior").count() == 1
    with pytest.raises(feed_parser.RejectedInput, match="too_few_tokens"):
        requests(read_log(spark, root, "access_log_lines"), on_error="fail")
