"""eventlens: e-commerce event analytics on Spark DataFrames.

Trending items and URLs over sliding windows, page views and unique visitors,
app-marketing counts, ad-click fraud caps, login-failure alerts, order payment
timeouts and payment/receipt reconciliation, as batch backfills over the raw
shop logs and as Structured Streaming jobs.

Layout:

* ``sources``   - typed readers for the raw logs, the message feed and the
                  web access log, plus sinks.
* ``functions`` - column expressions shared by every job (time, text, hashing).
* ``operators`` - reusable DataFrame operators: de-duplication, ordered scans,
                  sliding-window counts, top-N, caps, sequence patterns, joins.
* ``plans``     - the analytics jobs themselves, one function per report.
* ``streaming`` - the same jobs as Structured Streaming queries with
                  watermarks, state and checkpoints.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
