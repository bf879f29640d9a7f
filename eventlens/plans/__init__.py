"""The analytics jobs. Each report has a DataFrame-level function, reusable on
any source with the right columns, and a function of ``(spark, root)`` that
runs it over the logs stored under ``root``."""
