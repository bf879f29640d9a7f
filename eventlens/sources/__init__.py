"""Readers for the shop's raw logs, the message feed and the web access log,
and the sinks the jobs write to."""
