"""Late rows per log, on rows written by hand."""

from __future__ import annotations

from eventlens.plans.quality import late_row_report
from tests.helpers import rows, write_logs


def test_late_rows_of_each_log(spark, tmp_path):
    far = 1 << 16  # another block of arrival numbers
    root = write_logs(spark, str(tmp_path), {
        "order_log": [(1, 7, "create", "", 100), (2, 7, "pay", "x", 90), (2, 7, "pay", "x", 90), (far + 3, 8, "create", "", 99)],
        "login_log": [(1, 1, "", "fail", 50), (2, 1, "", "fail", 45), (3, 1, "", "fail", 44)],
        "marketing_log": [(1, "u", "CLICK", "web", 2500), (2, "u", "CLICK", "web", 1000)],
    })
    assert rows(late_row_report(spark, root)) == [
        ("ad_click_log", 0, 0, 0.0), ("behavior_log", 0, 0, 0.0), ("login_log", 3, 1, 6.0),
        ("marketing_log", 2, 1, 1.5), ("order_log", 3, 2, 10.0), ("receipt_log", 0, 0, 0.0)]
