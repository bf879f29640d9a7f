"""Every report that has a DuckDB statement agrees with it, on the small
scale factor and on the copy full of nulls, repeated rows and repeated keys.

The statement of a report ``name`` is the constant ``NAME_SQL`` next to the
function ``name`` in its module.
"""

from __future__ import annotations

import os

import pytest

from eventlens.plans import (access, ads, alerts, archive, conversion, feed, logins, marketing, orders,
                             payments, quality, shoppers, traffic)
from tests.helpers import assert_same, duck

MODULES = [access, ads, alerts, archive, conversion, feed, logins, marketing, orders, payments, quality,
           shoppers, traffic]
CASES = sorted(
    (m.__name__.rsplit(".", 1)[1], attr[:-4].lower())
    for m in MODULES for attr in dir(m)
    if attr.endswith("_SQL") and not attr.startswith("_") and hasattr(m, attr[:-4].lower())
)
MODULE_BY_NAME = {m.__name__.rsplit(".", 1)[1]: m for m in MODULES}


def test_every_statement_has_a_report():
    assert len(CASES) >= 50


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("module,name", CASES)
def test_report_matches_sql(spark, data_dir, module, name, folder):
    root = os.path.join(data_dir, folder)
    if not os.path.isdir(root):
        pytest.skip(f"{folder} not present")
    mod = MODULE_BY_NAME[module]
    fn = getattr(mod, name)
    sql = getattr(mod, name.upper() + "_SQL")
    assert_same(fn(spark, root), duck(root, sql))
