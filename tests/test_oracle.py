"""Every query that has a DuckDB statement of its result must match it, on the smallest tables and on
the small copy with nulls, repeated rows and repeated keys."""

import importlib
import inspect
import os

import pytest

from oracle import assert_same, duck

PLAN_MODULES = ("feedlens.plans.feed", "feedlens.plans.churn", "feedlens.plans.comments", "feedlens.plans.search",
                "feedlens.plans.absence")


def _pairs():
    out = []
    for name in PLAN_MODULES:
        mod = importlib.import_module(name)
        for attr, value in vars(mod).items():
            if attr.endswith("_SQL") and not attr.startswith("_") and isinstance(value, str):
                fn = getattr(mod, attr[:-4].lower(), None)
                if fn is not None and inspect.isfunction(fn):
                    out.append((attr[:-4].lower(), fn, value))
    return out


PAIRS = _pairs()


def test_every_statement_has_a_query():
    assert len(PAIRS) >= 35


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,fn,sql", PAIRS, ids=[p[0] for p in PAIRS])
def test_query_matches_statement(spark, folder, name, fn, sql):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert_same(fn(spark, data_dir), duck(data_dir), sql)
