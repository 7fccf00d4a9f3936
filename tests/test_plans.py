"""Plans read only what they need and push filters into the scan."""

import io
import re
from contextlib import redirect_stdout

import pytest

from orderflow.operators import views
from orderflow.plans import security
from orderflow.plans import views as view_jobs
from orderflow.sources.tables import read_table


def _plan(df) -> str:
    buf = io.StringIO()
    with redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def _read_schemas(plan: str) -> list[str]:
    return re.findall(r"ReadSchema: (struct<[^\n]*>)", plan)


def test_hidden_columns_are_never_read(spark, sf001):
    for df, hidden in [(view_jobs.product_catalog(spark, sf001), "cost_price"),
                       (view_jobs.fulfilment_orders(spark, sf001), "total_amount"),
                       (view_jobs.fulfilment_orders(spark, sf001), "card_id"),
                       (view_jobs.fulfilment_items(spark, sf001), "paid_price")]:
        schemas = _read_schemas(_plan(df))
        assert schemas and all(hidden not in s for s in schemas), (hidden, schemas)


def test_caller_filter_reaches_the_scan(spark, sf001):
    plan = _plan(views.own_customer(read_table(spark, sf001, "customers"), "someone"))
    assert "StringStartsWith(user_id,someone)" in plan


def test_log_filters_reach_the_scan(spark, sf001):
    plan = _plan(security.failed_logins(spark, sf001, "sa"))
    pushed = " ".join(re.findall(r"PushedFilters: \[([^\]]*)\]", plan))
    assert "EqualTo(action_id,LGIF)" in pushed and "EqualTo(server_principal_name,sa)" in pushed
    assert "statement" not in " ".join(_read_schemas(plan))
