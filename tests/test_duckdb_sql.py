"""Every query with DuckDB SQL returns exactly what the SQL returns (as a multiset),
on the odd-rows tables and on the sf0.01 tables."""

import pytest

from riverbed.plans import (
    app_logs,
    behavior_store,
    clickstream,
    enrichment,
    event_time,
    orders_cdc,
    polls,
    stations,
    text_jobs,
    triggers,
    typed_sql,
    warehouse,
)
from tests.compare import assert_same, duck_connection

MODULES = [app_logs, behavior_store, clickstream, enrichment, event_time, orders_cdc, polls, stations, text_jobs, triggers, typed_sql, warehouse]


def _cases():
    for mod in MODULES:
        for attr in sorted(dir(mod)):
            if attr.isupper() and attr.endswith("_SQL"):
                name = attr[: -len("_SQL")].lower()
                if hasattr(mod, name):
                    yield pytest.param(mod, name, attr, id=f"{mod.__name__.rsplit('.', 1)[-1]}.{name}")


CASES = list(_cases())
_connections = {}


def _con(root):
    if root not in _connections:
        _connections[root] = duck_connection(root)
    return _connections[root]


def test_every_query_with_sql_is_covered():
    assert len(CASES) >= 60


@pytest.mark.parametrize("mod,name,attr", CASES)
def test_odd_rows(spark, odd_root, mod, name, attr):
    assert_same(getattr(mod, name)(spark, odd_root), _con(odd_root), getattr(mod, attr))


@pytest.mark.parametrize("mod,name,attr", CASES)
def test_small_scale(spark, small_root, mod, name, attr):
    assert_same(getattr(mod, name)(spark, small_root), _con(small_root), getattr(mod, attr))


@pytest.mark.parametrize("root_name", ["odd", "sf0.01"])
def test_order_line_enrich_without_load_stamp(spark, root_name):
    from tests.conftest import data_root

    root = data_root(root_name)
    cols = [c for c in warehouse.ENRICHED_COLUMNS if c != "dt_etl_created"]
    df = warehouse.order_line_enrich(spark, root)
    assert assert_same(df, _con(root), warehouse.ORDER_LINE_ENRICH_STABLE_SQL, cols) > 0
    stamps = {r.dt_etl_created for r in df.select("dt_etl_created").distinct().collect()}
    assert len(stamps) == 1 and len(next(iter(stamps))) == 19
