"""Analyses that come with a DuckDB statement, found by naming convention."""

from __future__ import annotations

from starlens.plans import (advanced, baskets, catalog, customers, exploration, extended, margins, runs, series, warehouse)
from starlens.streaming import jobs

MODULES = (exploration, advanced, extended, catalog, runs, jobs, warehouse, baskets, series, customers, margins)


def with_sql():
    """(name, function, sql) for every analysis whose module holds `<NAME>_SQL`."""
    out = []
    for module in MODULES:
        for attr in dir(module):
            if attr.endswith("_SQL") and not attr.startswith("_"):
                name = attr[:-4].lower()
                fn = getattr(module, name, None)
                if callable(fn):
                    out.append((name, fn, getattr(module, attr)))
    return out
