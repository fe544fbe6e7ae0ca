"""Look up a query's job function by name across the plan modules."""

from __future__ import annotations

from pricelens.plans import (catalog, compare, corrections, discovery, fetches, history, integrity, loads, pages,
                             updates)
from pricelens.streaming import jobs as streaming

MODULES = [compare, history, catalog, loads, discovery, pages, integrity, streaming, fetches, corrections, updates]


def job(name: str):
    for module in MODULES:
        found = getattr(module, f"{name}_job", None)
        if found is not None:
            return found
    raise KeyError(name)
