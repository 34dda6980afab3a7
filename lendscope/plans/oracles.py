"""Lookup of the reference SQL kept beside the jobs in `oracle_sql`."""

from __future__ import annotations

from lendscope.plans.oracle_sql import ORACLES


def oracle_queries() -> dict[str, str]:
    """Job name -> DuckDB SQL over views named after the input tables."""
    return dict(ORACLES)
