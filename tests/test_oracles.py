"""Every checkable job equals its reference SQL, value for value, on the sf0.01 and odd tables."""

from __future__ import annotations

import os

import pytest

from compare import compare, duck
from lendscope.plans import models, tables
from lendscope.plans.oracle_sql import ORACLES
from lendscope.streaming import jobs


def _job(name):
    for mod in (tables, models, jobs):
        if hasattr(mod, name):
            return getattr(mod, name)
    raise KeyError(name)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(ORACLES))
def test_job_matches_reference_sql(spark, data_root, folder, name):
    d = os.path.join(data_root, folder)
    problems = compare(_job(name)(spark, d), duck(d), ORACLES[name], rel=0.0)
    assert not problems, "\n".join(problems)
