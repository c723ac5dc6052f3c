"""Shipping lanes and the quality gate against plain SQL."""

from __future__ import annotations

import pytest
from compare import assert_matches_sql, duck
from conftest import data_dir

from emporium.plans import logistics, quality

CASES = [
    ("shipping_lanes", logistics.shipping_lanes_job, logistics.SHIPPING_LANES_SQL),
    ("quality_gate", quality.quality_gate_job, quality.QUALITY_GATE_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[x[0] for x in CASES])
def test_job_matches_sql(spark, folder, name, job, sql):
    src = data_dir(folder)
    assert_matches_sql(job(spark, src), duck(src), sql, f"{name}@{folder}")
