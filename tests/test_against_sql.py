"""Every query with reference SQL returns exactly what the SQL returns, on the sample and the odd extracts."""

import pytest

from retail_kpis import jobs
from retail_kpis.oracles import ORACLES, ORDERED
from tests.compare import assert_same


@pytest.mark.parametrize("name", sorted(ORACLES))
def test_sample_extract(spark, sf001, name):
    assert_same(getattr(jobs, name)(spark, sf001), sf001, ORACLES[name], ordered=name in ORDERED)


@pytest.mark.parametrize("name", sorted(ORACLES))
def test_odd_extract(spark, odd, name):
    assert_same(getattr(jobs, name)(spark, odd), odd, ORACLES[name], ordered=name in ORDERED)
