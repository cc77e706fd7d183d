import pytest
from tablewright.plans.revenue import NATION_REVENUE_SQL, table_create_as

from .compare import assert_same


def test_nation_revenue_table(spark, root_small):
    n = assert_same(table_create_as(spark, root_small), NATION_REVENUE_SQL, root_small)
    assert n > 0
