"""The dimension load, and how jobs read the decoded change topic."""

import duckdb

from tidemart.plans import orders


def test_jobs_read_only_their_own_changes(spark, data_dir):
    plan = orders.orders_typed(spark, data_dir)._jdf.queryExecution().simpleString()
    assert "= orders)]" in plan.split("PartitionFilters: ")[1].split("\n")[0]
