"""Tests that retrying tasks that fail partway through does not change a job's result."""

import pytest
from pyspark import TaskContext
from fleetlife.operators.lifetimes import lifetime_summary
from fleetlife.operators.rolling import latest_features
from fleetlife.queries.catalog import Catalog
from tests.support import assert_same_rows


@pytest.mark.parametrize("job", [latest_features, lifetime_summary])
def test_result_is_unchanged_when_every_scan_task_fails_once(spark, tiny_tables, job):
    def fail_on_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("failed on purpose")

    train_cycles = Catalog(spark, tiny_tables)["train_cycles"]
    assert_same_rows(
        job(train_cycles.mapInArrow(fail_on_first_attempt, train_cycles.schema)),
        job(train_cycles),
    )
