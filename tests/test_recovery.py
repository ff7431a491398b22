"""Tests that jobs that write tables produce the same rows when shuffle output is lost mid-run."""

import pytest

from fundloom.queries import loads
from tests.faults import assert_recovers_from_shuffle_loss


@pytest.mark.parametrize("job", [loads.keyed_upsert, loads.daily_refresh])
def test_job_recovers_from_shuffle_loss(spark, data_dir, job):
    assert_recovers_from_shuffle_loss(
        spark, lambda: job(spark, str(data_dir / "sf0.001"))
    )
