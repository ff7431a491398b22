"""Check that operators that shuffle return the same rows when shuffle output is lost mid-job."""

import pytest

import corpus_pipeline
from fundloom.llm import queries
from tests.faults import assert_recovers_from_shuffle_loss

JOBS = [
    corpus_pipeline.run,
    queries.line_dedup,
    queries.exact_top_k,
    queries.token_files,
    queries.personal_data,
]


@pytest.mark.parametrize("job", JOBS)
def test_job_recovers_from_shuffle_loss(spark, data_dir, job):
    assert_recovers_from_shuffle_loss(
        spark, lambda: job(spark, str(data_dir / "sf0.001"))
    )
