"""Test that the duplicate detection jobs match an all-pairs comparison in SQL."""

from __future__ import annotations

import pytest

from starload.llm import jobs
from starload.statements import statement
from tests.comparing import assert_matches_sql


@pytest.mark.parametrize("job", [jobs.document_duplicates, jobs.embedding_duplicates])
def test_job_matches_reference_sql_on_sample_tables(spark, medium_dir, job):
    assert_matches_sql(job(spark, medium_dir), statement(job.__name__), medium_dir)
