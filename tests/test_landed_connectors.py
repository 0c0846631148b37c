"""Landed-table and connector-status jobs against their plain-SQL statements."""

from __future__ import annotations

import pytest

from rowtide.plans import connectors as c
from rowtide.plans import landed as l
from tests.conftest import assert_matches_sql, sf_dir

CASES = [
    (l.count_landed, l.COUNT_SQL),
    (l.preview_landed, l.PREVIEW_SQL),
    (l.inspect_landed, l.INSPECT_SQL),
    (l.landed_at_batch, l.TABLE_AT_BATCH_SQL),
    (l.landed_versions, l.TABLE_VERSIONS_SQL),
    (l.dedupe_landed, l.DEDUPE_LANDED_SQL),
    (l.audit_landed_batches, l.BATCH_AUDIT_SQL),
    (c.connector_downtime, c.DOWNTIME_SQL),
    (c.connector_transitions, c.STATE_CHANGES_SQL),
    (c.connector_failures, c.FAILED_TRACES_SQL),
]


@pytest.mark.parametrize("data", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[x[0].__name__ for x in CASES])
def test_job_matches_sql(spark, job, sql, data):
    d = sf_dir(data)
    assert_matches_sql(job(spark, d), sql, d)
