"""Physical plans stay JVM-side, read only what they need, and never funnel table-sized
input through a single partition."""

from __future__ import annotations

import pytest

from rowtide.plans import accounts, connectors, landed, members, topics
from tests.conftest import sf_dir

BATCH_JOBS = [
    members.current_members, members.members_as_of_time, members.member_history, members.apply_member_batch,
    members.member_noop_updates, members.member_orphan_changes, members.member_resurrections,
    members.member_late_changes, members.member_transactions, members.members_changed_between,
    members.live_members_by_hour, members.member_envelopes, members.member_tombstones,
    accounts.diff_account_snapshots, accounts.diff_all_snapshots, accounts.replicate_by_diff,
    accounts.request_violations, accounts.update_accounts, accounts.delete_accounts, accounts.sample_account_keys,
    accounts.remaining_request_keys, landed.count_landed, landed.preview_landed, landed.landed_versions,
    landed.dedupe_landed, landed.audit_landed_batches, connectors.connector_downtime,
    connectors.connector_transitions, connectors.connector_failures, topics.classify_messages,
    topics.parse_user_changes, topics.current_users, topics.current_team_owners, topics.sessions_with_user_as_of,
    topics.restore_user_before_images, topics.tombstone_pairing, topics.late_user_messages,
    topics.hot_keys_top_k, topics.compact_topic, topics.changes_per_table_hourly, topics.capture_lag_quantiles,
    topics.approx_hot_keys, topics.approx_keys_per_day, topics.current_contacts_from_landed,
]

# Jobs whose single-partition step works on a result bounded by construction: a global
# count, one row per snapshot, per micro-batch or per hour of the calendar.
BOUNDED_SINGLE_PARTITION = {"count_landed", "diff_all_snapshots", "live_members_by_hour", "landed_versions"}


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", BATCH_JOBS, ids=lambda f: f.__name__)
def test_plan_has_no_python_and_no_funnel(spark, job):
    plan = _plan(job(spark, sf_dir("sf0.001")))
    for marker in ("PythonUDF", "BatchEvalPython", "ArrowEvalPython", "InPandas"):
        assert marker not in plan
    if job.__name__ not in BOUNDED_SINGLE_PARTITION:
        assert "SinglePartition" not in plan


def test_filters_and_columns_reach_the_scan(spark):
    plan = _plan(members.members_as_of_time(spark, sf_dir("sf0.001")))
    assert "LessThanOrEqual(ts_ms," in plan and "received_at" not in plan
    plan = _plan(landed.landed_at_batch(spark, sf_dir("sf0.001")))
    assert "LessThanOrEqual(batch_id," in plan
    plan = _plan(topics.current_users(spark, sf_dir("sf0.001")))
    assert "EqualTo(topic,appdb.public.users)" in plan and "timestampType" not in plan


def test_top_k_is_limited_before_the_shuffle(spark):
    plan = _plan(topics.hot_keys_top_k(spark, sf_dir("sf0.001")))
    assert "WindowGroupLimit" in plan and "Partial" in plan
