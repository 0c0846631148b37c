"""Topic jobs against plain-SQL statements and brute-force replays of the ordering rules."""

from __future__ import annotations

import pytest

from rowtide.plans import topics as t
from tests.conftest import assert_matches_sql, sf_dir

CASES = [
    (t.classify_messages, t.CLASSIFY_SQL),
    (t.duplicate_messages, t.DUPLICATES_SQL),
    (t.hot_keys_top_k, t.HOT_KEYS_SQL),
    (t.compact_topic, t.COMPACT_SQL),
    (t.parse_user_changes, t.PARSE_USER_CHANGES_SQL),
    (t.quarantine_invalid, t.QUARANTINE_SQL),
    (t.unwrap_users, t.UNWRAP_SQL),
    (t.include_listed_tables, t.INCLUDE_TABLES_SQL),
    (t.tombstone_pairing, t.TOMBSTONE_PAIRING_SQL),
    (t.late_user_messages, t.LATE_MESSAGES_SQL),
    (t.changes_per_table_hourly, t.CHANGES_PER_TABLE_HOURLY_SQL),
    (t.capture_lag_stats, t.CAPTURE_LAG_STATS_SQL),
    (t.current_users, t.CURRENT_STATE_FROM_TOPIC_SQL),
    (t.evolve_users_schema, t.EVOLVE_SCHEMA_SQL),
    (t.schema_drift, t.SCHEMA_DRIFT_SQL),
    (t.current_team_owners, t.CURRENT_TEAM_OWNERS_SQL),
    (t.current_contacts_from_landed, t.CURRENT_CONTACTS_SQL),
    (t.sessions_with_user_as_of, t.SESSIONS_AS_OF_SQL),
    (t.restore_user_before_images, t.RESTORE_BEFORE_SQL),
]


@pytest.mark.parametrize("data", ["sf0.001", "sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[x[0].__name__ for x in CASES])
def test_job_matches_sql(spark, job, sql, data):
    d = sf_dir(data)
    assert_matches_sql(job(spark, d), sql, d)


@pytest.mark.parametrize("data", ["sf0.001", "odd"])
def test_replay_keeps_every_message_as_text(spark, data):
    d = sf_dir(data)
    raw = {(r.topic, r.partition, r.offset): r for r in spark.read.parquet(f"{d}/topic_records.parquet").collect()}
    got = t.replay_topic(spark, d).collect()
    assert len(got) == len(raw)
    for r in got:
        src = raw[(r.topic, r.partition, r.offset)]
        assert r.timestamp == src.timestamp
        for text, b in ((r.key, src.key), (r.value, src.value)):
            if b is None:
                assert text is None
            else:
                try:
                    assert text == bytes(b).decode("utf-8")
                except UnicodeDecodeError:
                    assert text is not None
