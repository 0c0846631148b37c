"""Jobs over the histories of two captured tables at once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.functions.messages import TEAMS_ROW, USERS_ROW
from rowtide.operators import envelope, overlap
from rowtide.plans.topics import LABELLED_CTE, TEAMS, USERS, _sql_int
from rowtide.session import stored
from rowtide.sources.tables import read_table, spread

TEAM_OWNER_HISTORY_SQL = "WITH " + LABELLED_CTE.rstrip() + f""",
m AS (SELECT topic, "offset", label, e->>'$.op' AS op, CASE WHEN label = 'flat' THEN js ELSE e->'$.after' END AS row,
             CASE label WHEN 'tombstone' THEN {_sql_int("TRY(decode(key)::JSON)", "$.id")}
                        WHEN 'flat' THEN {_sql_int("js", "$.id")}
                        ELSE CASE WHEN e->>'$.op' = 'd' THEN {_sql_int("e", "$.before.id")}
                                  ELSE {_sql_int("e", "$.after.id")} END END AS id, {_sql_int("e", "$.source.lsn")} AS lsn
      FROM msgs WHERE label <> 'invalid' AND topic IN ('{USERS}', '{TEAMS}')),
f AS (SELECT *, coalesce(lsn, last_value(lsn IGNORE NULLS) OVER (PARTITION BY topic, id ORDER BY "offset"
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), -9223372036854775808) AS p FROM m),
h AS (SELECT topic, id, p, row, label = 'flat' OR (label IN ('envelope', 'wrapped') AND op <> 'd') AS live
      FROM f QUALIFY row_number() OVER (PARTITION BY topic, id, p ORDER BY "offset" DESC) = 1),
i AS (SELECT *, lead(p) OVER (PARTITION BY topic, id ORDER BY p) AS q FROM h),
teams AS (SELECT id, p, q, row->>'$.name' AS name, {_sql_int("row", "$.owner_id")} AS owner FROM i WHERE topic = '{TEAMS}' AND live),
u AS (SELECT id, p, q, live, row->>'$.name' AS name FROM i WHERE topic = '{USERS}'),
x AS (SELECT id, p, q, name, owner, p AS a FROM teams UNION
      SELECT o.id, o.p, o.q, o.name, o.owner, u.p FROM teams o JOIN u ON u.id = o.owner AND u.p > o.p AND (o.q IS NULL OR u.p < o.q)),
s AS (SELECT x.id, x.a, coalesce(lead(x.a) OVER (PARTITION BY x.id, x.p ORDER BY x.a), x.q) AS b, x.name, x.owner,
             CASE WHEN u.live THEN u.name END AS owner_name
      FROM x LEFT JOIN u ON u.id = x.owner AND u.p <= x.a AND (u.q IS NULL OR x.a < u.q)),
g AS (SELECT *, coalesce(lag(b) OVER w = a AND lag(name) OVER w IS NOT DISTINCT FROM name AND lag(owner) OVER w IS NOT DISTINCT
                         FROM owner AND lag(owner_name) OVER w IS NOT DISTINCT FROM owner_name, false) AS same
      FROM s WINDOW w AS (PARTITION BY id ORDER BY a)),
r AS (SELECT *, sum(CASE WHEN same THEN 0 ELSE 1 END) OVER (PARTITION BY id ORDER BY a) AS run FROM g)
SELECT id AS team_id, nullif(min(a), -9223372036854775808) AS from_lsn, arg_max(struct_pack(b := b), a).b AS to_lsn,
       any_value(name) AS team_name, any_value(owner) AS owner_id, any_value(owner_name) AS owner_name
FROM r GROUP BY id, run
"""


def _periods(spark: SparkSession, data_dir: str, topic: str, row_ddl: str, cols: list[str],
             ids: DataFrame | None = None) -> DataFrame:
    """The periods of the rows behind ``topic``, of those in ``ids`` if given, worked out once and stored."""
    records = read_table(spark, data_dir, "topic_records").where(F.col("topic") == topic)
    messages = envelope.valid(envelope.parse_topic(spread(records), row_ddl)).select(
        "id", "offset", "shape", "op", "lsn", "after")
    if ids is not None:
        messages = messages.join(ids, "id", "left_semi")
    hot = envelope.hot_message_keys(records)
    placed = envelope.with_effective_lsn(messages, hot=hot)
    return stored(overlap.message_periods(placed, envelope.is_live_message(), cols, hot=hot), "periods")


def team_owner_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Who owned each team, and under which name, at every point of the log.

    One row per team and longest run of log positions over which its name, its owner and the owner's
    name stay the same.  ``from_lsn`` is null for a run that begins before every position, ``to_lsn`` for
    one that lasts.  The owner's name is null while there is no such user.
    """
    teams = _periods(spark, data_dir, TEAMS, TEAMS_ROW, ["name", "owner_id"]).where("live").select(
        F.col("id").alias("team_id"), F.col("name").alias("team_name"), "owner_id", "from_lsn", "to_lsn")
    owners = teams.select(F.col("owner_id").alias("id")).distinct()
    users = _periods(spark, data_dir, USERS, USERS_ROW, ["name"], owners).select(
        F.col("id").alias("owner_id"), F.when(F.col("live"), F.col("name")).alias("owner_name"), "from_lsn", "to_lsn")
    # The periods of a user cover every position, so only owners that were never seen are left over.
    unknown = teams.join(users.select("owner_id").distinct(), "owner_id", "left_anti").withColumn(
        "owner_name", F.lit(None).cast("string"))
    periods = stored(overlap.overlap_join(teams, users, ["owner_id"]).unionByName(unknown), "owned")
    runs = overlap.merge_runs(periods, "team_id", ["team_name", "owner_id", "owner_name"])
    return runs.select("team_id", F.nullif("from_lsn", F.lit(envelope.LOWEST_LSN)).alias("from_lsn"), "to_lsn", "team_name",
                       "owner_id", "owner_name")
