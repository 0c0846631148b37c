"""Reports over the polled status of capture connectors and their tasks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowtide.functions.messages import first_line
from rowtide.operators.keyed import KeyedOrder


def downtime_intervals(status: DataFrame) -> DataFrame:
    """Intervals in which a connector was not fully running.

    A poll time (distinct ``checked_at`` per connector) is down when any task reported a state
    other than RUNNING.  Runs of consecutive down polls are islands: a run starts where the
    previous poll was up, and a running count of starts numbers the runs.  The per-connector
    scans go through ``KeyedOrder``, so a connector with most of the polls is still split.
    """
    polls = status.groupBy("connector", "checked_at").agg(
        F.max((F.col("state") != "RUNNING").cast("int")).alias("_down"),
        F.collect_set(F.when(F.col("state") != "RUNNING", F.col("state"))).alias("_states"))
    ko = KeyedOrder(polls, ["connector"], ["checked_at"])
    polls = ko.neighbours(ko.df, ["_down", "checked_at"])
    start = (F.col("_down") == 1) & (F.coalesce(F.col("_prev._down"), F.lit(0)) == 0)
    polls = ko.running_sum(polls.withColumn("_start", start.cast("int")), "_start", "_run")
    down = polls.where(F.col("_down") == 1)
    return down.groupBy("connector", "_run").agg(
        F.min("checked_at").alias("down_from"),
        F.max(F.struct(F.col("checked_at"), F.col("_next.checked_at").alias("_next_at"))).alias("_last"),
        F.count(F.lit(1)).alias("polls"),
        F.array_join(F.array_sort(F.array_distinct(F.flatten(F.collect_list("_states")))), ",").alias("states"),
    ).select("connector", "down_from", F.col("_last._next_at").alias("up_at"), "polls", "states")


def state_changes(status: DataFrame) -> DataFrame:
    """Every state transition of every connector task; a task's first poll is not one.

    Polls recorded twice at one time keep the row with the least ``check_id``.
    """
    polls = status.groupBy("connector", "task_id", "checked_at").agg(
        F.min(F.struct("check_id", "state")).alias("_p")).select(
        "connector", "task_id", "checked_at", F.col("_p.state").alias("state"))
    ko = KeyedOrder(polls, ["connector", "task_id"], ["checked_at"])
    polls = ko.neighbours(ko.df, ["state"], nxt=None).withColumn("from_state", F.col("_prev.state"))
    return polls.where(F.col("from_state").isNotNull() & (F.col("from_state") != F.col("state"))).select(
        "connector", "task_id", F.col("checked_at").alias("changed_at"), "from_state",
        F.col("state").alias("to_state"))


def failure_traces(status: DataFrame) -> DataFrame:
    """Failures grouped by the first line of their trace: connectors, polls, first and last seen."""
    f = status.where((F.col("state") == "FAILED") & F.col("trace").isNotNull())
    return f.groupBy(first_line(F.col("trace")).alias("trace_head")).agg(
        F.countDistinct("connector").alias("connectors"), F.count(F.lit(1)).alias("polls"),
        F.min("checked_at").alias("first_seen"), F.max("checked_at").alias("last_seen"))
