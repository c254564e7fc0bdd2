"""Software delivery metrics that link tickets, commits and deploys."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lanewise.functions.clock import millis_between
from lanewise.operators.dimensions import is_type, with_required_payload_fields
from lanewise.operators.filters import filter_lookback
from lanewise.operators.skew import many_to_many_join
from lanewise.operators.temporal import first_occurrence, next_occurrence
from lanewise.operators.tickets import has_status, filter_nonempty_ticket_ids

RECENT_COMMIT_WINDOW = timedelta(days=7)


def commits_join_tickets(
    commits: DataFrame,
    tickets: DataFrame,
    now: datetime,
    lookback: timedelta = RECENT_COMMIT_WINDOW,
) -> DataFrame:
    """Join each recent commit to every transition of the ticket it references."""
    recent = filter_nonempty_ticket_ids(
        filter_lookback(commits, "commit_ts", lookback, now)
    )
    transitions = filter_nonempty_ticket_ids(tickets).select(
        "ticket_id", F.col("ts_event").alias("ticket_ts")
    )
    joined = many_to_many_join(
        recent.select("ticket_id", "commit_ts", "commit_sha", "author"),
        transitions,
        ["ticket_id"],
    )
    return joined.select("commit_ts", "ticket_ts", "ticket_id", "commit_sha", "author")


def commit_links(commits: DataFrame) -> DataFrame:
    """Return one row per distinct (ticket, commit) pair, with its first and last commit timestamps."""
    return (
        filter_nonempty_ticket_ids(commits)
        .groupBy("ticket_id", "commit_sha")
        .agg(
            F.min("commit_ts").alias("first_commit_ts"),
            F.max("commit_ts").alias("last_commit_ts"),
        )
    )


def commits_per_ticket(commits: DataFrame) -> DataFrame:
    """Aggregate each ticket's distinct commits into a count, a sorted SHA list, and first and last timestamps.

    The list must fit in one row, even for a catch-all ticket with many commits. It is only built if `commit_shas` is
    selected. Use `commit_links` to get the same links as separate rows.
    """
    return (
        commit_links(commits)
        .groupBy("ticket_id")
        .agg(
            F.count("*").alias("commits"),
            F.sort_array(F.collect_list("commit_sha")).alias("commit_shas"),
            F.min("first_commit_ts").alias("first_commit_ts"),
            F.max("last_commit_ts").alias("last_commit_ts"),
        )
    )


def lead_time(commits: DataFrame, parsed: DataFrame) -> DataFrame:
    """Return the first deploy at or after each commit and the lead time in seconds, or nulls if never deployed."""
    is_deploy = F.col("deployed")
    return first_occurrence(
        _build_commit_history(commits, parsed), ["commit_sha"], ~is_deploy, is_deploy
    ).select(
        "commit_sha",
        F.col("started_ts").alias("commit_ts"),
        F.col("ended_ts").alias("deploy_ts"),
        (millis_between("started_ts", "ended_ts") / 1000).alias("lead_seconds"),
    )


def delivery_trace(
    tickets: DataFrame, commits: DataFrame, parsed: DataFrame
) -> DataFrame:
    """Return each ticket's milestone timestamps: opened, first commit, first deploy and last marked done."""
    is_deploy = F.col("deployed")
    deploys = next_occurrence(
        _build_commit_history(filter_nonempty_ticket_ids(commits), parsed),
        ["commit_sha"],
        ~is_deploy,
        is_deploy,
    )
    commit_stats = (
        commit_links(commits)
        .join(
            deploys.withColumnRenamed("started_ts", "first_commit_ts"),
            ["commit_sha", "first_commit_ts"],
        )
        .groupBy("ticket_id")
        .agg(
            F.min("first_commit_ts").alias("first_commit_ts"),
            F.min("ended_ts").alias("first_deploy_ts"),
            F.count("*").alias("commits"),
            F.count("ended_ts").alias("deployed_commits"),
        )
    )
    lifecycles = (
        filter_nonempty_ticket_ids(tickets)
        .groupBy("ticket_id")
        .agg(
            F.min(F.when(has_status("open"), F.col("ts_event"))).alias("opened_ts"),
            F.max(F.when(has_status("done"), F.col("ts_event"))).alias("done_ts"),
        )
    )
    milestones = ("opened_ts", "first_commit_ts", "first_deploy_ts", "done_ts")
    joined = lifecycles.join(commit_stats, "ticket_id", "left").fillna(0)
    return joined.select("ticket_id", *milestones, "commits", "deployed_commits")


def _build_commit_history(commits: DataFrame, parsed: DataFrame) -> DataFrame:
    """Union the commit and deploy events for each SHA, with a `deployed` flag to distinguish them."""
    commit_events = commits.where("commit_sha != ''").selectExpr(
        "commit_sha", "commit_ts AS ts_event", "false AS deployed"
    )
    deploys = with_required_payload_fields(
        parsed.where(is_type("deploy")), "commit_sha"
    )
    return commit_events.unionByName(
        deploys.selectExpr("commit_sha", "ts_event", "true AS deployed")
    )
