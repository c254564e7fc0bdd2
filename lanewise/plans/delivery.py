"""Plans for tickets and their related comments, commits and deploys."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from lanewise.operators import delivery, tickets
from lanewise.plans.inputs import NOW, events
from lanewise.sources.datasets import read_table, read_tables


def fact_ticket_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count ticket transitions into In Progress per hour and board."""
    return tickets.moves_into(read_table(spark, data_dir, "parsed_tickets"))


def fact_ticket_resolution_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the median minutes from Open to Done per board."""
    return tickets.resolution_time(read_table(spark, data_dir, "parsed_tickets"))


def comments_per_ticket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate chat and email mentions per known ticket."""
    return tickets.comments_per_ticket(
        *read_tables(spark, data_dir, "team_comments", "parsed_tickets")
    )


def linked_ticket_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each ticket to a group of tickets linked directly or transitively by comments."""
    return tickets.group_linked_tickets(
        *read_tables(spark, data_dir, "team_comments", "parsed_tickets")
    )


def link_by_embedding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most similar ticket for each comment without a ticket ID."""
    return tickets.link_by_embedding(
        *read_tables(spark, data_dir, "team_comments", "ticket_texts")
    )


def fact_commits_per_ticket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate commits per ticket."""
    return delivery.commits_per_ticket(read_table(spark, data_dir, "parsed_commits"))


def commit_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per ticket and commit, which scales to catch-all tickets with many commits."""
    return delivery.commit_links(read_table(spark, data_dir, "parsed_commits"))


def commits_join_tickets(
    spark: SparkSession, data_dir: str, now: datetime = NOW
) -> DataFrame:
    """Join the last seven days of commits to the status updates of the tickets they reference."""
    return delivery.commits_join_tickets(
        *read_tables(spark, data_dir, "parsed_commits", "parsed_tickets"), now
    )


def fact_lead_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the lead time from each commit to its deploy."""
    return delivery.lead_time(
        read_table(spark, data_dir, "parsed_commits"), events(spark, data_dir)
    )


def ticket_delivery_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each ticket's lifecycle across sources: opened, committed, first deployed and done."""
    return delivery.delivery_trace(
        *read_tables(
            spark, data_dir, "parsed_tickets", "parsed_commits", "parsed_events"
        )
    )
