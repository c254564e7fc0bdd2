"""Ticket status transitions and mentions in chat and email. `tickets` has one row per status update."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lanewise.functions.clock import millis_between
from lanewise.functions.text import (
    extract_first_ticket_id,
    null_to_empty,
    extract_ticket_ids,
)
from lanewise.operators.graph import connected_components
from lanewise.operators.percentiles import histogram, median
from lanewise.operators.rollups import arrival_hour
from lanewise.operators.similarity import nearest_neighbours
from lanewise.operators.skew import lookup_join
from lanewise.operators.temporal import Measure, first_occurrence, running_aggregate
from lanewise.session import truncate_lineage

EMBEDDING_DIMENSIONS = 32


def has_status(status: str) -> Column:
    """Return a case-insensitive predicate on the status column. `status` must be lowercase."""
    return F.lower("status") == status


def filter_nonempty_ticket_ids(df: DataFrame) -> DataFrame:
    """Drop rows with a null or empty ticket ID, which would otherwise be treated as a single ticket."""
    return df.where(F.col("ticket_id") != "")


def get_opened_tickets(tickets: DataFrame) -> DataFrame:
    """Return one row per opened ticket with its earliest open time (`opened_ts`) and service.

    The service is the minimum non-empty value at that timestamp, or '' if there is none.
    """
    service = null_to_empty("service")
    first_open = F.min(
        F.struct(
            F.col("ts_event").alias("opened_ts"),
            service == "",
            service.alias("service"),
        )
    )
    opened = (
        filter_nonempty_ticket_ids(tickets)
        .where(has_status("open"))
        .groupBy("ticket_id")
        .agg(first_open.alias("first"))
    )
    return opened.select("ticket_id", "first.opened_ts", "first.service")


def moves_into(tickets: DataFrame, status: str = "in progress") -> DataFrame:
    """Count transitions into `status` and their distinct tickets per ingest hour and board.

    Edits and duplicate rows that leave the status unchanged are not counted.
    """
    order_columns = ["ts_event", "ts_ingest", "status", "ns"]
    normalized = (
        filter_nonempty_ticket_ids(tickets)
        .where(F.col("status").isNotNull())
        .withColumn("status", F.lower("status"))
    )
    history = normalized.select("ticket_id", *order_columns).distinct()
    last_row = Measure(F.max, F.struct(*order_columns))
    with_previous = running_aggregate(
        history,
        ["ticket_id"],
        order_columns,
        last_row,
        "previous",
        wanted=F.col("status") == status,
    )
    return (
        with_previous.where(~F.col("previous.status").eqNullSafe(status))
        .groupBy(arrival_hour(), "ns")
        .agg(
            F.count("*").alias("moves"), F.count_distinct("ticket_id").alias("tickets")
        )
    )


def resolution_time(tickets: DataFrame) -> DataFrame:
    """Return the resolved ticket count and median minutes from Open to Done, by the board they were opened on."""
    is_open = has_status("open")
    is_done = has_status("done")
    intervals = first_occurrence(
        filter_nonempty_ticket_ids(tickets),
        ["ticket_id"],
        is_open,
        is_done,
        strictly_later=True,
        carry=["ns"],
    )
    durations = intervals.withColumn("millis", millis_between("started_ts", "ended_ts"))
    return median(
        truncate_lineage(histogram(durations, ["ns"], "millis")), ["ns"], "millis"
    ).select(
        "ns",
        F.col("n").alias("tickets"),
        (F.col("median") / 60_000).alias("median_minutes"),
    )


def extract_ticket_mentions(comments: DataFrame, tickets: DataFrame) -> DataFrame:
    """Return one row per comment and known ticket it mentions, excluding false matches such as UTF-8."""
    mentions = comments.select(
        "comment_id",
        "ts_event",
        "author",
        F.explode(extract_ticket_ids("body")).alias("ticket_id"),
    )
    return lookup_join(mentions.distinct(), _known(tickets), ["ticket_id"], "inner")


def comments_per_ticket(comments: DataFrame, tickets: DataFrame) -> DataFrame:
    """Return the comment count, distinct author count and latest comment time for each known ticket mentioned."""
    return (
        extract_ticket_mentions(comments, tickets)
        .groupBy("ticket_id")
        .agg(
            F.count("*").alias("comments"),
            F.count_distinct("author").alias("authors"),
            F.max("ts_event").alias("last_comment_ts"),
        )
    )


def group_linked_tickets(comments: DataFrame, tickets: DataFrame) -> DataFrame:
    """Assign each ticket to its connected component in the graph of tickets mentioned in the same comment.

    Linking each ticket to the comment's minimum ticket ID connects them all without generating every pair.
    """
    min_ticket_id = F.min("ticket_id").over(Window.partitionBy("comment_id"))
    edges = extract_ticket_mentions(comments, tickets).select(
        "ticket_id", min_ticket_id.alias("other_id")
    )
    components = connected_components(edges).toDF("ticket_id", "group_id")
    group_id = F.coalesce("group_id", "ticket_id").alias("group_id")
    members = (
        _known(tickets)
        .join(components, "ticket_id", "left")
        .select("ticket_id", group_id)
    )
    group_sizes = components.groupBy("group_id").agg(
        (F.count("*") + 1).alias("group_size")
    )
    return lookup_join(members, group_sizes, ["group_id"]).fillna(1)


def link_by_embedding(
    comments: DataFrame, ticket_texts: DataFrame, dimensions: int = EMBEDDING_DIMENSIONS
) -> DataFrame:
    """Match each comment without a ticket ID to the nearest ticket embedding, with its cosine similarity."""
    unlinked = (
        comments.where(extract_first_ticket_id("body") == "")
        .select("comment_id", "embedding")
        .distinct()
    )
    nearest = nearest_neighbours(
        unlinked, ticket_texts.select("ticket_id", "embedding"), "ticket_id", dimensions
    )
    return nearest.select("comment_id", "ticket_id", "similarity")


def _known(tickets: DataFrame) -> DataFrame:
    return filter_nonempty_ticket_ids(tickets).select("ticket_id").distinct()
