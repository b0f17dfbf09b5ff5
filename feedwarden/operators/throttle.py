"""Throttle events: accept one, then suppress the rest of its group for a fixed cooldown.

Whether an event is accepted depends on the previous accepted event, which looks sequential. But
an event that follows a gap of at least one cooldown is always accepted, and each accepted event
determines its successor. Following those links by pointer doubling takes a number of joins
logarithmic in the longest continuous burst, and no task has to scan a whole group.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, expr, struct

from feedwarden.functions.times import epoch_micros
from feedwarden.operators.groups import join_groups, keep_first
from feedwarden.scratch import materialize

_WAITS_PER_SLICE = 20


def _build_successor_links(instants_df: DataFrame, cooldown_us: int) -> DataFrame:
    """Link each instant (`version`, `at`, `events`) to the successor it would have if accepted.

    `covered` counts the events in its cooldown and `next` is the first instant after that.
    `accepted` is true if no event precedes it by less than one cooldown. Only events within two
    cooldowns of the instant matter, so each group is partitioned into time slices, with boundary
    rows replicated to adjacent slices.
    """
    slice_width_us = cooldown_us * _WAITS_PER_SLICE

    def slice_start(time_expr: str) -> str:
        return f"({time_expr}) - pmod({time_expr}, {slice_width_us})"

    slices_expr = f"array_distinct(array({slice_start(f'at - {2 * cooldown_us}')}, {slice_start(f'at + {cooldown_us}')}))"
    markers_df = (
        instants_df.selectExpr("*", f"explode({slices_expr}) AS slice")
        .selectExpr(
            "* EXCEPT (events)",
            f"slice = {slice_start('at')} AS is_own",
            f"stack(2, at, events, at + {cooldown_us}, 0L) AS (moment, events)",
        )
        .where("is_own OR events > 0")
    )
    # A row with zero events marks the end of a cooldown, and sorts before events at the same time.
    window_template = (
        "OVER (PARTITION BY version, slice ORDER BY moment {0}, events {0} ROWS {1})"
    )
    preceding_window = window_template.format(
        "ASC", "BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    )
    remaining_window = window_template.format("DESC", "UNBOUNDED PRECEDING")
    link_exprs = (
        "any_value(event, true) AS event",
        "max(remaining) - min(remaining) AS covered",
        f"max(if(events = 0 AND upcoming < at + {2 * cooldown_us}, upcoming, NULL)) AS next",
        f"NOT bool_or(events > 0 AND (at - previous < {cooldown_us}) IS TRUE) AS accepted",
    )
    return (
        markers_df.selectExpr(
            "*",
            f"max(if(events > 0, at, NULL)) {preceding_window} AS previous",
            f"min(if(events > 0, at, NULL)) {remaining_window} AS upcoming",
            f"sum(events) {remaining_window} AS remaining",
        )
        .where("is_own")
        .groupBy("version", "slice", "at")
        .agg(*map(expr, link_exprs))
    )


def _find_reachable_instants(links_df: DataFrame) -> DataFrame:
    """Find the instants reachable from an accepted one, using pointer doubling."""
    burst_links_df = links_df.where("next IS NOT NULL OR NOT accepted")
    nodes_df = burst_links_df.select("version", "at", "next", "accepted")
    while not (
        frontier_df := nodes_df.where("accepted AND next IS NOT NULL")
    ).isEmpty():
        reached_df = frontier_df.selectExpr("version", "next AS at", "accepted")
        successors_df = nodes_df.selectExpr(
            "version", "at AS next", "if(accepted, NULL, next) AS after_next"
        )
        doubled_df = join_groups(
            nodes_df, successors_df, ["version", "next"], "left"
        ).selectExpr("version", "at", "after_next AS next", "accepted")
        nodes_df = materialize(
            doubled_df.unionByName(reached_df, allowMissingColumns=True)
            .groupBy("version", "at")
            .agg(F.max("next").alias("next"), bool_or("accepted").alias("accepted"))
        )
    return nodes_df.where("accepted").selectExpr("version", "at", "true AS reached")


def throttle(
    events_df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    tie_breaker: str,
    cooldown_seconds: float,
) -> DataFrame:
    """Keep each event that occurs at least `cooldown_seconds` after its group's last kept event.

    Suppressed events do not extend the cooldown. `suppressed_events` counts them per kept event.
    """
    cooldown_us = round(cooldown_seconds * 1e6)
    if cooldown_us <= 0:
        raise ValueError("the suppression time must be positive")
    keyed_df = events_df.select(
        struct(*keys).alias("version"),
        epoch_micros(col(time_col)).alias("at"),
        struct(*(name for name in events_df.columns if name not in keys)).alias(
            "event"
        ),
    )
    instants_df = keep_first(
        keyed_df, ["version", "at"], [f"event.{tie_breaker}"], events=count("*")
    )
    links_df = materialize(_build_successor_links(instants_df, cooldown_us))
    return (
        links_df.join(_find_reachable_instants(links_df), ["version", "at"], "left")
        .where("accepted OR reached")
        .selectExpr("version.*", "event.*", "covered - 1 AS suppressed_events")
        .select(*events_df.columns, "suppressed_events")
    )
