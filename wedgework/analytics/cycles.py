"""Temporal cycles: events on `x -> y`, `y -> z` and `z -> x`, in that order, within a time window.

A directed cycle `(x, y, z)` has three arcs, indexed 0 to 2 by `leg`. A *loop* is one temporal
instance of a cycle: an event on each arc, in order and within the window. Triangles are enumerated
with a time-slot bitmask per edge, which prunes most cycles. The first and last event time of each
arc resolve most of the rest: either no combination of events is a loop, or all of them are.

The remaining cycles are also counted without enumerating combinations. The arc with the most events
(`heavy`) is never expanded, because it may belong to a very large number of cycles. Each event on
the two light arcs is an *anchor* that defines a valid time range on each other arc: the window
after it for a later arc, or the window before it for an earlier one. Given an event on each light
arc, the heavy arc's event must fall between the start of one range and the end of the other. The
loop count is therefore a sum of rank differences over the heavy arc's events, with each anchor's
rank weighted by its number of matching events on the other light arc.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from wedgework.functions.formulas import MICROS_PER_HOUR, floor_div
from wedgework.operators.edges import canonical_edges, filter_valid_edges
from wedgework.operators.graph import Graph
from wedgework.operators.triangles import find_triangles_with_edge_values
from wedgework.plans.aggregates import union_all
from wedgework.plans.joins import salted_join, split_by_candidate_keys
from wedgework.plans.scratch import (
    materialize,
    materialize_with_count,
    materialize_with_totals,
)
from wedgework.plans.skew import profile_keys

_CYCLE_KEY = ["x", "y", "z"]
_ARC_KEY = ["src", "dst"]
_CYCLE_ARCS = ("xy", "yz", "zx")
_SUMMARY_FIELDS = ("n", "since", "until")
# Time is bucketed into slots one window long. Each edge direction uses half of a 64-bit mask to
# flag the slots that contain an event, so slot indices wrap around at this value.
_N_TIME_SLOTS = 32


def timed_cycles(edges: DataFrame, span_hours: int = 168) -> DataFrame:
    """Count the temporal instances of each directed 3-cycle in `(src, dst, seen_at)` events.

    Returns `(x, y, z, n_loops, first_start)` for each cycle with at least one instance.
    """
    span_micros = span_hours * MICROS_PER_HOUR
    events = filter_valid_edges(edges.filter("seen_at IS NOT NULL")).selectExpr(
        "bigint(src) AS src", "bigint(dst) AS dst", "unix_micros(seen_at) AS time"
    )
    candidates, events = _find_windowed_cycles(events, span_micros)
    cycles, totals = materialize_with_totals(
        _filter_feasible_cycles(candidates, span_micros),
        n_unsettled="count_if(NOT all_loop)",
    )
    loop_counts = cycles.filter("all_loop").selectExpr(
        *_CYCLE_KEY, "xy.n * yz.n * zx.n AS n_loops", "xy.since AS first_start"
    )
    if totals["n_unsettled"]:
        loop_counts = loop_counts.unionByName(
            _count_loops_by_rank(cycles.filter("NOT all_loop"), events, span_micros)
        )
    return loop_counts.withColumn("first_start", F.timestamp_micros("first_start"))


def _find_windowed_cycles(
    events: DataFrame, span_micros: int
) -> tuple[DataFrame, DataFrame]:
    """Find candidate cycles with events on all three arcs within two adjacent time slots.

    This is a necessary condition for a loop. Each cycle is returned in a single rotation.

    Returns `(x, y, z, xy, yz, zx)`, with an `(n, since, until)` summary per arc, and a materialized
    table of deduplicated events that includes every event on those arcs.
    """
    slot = F.pmod(floor_div("time", max(span_micros, 1)), _N_TIME_SLOTS)
    bit_index = 2 * slot + F.expr("int(src > dst)")
    slot_mask = F.bit_or(
        F.call_function("shiftleft", F.lit(1).cast("bigint"), bit_index)
    )
    edge_profile = profile_keys(
        canonical_edges(events, slots=slot_mask, n="count(*)"), ["a", "b"], "n"
    )

    def build_mask_sql(edge: str, src: str, dst: str) -> str:
        """Build SQL for a bitmask of slots that have a `src -> dst` event or follow such a slot."""
        mask = f"(({edge} >>> int({src} > {dst})) & {int('01' * _N_TIME_SLOTS, 2)})"
        return f"({mask} | ({mask} << 2) | ({mask} >>> {2 * _N_TIME_SLOTS - 2}))"

    triangle_edges = [("uv", "u", "v"), ("vw", "v", "w"), ("uw", "w", "u")]
    forward_mask = " & ".join(
        build_mask_sql(edge, src, dst) for edge, src, dst in triangle_edges
    )
    reverse_mask = " & ".join(
        build_mask_sql(edge, dst, src) for edge, src, dst in triangle_edges
    )
    graph = Graph.from_canonical(edge_profile.table.drop("n")).coarsely_ranked()
    cycles, n_cycles = materialize_with_count(
        find_triangles_with_edge_values(graph, "slots")
        .selectExpr(
            "u AS x",
            f"stack(2, v, w, {forward_mask}, w, v, {reverse_mask}) AS (y, z, slots)",
        )
        .filter("slots <> 0")
        .select(_CYCLE_KEY)
    )
    arcs = cycles.selectExpr("*", "stack(3, x, y, y, z, z, x) AS (src, dst)")
    events, _ = split_by_candidate_keys(events, arcs.select(_ARC_KEY), 3 * n_cycles)
    events = materialize(events.distinct())

    summary = F.expr(
        "struct(count(*) AS n, min(time) AS since, max(time) AS until) AS summary"
    )
    summaries = events.groupBy(_ARC_KEY).agg(summary)
    arcs = salted_join(
        arcs, summaries, _ARC_KEY, n_shards=graph.hubs.n_pair_shards(*_ARC_KEY)
    )
    summary_cols = (
        F.struct(
            *(
                F.expr(f"max(if(src = {src}, summary.{name}, NULL)) AS {name}")
                for name in _SUMMARY_FIELDS
            )
        ).alias(arc)
        for src, arc in zip(_CYCLE_KEY, _CYCLE_ARCS)
    )
    return arcs.groupBy(_CYCLE_KEY).agg(*summary_cols), events


def _filter_feasible_cycles(candidates: DataFrame, span_micros: int) -> DataFrame:
    """Return `(x, y, z, xy, yz, zx, all_loop)` for rotations whose arc summaries allow a loop."""
    in_order = F.expr("xy.until < yz.since AND yz.until < zx.since")
    return (
        candidates.selectExpr(
            "stack(3, x, y, z, xy, yz, zx, y, z, x, yz, zx, xy, z, x, y, zx, xy, yz)"
            " AS (x, y, z, xy, yz, zx)"
        )
        .filter("xy.since < least(yz.until, zx.until) AND yz.since < zx.until")
        .filter(F.expr("greatest(yz.since, zx.since) - xy.until") <= span_micros)
        .withColumn(
            "all_loop", in_order & (F.expr("zx.until - xy.since") <= span_micros)
        )
    )


def _count_loops_by_rank(
    cycles: DataFrame, events: DataFrame, span_micros: int
) -> DataFrame:
    arcs = cycles.selectExpr(
        *_CYCLE_KEY,
        "if(xy.n >= greatest(yz.n, zx.n), 0, if(yz.n >= zx.n, 1, 2)) AS heavy",
        "stack(3, 0, x, y, xy.n, 1, y, z, yz.n, 2, z, x, zx.n) AS (leg, src, dst, n)",
    )
    arc_profile = profile_keys(arcs.select(*_ARC_KEY, "n").distinct(), _ARC_KEY, "n")
    events = materialize(
        arc_profile.join(events, arc_profile.table, _ARC_KEY, "left_semi")
    )
    anchors = arc_profile.hot.join(events, arcs.filter("leg <> heavy"), _ARC_KEY)
    return _aggregate_loop_counts(
        _rank_probes(materialize(_build_range_probes(anchors, span_micros)), events)
    )


def _build_range_probes(anchors: DataFrame, span_micros: int) -> DataFrame:
    """Build a probe for both bounds of each anchor's `(start, end]` range on each other arc.

    Returns `(src, dst, time, probe)`.
    """
    start = F.col("time") - F.when(F.expr("other < leg"), span_micros + 1).otherwise(0)
    return (
        anchors.selectExpr("*", "explode(array((leg + 1) % 3, (leg + 2) % 3)) AS other")
        .selectExpr("*", "explode(array(false, true)) AS is_end")
        .select(
            F.expr("array(x, y, z)[other] AS src"),
            F.expr("array(y, z, x)[other] AS dst"),
            (start + F.when(F.col("is_end"), span_micros).otherwise(0)).alias("time"),
            F.expr(
                "struct(x, y, z, heavy, leg, time AS anchor, other, is_end) AS probe"
            ),
        )
    )


def _rank_probes(probes: DataFrame, events: DataFrame) -> DataFrame:
    """Add each probe's rank among its arc's events (`n_seen`) and the `previous` and `next` times.

    Each arc's timeline is partitioned by hour for sorting, and only the hourly summaries are sorted
    per arc. Many cycles may probe the same arc and time, so those probes are deduplicated into a
    single timeline row.
    """

    def build_preceding_window(
        partition_cols: list[str], *order_cols: Column
    ) -> WindowSpec:
        window = Window.partitionBy(partition_cols).orderBy(*order_cols)
        return window.rowsBetween(Window.unboundedPreceding, -1)

    arc_hour_key = [*_ARC_KEY, "hour"]
    arc_time_key = [*_ARC_KEY, "time"]
    probe_profile = profile_keys(
        probes.groupBy(arc_time_key).count(), arc_time_key, "count"
    )
    timeline = union_all(
        events.selectExpr("*", "time AS seen"), probe_profile.table.drop("count")
    )
    timeline = timeline.withColumn("hour", floor_div("time", MICROS_PER_HOUR))

    preceding = build_preceding_window(_ARC_KEY, F.asc("hour"))
    following = build_preceding_window(_ARC_KEY, F.desc("hour"))
    cross_hour_stats = timeline.groupBy(arc_hour_key).agg(
        F.sum(F.count("seen")).over(preceding).alias("n_before"),
        F.max(F.max("seen")).over(preceding).alias("last_before"),
        F.min(F.min("seen")).over(following).alias("first_after"),
    )
    # An event with the same timestamp as a probe is treated as preceding it.
    preceding = build_preceding_window(
        arc_hour_key, F.asc("time"), F.asc_nulls_last("seen")
    )
    following = build_preceding_window(
        arc_hour_key, F.desc("time"), F.asc_nulls_first("seen")
    )
    within_hour_stats = timeline.select(
        "*",
        F.count("seen").over(preceding).alias("n_within"),
        F.max("seen").over(preceding).alias("last_within"),
        F.min("seen").over(following).alias("first_within"),
    )
    ranks = (
        within_hour_stats.filter("seen IS NULL")
        .join(cross_hour_stats, arc_hour_key)
        .selectExpr(
            *arc_time_key,
            "n_within + coalesce(n_before, 0) AS n_seen",
            "coalesce(last_within, last_before) AS previous",
            "coalesce(first_within, first_after) AS next",
        )
    )
    return probe_profile.join(probes, ranks, arc_time_key).select(
        "probe.*", "n_seen", "previous", "next"
    )


def _aggregate_loop_counts(ranked_probes: DataFrame) -> DataFrame:
    """Aggregate the ranked range bounds of all anchors into `(x, y, z, n_loops, first_start)`."""
    signed_rank = F.expr("if(is_end, n_seen, -n_seen)")
    # The arc after the heavy arc in the cycle sets its upper bound; the other sets its lower bound.
    is_heavy_bound = F.expr("other = heavy AND is_end = (leg = (heavy + 1) % 3)")
    is_earlier = F.expr("other < 3 - leg - other")
    is_end = F.col("is_end")
    per_anchor = ranked_probes.groupBy(*_CYCLE_KEY, "leg", "anchor").agg(
        F.sum(F.when(F.expr("other <> heavy"), signed_rank)).alias("n_partners"),
        F.sum(F.when(is_heavy_bound, signed_rank)).alias("heavy_rank"),
        F.min(F.when(is_earlier & ~is_end, F.col("next"))).alias("earlier_first"),
        F.max(F.when(~is_earlier & is_end, F.col("previous"))).alias("later_last"),
    )
    # An anchor on the first or last arc is in a loop if the other two arcs can occur in order.
    is_in_loop = F.expr("leg <> 1 AND earlier_first < later_last")
    start = F.when(is_in_loop, F.least("anchor", "earlier_first"))
    return (
        per_anchor.groupBy(_CYCLE_KEY)
        .agg(
            F.expr("sum(n_partners * heavy_rank) AS n_loops"),
            F.min(start).alias("first_start"),
        )
        .filter("n_loops > 0")
    )
