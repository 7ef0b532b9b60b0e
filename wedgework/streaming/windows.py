"""Edge and triangle counts over sliding event-time windows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wedgework.functions.formulas import MICROS_PER_HOUR
from wedgework.operators.changes import find_new_triangles
from wedgework.operators.edges import CANONICAL_ENDPOINT_EXPRS, filter_valid_edges
from wedgework.plans.aggregates import sum_by_key
from wedgework.sources.store import KeyedTable, StoredTable
from wedgework.streaming.base import StreamJob


class WindowTriangles(StreamJob):
    """Count the distinct edges added in each window and the triangles they form.

    An event logged more than `lateness_hours` after its event time is counted as late and adds no
    edge. Lateness is computed from the event's own timestamps because a watermark would make it
    depend on batch boundaries.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        window_hours: int = 24,
        slide_hours: int = 12,
        lateness_hours: int = 24,
    ):
        self.window = F.window(
            "event_at", f"{window_hours} hours", f"{slide_hours} hours"
        )
        delay_micros = F.unix_micros("logged_at") - F.unix_micros("event_at")
        self.is_late = delay_micros > lateness_hours * MICROS_PER_HOUR
        key_ddl = "window_start timestamp"
        self.edges = StoredTable(
            spark, f"{output}/edges", f"{key_ddl}, a bigint, b bigint"
        )
        self.late = StoredTable(spark, f"{output}/late", f"{key_ddl}, event_id bigint")
        self.windows = KeyedTable(
            spark,
            f"{output}/windows",
            f"{key_ddl}, n_edges bigint, n_triangles bigint, n_late bigint",
            key=["window_start"],
        )
        super().__init__(output, self.windows)

    def process(self, batch_df: DataFrame, version: int) -> None:
        add_events = filter_valid_edges(
            batch_df.filter("op = 'add' AND event_at IS NOT NULL")
        )
        add_events = add_events.withColumn("window_start", self.window["start"])
        edge_filter, late_filter = self._touched_windows(add_events)
        for table, df, scan_filter in (
            (
                self.edges,
                add_events.filter(~self.is_late).selectExpr(
                    "window_start", *CANONICAL_ENDPOINT_EXPRS
                ),
                edge_filter,
            ),
            (
                self.late,
                add_events.filter(self.is_late).select("window_start", "event_id"),
                late_filter,
            ),
        ):
            table.append(
                table.unseen(df.distinct(), table.columns, version, scan_filter),
                version,
            )

        existing_edges = self.edges.read(before=version).filter(edge_filter)
        new_edges = self.edges.read_delta(version)
        increments = sum_by_key(
            ["window_start"],
            new_edges.selectExpr("window_start", "1 AS n_edges"),
            _find_new_window_triangles(existing_edges, new_edges).selectExpr(
                "a.window_start", "1 AS n_triangles"
            ),
            self.late.read_delta(version).selectExpr("window_start", "1 AS n_late"),
        )
        self.windows.add(increments, version)

    def _touched_windows(self, add_events: DataFrame) -> list[str]:
        """Return `window_start` range predicates for on-time and late events, in that order.

        The bounds are literals, so predicate pushdown can skip files outside the range.
        """
        start_micros = F.unix_micros("window_start")
        start_cols = [
            F.when(~self.is_late, start_micros),
            F.when(self.is_late, start_micros),
        ]
        return [
            (
                "false"
                if min_start is None
                else f"window_start BETWEEN timestamp_micros({min_start}) AND timestamp_micros({max_start})"
            )
            for min_start, max_start in add_events.agg(
                *(F.array(F.min(col), F.max(col)) for col in start_cols)
            ).first()
        ]


def _find_new_window_triangles(
    existing_edges: DataFrame, new_edges: DataFrame
) -> DataFrame:
    """The windows form one graph whose nodes are `(window_start, id)` pairs."""
    endpoint_exprs = [
        f"struct(window_start, {endpoint} AS id) AS {endpoint}"
        for endpoint in ("a", "b")
    ]
    return find_new_triangles(
        existing_edges.selectExpr(*endpoint_exprs),
        new_edges.selectExpr(*endpoint_exprs),
    )
