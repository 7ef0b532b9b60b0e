"""Command-line interface with one subcommand per job."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from wedgework.jobs import edge_files, exchange
from wedgework.jobs.maintenance import EdgeTable, NodeCounts
from wedgework.jobs.staged import STAGES, StagedRun
from wedgework.jobs.strict_load import StrictLoad
from wedgework.operators.graph import ORIENTATIONS, Graph
from wedgework.queries.catalog import QUERIES
from wedgework.session import build_session
from wedgework.sources.edge_text import (
    MALFORMED_MODES,
    read_numbered_lines,
    stream_lines,
)
from wedgework.sources.files import exists
from wedgework.sources.store import StoredTable
from wedgework.sources.tables import stream_table
from wedgework.streaming.base import StreamJob
from wedgework.streaming.ingest import EdgeIngest
from wedgework.streaming.scoring import ClosureScores
from wedgework.streaming.triangles import (
    LiveNodeCounts,
    RunningEstimate,
    TriangleDiscovery,
)
from wedgework.streaming.windows import WindowTriangles

logger = logging.getLogger(__name__)

# A command handler returns an exit code, or None on success.
Command = Callable[[SparkSession, argparse.Namespace], int | None]

# Streaming jobs that read a folder of Parquet files, each paired with its input schema name.
_TABLE_STREAMS = {
    "triangles": (TriangleDiscovery, "graph_edges"),
    "estimate": (RunningEstimate, "graph_edges"),
    "counts": (LiveNodeCounts, "edge_events"),
    "windows": (WindowTriangles, "edge_events"),
}
_EXPORTS = {
    "neighbor-lists": exchange.export_neighbor_lists,
    "pair-records": exchange.export_pair_records,
}
_IMPORTS = {
    "neighbor-lists": exchange.count_from_neighbor_lists,
    "pair-records": exchange.count_from_pair_records,
}


def _run_count(spark: SparkSession, args: argparse.Namespace) -> None:
    """Count the triangles each node is responsible for."""
    edge_files.count_triangles(
        spark, args.input, args.output, args.orientation, args.on_malformed
    )


def _run_list(spark: SparkSession, args: argparse.Namespace) -> None:
    """List the triangles as text."""
    edge_files.list_triangles(
        spark, args.input, args.output, args.orientation, args.on_malformed
    )


def _run_summary(spark: SparkSession, args: argparse.Namespace) -> None:
    """Account for every line and count all triangles."""
    edge_files.summarize(spark, args.input, args.output).rows.show()


def _run_ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load edge files into a typed table."""
    edge_files.ingest_edges(spark, args.input, args.output, args.on_malformed)


def _run_quarantine(spark: SparkSession, args: argparse.Namespace) -> None:
    """Store the malformed lines with their places and reasons."""
    edge_files.quarantine_lines(read_numbered_lines(spark, args.input), args.output)


def _run_strict_load(spark: SparkSession, args: argparse.Namespace) -> int:
    """Load each clean file once; exit with 1 if any file is refused."""
    report = StrictLoad(spark, args.output).load(read_numbered_lines(spark, args.input))
    rejected = report.filter("status = 'refused'")
    if n_rejected := rejected.count():
        logger.error("%d files were refused", n_rejected)
        rejected.orderBy("file_name").show(truncate=False)
    return int(n_rejected > 0)


def _run_staged(spark: SparkSession, args: argparse.Namespace) -> None:
    """Count triangles in stored stages, resuming an earlier run."""
    staged_run = StagedRun(spark.read.parquet(args.input), args.output)
    staged_run.run(args.stop_after)
    staged_run.sizes().show()


def _run_count_records(spark: SparkSession, args: argparse.Namespace) -> None:
    """Count triangles per node from another tool's records."""
    _IMPORTS[args.format](spark.read.parquet(args.input), args.output)


def _run_export(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write a graph as records for another tool."""
    _EXPORTS[args.format](Graph.from_edges(spark.read.parquet(args.input)), args.output)


def _run_merge(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge a batch of events into stored edges and adjust the stored counts."""
    edges = EdgeTable(spark, f"{args.output}/edges")
    if args.graph:
        edges.load(spark.read.parquet(args.graph))
    edges.merge(spark.read.parquet(args.input))
    NodeCounts(edges, f"{args.output}/counts").refresh()


def _run_stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Start or resume a streaming job."""
    job, source = _build_stream_job(spark, args)
    if args.every:
        job.start(source, processingTime=args.every).awaitTermination()
    else:
        job.drain(source)


def _build_stream_job(
    spark: SparkSession, args: argparse.Namespace
) -> tuple[StreamJob, DataFrame]:
    options = {"maxBytesPerTrigger": str(args.batch_bytes)} if args.batch_bytes else {}
    if args.job == "edges":
        return EdgeIngest(spark, args.output), stream_lines(
            spark, args.input, **options
        )
    if args.job == "scores":
        job = ClosureScores(
            Graph.from_edges(spark.read.parquet(args.graph)), args.output
        )
        return job, stream_table(spark, args.input, "edge_events", **options)
    job_class, table = _TABLE_STREAMS[args.job]
    return job_class(spark, args.output), stream_table(
        spark, args.input, table, **options
    )


def _run_query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a named query and write its result as Parquet to a new folder."""
    QUERIES[args.name].run(spark, args.input).write.parquet(args.output)


def _run_folders(spark: SparkSession, args: argparse.Namespace) -> None:
    """Print the folders that hold a stored table's content."""
    if exists(spark, f"{args.table}/_SUCCESS") and not args.superseded:
        print(args.table)
    # No rows are read, so a placeholder schema is enough.
    table = StoredTable(spark, args.table, "value string")
    for folder in table.superseded() if args.superseded else table.folders():
        print(folder)


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with all subcommands."""
    parser = argparse.ArgumentParser(
        prog="wedgework", description="Triangle analytics on Spark."
    )
    parser.add_argument(
        "--master", help="Spark master; by default that of spark-submit"
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")

    def add_job(
        name: str, handler: Command, input_help: str
    ) -> argparse.ArgumentParser:
        command = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        command.add_argument("input", help=input_help)
        command.add_argument("output", help="folder for the results")
        command.set_defaults(run=handler)
        return command

    files_help = "folder of tab-separated edge files"
    edges_help = "Parquet table with src and dst"
    for name, handler in (
        ("count", _run_count),
        ("list", _run_list),
        ("ingest", _run_ingest),
    ):
        command = add_job(name, handler, files_help)
        command.add_argument("--on-malformed", choices=MALFORMED_MODES, default="fail")
        if handler is not _run_ingest:
            command.add_argument(
                "--orientation", choices=ORIENTATIONS, default="degree"
            )
    add_job("summary", _run_summary, files_help)
    add_job("quarantine", _run_quarantine, files_help)
    add_job("strict-load", _run_strict_load, files_help)
    add_job("staged", _run_staged, edges_help).add_argument(
        "--stop-after", choices=STAGES
    )
    add_job("export", _run_export, edges_help).add_argument(
        "--format", choices=_EXPORTS, required=True
    )
    command = add_job("count-records", _run_count_records, "Parquet table of records")
    command.add_argument("--format", choices=_IMPORTS, required=True)

    command = add_job("merge", _run_merge, "Parquet table of edge events")
    command.add_argument(
        "--graph", help=f"{edges_help} to start from; used by the first merge only"
    )

    command = add_job("stream", _run_stream, "folder in which files arrive")
    command.add_argument(
        "--job", choices=["edges", "scores", *_TABLE_STREAMS], required=True
    )
    command.add_argument(
        "--graph", help=f"{edges_help} that the job `scores` scores against"
    )
    command.add_argument(
        "--every", help="keep running at this interval, such as '1 minute'"
    )
    command.add_argument(
        "--batch-bytes", type=int, help="the most input that one batch takes"
    )

    command = add_job("query", _run_query, "folder of input tables")
    command.add_argument("--name", choices=QUERIES, required=True, metavar="NAME")
    subparsers.add_parser(
        "queries", help="Print the names and purposes of all queries."
    )

    command = subparsers.add_parser(
        "folders", help=_run_folders.__doc__, description=_run_folders.__doc__
    )
    command.add_argument("table", help="folder of a stored table")
    command.add_argument(
        "--superseded", action="store_true", help="those no longer needed instead"
    )
    command.set_defaults(run=_run_folders)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one subcommand and return its exit status."""
    parser = build_parser()
    args = parser.parse_args(argv)
    if args.command == "queries":
        for name, query in QUERIES.items():
            print(f"{name:30}{query.summary}")
        return 0
    if args.command == "stream" and args.job == "scores" and not args.graph:
        parser.error("the job `scores` needs --graph")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("wedgework").setLevel(logging.INFO)
    return args.run(build_session(f"wedgework {args.command}", args.master), args) or 0
