"""Compute stable matchings between two sets of agents from their preference lists."""

from __future__ import annotations

import inspect
import json
import logging
import time
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import asdict

from pyspark.sql import SparkSession

from pairloom import queries
from pairloom.jobs import collections, matching
from pairloom.model import InvalidOption
from pairloom.operators import audit
from pairloom.operators.preferences import listed_pairs
from pairloom.plans import settings
from pairloom.plans.folders import require_path_absent
from pairloom.plans.scratch import materialize, scratch_scope
from pairloom.solvers import rounds
from pairloom.sources import list_files, pair_files, tables
from pairloom.sources.instance_files import Instances
from pairloom.streaming.activity import ChangeActivityJob, MutualInterestJob
from pairloom.streaming.instances import InstanceMatchingJob
from pairloom.streaming.list_ingest import ListIngestJob
from pairloom.streaming.lists import (
    BlockingAlertJob,
    ListUpdateJob,
    ListSummaryJob,
    LiveMatchingJob,
)

log = logging.getLogger(__name__)

STREAM_JOBS = {
    "list-ingest": ListIngestJob,
    "instance-matches": InstanceMatchingJob,
    "change-activity": ChangeActivityJob,
    "mutual-interest": MutualInterestJob,
    "list-summaries": ListSummaryJob,
    "blocking-alerts": BlockingAlertJob,
    "live-matching": LiveMatchingJob,
}

_RANDOM_MARKET_OPTIONS = ("side_size", "p_incomplete", "p_tie", "draw_key")


def main(argv: Sequence[str] | None = None) -> int:
    """Run a subcommand. The exit code is 1 for an unstable matching, 2 for invalid options and 3 for a failed job."""
    parser = _build_parser()
    options = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("pairloom").setLevel(logging.INFO)
    builder = SparkSession.builder.appName(f"pairloom {options.command}").config(
        map=settings.SESSION_DEFAULTS
    )
    spark = SparkSession.getActiveSession() or builder.getOrCreate()
    try:
        with settings.parallelism(spark, options.parallelism), scratch_scope():
            for output_option in ("out", "trace"):
                require_path_absent(spark, getattr(options, output_option, None))
            summary = options.run(spark, options) or {}
    except (InvalidOption, FileExistsError) as error:
        parser.error(str(error))
    except Exception:
        log.exception("%s failed", options.command)
        return 3
    if summary:
        print(json.dumps(summary))
    return 0 if summary.get("valid", True) else 1


def _run_match(spark: SparkSession, options: Namespace) -> dict:
    """Solve, verify and save a market read from two preference list files or generated at random."""
    match_kwargs = {
        "out": options.out,
        "algorithm": options.solver,
        "max_rounds": options.max_rounds,
    }
    if options.folder is None:
        result = matching.match_random_market(
            spark, **match_kwargs, **_build_market_request(options)
        )
    elif any(getattr(options, name) is not None for name in _RANDOM_MARKET_OPTIONS):
        raise InvalidOption(
            "a market is either read with --in or drawn at random, not both"
        )
    else:
        result = matching.match_list_files(spark, options.folder, **match_kwargs)
    _save_trace(result.run, options)
    return asdict(result.report)


def _run_match_tables(spark: SparkSession, options: Namespace) -> dict:
    """Solve, verify and save the market defined by the proposer_prefs and acceptor_prefs tables."""
    if options.state is None:
        prefs = tables.load_prefs(spark, options.folder)
        result = matching.match_market(
            prefs, options.solver, options.out, options.max_rounds
        )
        _save_trace(result.run, options)
        return asdict(result.report)
    edges = tables.load_edges(spark, options.folder, one_sided=True)
    run = matching.match_resumably(
        edges, options.state, options.solver, options.max_rounds
    )
    if options.out is not None:
        pair_files.write_pairs(run.pairs, f"{options.out}/pairs")
    _save_trace(run, options)
    return {
        "algorithm": run.algorithm,
        "rounds": run.rounds,
        "converged": run.converged,
        "pairs": run.pairs.count(),
    }


def _run_match_instances(spark: SparkSession, options: Namespace) -> dict:
    """Solve, verify and save each valid instance file in a directory as an independent market."""
    instances = Instances.read(spark, options.folder)
    report = collections.match_instances(instances, options.out, options.solver).report
    totals = report.selectExpr(
        "count(*) AS solved", "nvl(sum(pairs), 0) AS pairs"
    ).first()
    return totals.asDict() | {"set_aside": instances.invalid().count()}


def _run_convert(spark: SparkSession, options: Namespace) -> dict:
    """Split each instance file into a config and two numbered preference list files."""
    instances = Instances.read(spark, options.folder)
    collections.convert_instances(
        instances, options.out, as_folders=not options.table_only
    )
    malformed_count = instances.misshapen().count()
    return {
        "converted": instances.checks().count() - malformed_count,
        "refused": malformed_count,
    }


def _run_generate(spark: SparkSession, options: Namespace) -> None:
    """Generate a random market and write it as two preference list files."""
    lists = matching.draw_market(spark, **_build_market_request(options))
    list_files.write_lines(list_files.format_lines(lists), options.out)


def _run_verify(spark: SparkSession, options: Namespace) -> dict:
    """Verify saved (proposer,acceptor) pairs against two preference list files."""
    edges = materialize(
        listed_pairs(list_files.read_lists(spark, options.folder).prefs(repeats=True))
    )
    pairs = materialize(
        audit.get_recorded_pairs(pair_files.read_pairs(spark, options.pairs))
    )
    return audit.verify(pairs, edges).first().asDict()


def _run_query(spark: SparkSession, options: Namespace) -> None:
    """Run a built-in query on a directory of Parquet tables, and save the result or show its first rows."""
    query = queries.get_queries_by_name()[options.name]
    if options.out is None:
        query(spark, options.folder).show()
    else:
        query_kwargs = (
            {"out": f"{options.out}/job"}
            if "out" in inspect.signature(query).parameters
            else {}
        )
        query(spark, options.folder, **query_kwargs).write.parquet(
            f"{options.out}/result"
        )


def _run_stream(spark: SparkSession, options: Namespace) -> None:
    """Run a streaming job on new files in a landing directory."""
    job_class = STREAM_JOBS[options.job]
    static_dfs = []
    if issubclass(job_class, ListUpdateJob):
        if options.tables is None:
            raise InvalidOption(f"{options.job} needs --tables")
        static_dfs.append(tables.load_prefs(spark, options.tables))
    if job_class is BlockingAlertJob:
        static_dfs.append(tables.load_pairs(spark, options.tables, "placements"))
    job = job_class(spark, options.state, *static_dfs)
    job.follow(job.watch(options.folder), options.every)


def _save_trace(run: rounds.Run, options: Namespace) -> None:
    if options.trace is not None:
        run.trace().orderBy("round_no").write.csv(options.trace, header=True)


def _build_market_request(options: Namespace) -> dict:
    request = {name: getattr(options, name) for name in _RANDOM_MARKET_OPTIONS}
    if options.draw_key is None:
        request["draw_key"] = time.time_ns()
        log.info("to draw this market again, pass --draw-key %d", request["draw_key"])
    return request


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="pairloom", description=__doc__, allow_abbrev=False)
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, run: Callable, input_help: str | None, *parents: ArgumentParser
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name,
            help=run.__doc__,
            description=run.__doc__,
            parents=parents,
            allow_abbrev=False,
        )
        if input_help:
            subparser.add_argument(
                "--in", dest="folder", required=run is not _run_match, help=input_help
            )
        subparser.add_argument(
            "--parallelism",
            "--num-parts",
            type=int,
            metavar="N",
            help="partitions per shuffle",
        )
        subparser.set_defaults(run=run)
        return subparser

    optional_out, required_out, solver_args, round_args, random_args = (
        ArgumentParser(add_help=False) for _ in range(5)
    )
    optional_out.add_argument("--out", help="a new folder for the results")
    required_out.add_argument(
        "--out", required=True, help="a new folder for the results"
    )
    solver_args.add_argument(
        "--solver",
        choices=rounds.PASSES,
        default=rounds.LARGE,
        help="default: %(default)s",
    )
    round_args.add_argument(
        "--max-rounds", type=int, metavar="N", help="stop early with provisional pairs"
    )
    round_args.add_argument(
        "--trace", metavar="FOLDER", help="a new folder for each round's counts, as CSV"
    )
    random_args.add_argument(
        "--size",
        dest="side_size",
        type=int,
        metavar="N",
        help="agents a side (default: 100)",
    )
    random_args.add_argument(
        "--p-incomplete",
        "--pi",
        type=float,
        metavar="P",
        help="chance of no listing (default: 0.8)",
    )
    random_args.add_argument(
        "--p-tie",
        "--pt",
        type=float,
        metavar="P",
        help="chance of a tie (default: 0.2)",
    )
    random_args.add_argument(
        "--draw-key", "--seed", type=int, metavar="N", help="makes the draw repeatable"
    )

    lists_help = "a folder with two list files"
    instances_help = "a folder of instance files"
    tables_help = "a folder of tables"
    add_command(
        "match",
        _run_match,
        lists_help,
        optional_out,
        solver_args,
        round_args,
        random_args,
    )
    add_command(
        "match-tables",
        _run_match_tables,
        tables_help,
        optional_out,
        solver_args,
        round_args,
    ).add_argument(
        "--state",
        help="a folder in which the run is saved as it goes, and from which it resumes",
    )
    add_command(
        "match-instances",
        _run_match_instances,
        instances_help,
        optional_out,
        solver_args,
    )
    add_command("convert", _run_convert, instances_help, required_out).add_argument(
        "--table-only",
        action="store_true",
        help="write one table of lines and no folder per instance",
    )
    add_command("generate", _run_generate, None, required_out, random_args)
    add_command("verify", _run_verify, lists_help).add_argument(
        "--pairs", required=True, help="the saved pairs"
    )
    add_command("query", _run_query, tables_help, optional_out).add_argument(
        "name",
        choices=queries.get_queries_by_name(),
        metavar="NAME",
        help="one of: %(choices)s",
    )
    follow_parser = add_command(
        "follow", _run_stream, "the folder in which new files land"
    )
    follow_parser.add_argument("job", choices=STREAM_JOBS)
    follow_parser.add_argument(
        "--state", required=True, help="the folder for the job's checkpoint and tables"
    )
    follow_parser.add_argument(
        "--tables", help="the stored lists and placements that edits apply to"
    )
    follow_parser.add_argument(
        "--every",
        metavar="INTERVAL",
        help="keep running, e.g. '10 minutes'; else catch up and stop",
    )
    return parser
