"""The command line: operate a lasting warehouse, or run any ready-made job once."""

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.operators import audits
from touchline.plans import (
    feeds,
    loads,
    modelling,
    players,
    quality,
    reports,
    streams,
    upkeep,
)
from touchline.runtime import build_session, materialize
from touchline.schemas import LEAGUE_SEASON, MATCH_KEY
from touchline.sources.dataset import Dataset
from touchline.sources.table import unused_writes
from touchline.warehouse import maintenance, relinking, reporting
from touchline.warehouse.comparing import compare_copies
from touchline.warehouse.inbox import Inbox
from touchline.warehouse.loading import Mode
from touchline.warehouse.requests import LoadRequest, handle_request
from touchline.warehouse.store import LOOKUPS, Warehouse
from touchline.warehouse.unifying import canonicalize_club_names

MAX_DISPLAY_ROWS = 100


def get_builtin_jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions of ``touchline.plans``, keyed by name."""
    return {
        name: job
        for module in (
            loads,
            upkeep,
            feeds,
            reports,
            quality,
            players,
            streams,
            modelling,
        )
        for name, job in inspect.getmembers(module, inspect.isfunction)
        if job.__module__ == module.__name__ and not name.startswith("_")
    }


def _show(df: DataFrame, *sort_cols: str) -> None:
    (df.orderBy(*sort_cols) if sort_cols else df).show(MAX_DISPLAY_ROWS, truncate=False)


def _write_or_show(df: DataFrame, output: str | None) -> None:
    if output:
        df.write.parquet(output)
    else:
        _show(df)


def _load(spark: SparkSession, args: argparse.Namespace) -> None:
    """load seasons of the feeds into a warehouse"""
    dataset = Dataset(spark, args.data, args.built_in_rules)
    warehouse = Warehouse(spark, args.warehouse)
    answer = "y" if args.yes else None
    if args.reset and not args.yes and sys.stdin.isatty():
        answer = input(f"Empty every season of {warehouse.root}? [y/N] ")
    request = LoadRequest(args.reset, answer, args.seasons)
    handle_request(
        warehouse, dataset.feeds(), dataset.rules(), request, args.mode, args.strict
    )
    _show(warehouse.totals(args.seasons), *LEAGUE_SEASON)


def _take(spark: SparkSession, args: argparse.Namespace) -> None:
    """load the player files that are new in a landing folder"""
    dataset = Dataset(spark, args.data, args.built_in_rules)
    inbox = Inbox(Warehouse(spark, args.warehouse), args.landing)
    run_no = inbox.load(dataset.read("match_feed"), dataset.read("team_aliases"))
    _show(inbox.taken().filter(F.col("run_no") == run_no), "source_file")


def _relink(spark: SparkSession, args: argparse.Namespace) -> None:
    """link the unlinked lineup rows again, and show the matches that gain rows"""
    rules = Dataset(spark, args.data, args.built_in_rules).rules()
    warehouse = Warehouse(spark, args.warehouse)
    before_df = warehouse.lineups.read()
    if args.accept:
        relinking.accept_suggestions(warehouse, rules)
    relinking.replay_unlinked(warehouse, rules)
    _show(
        relinking.gains(warehouse, rules.aliases, before_df).filter("rows_added > 0"),
        *MATCH_KEY,
    )


def _unify(spark: SparkSession, args: argparse.Namespace) -> None:
    """give each club one name, and merge the games that were stored under two"""
    aliases_df = Dataset(spark, args.data, args.built_in_rules).read("team_aliases")
    canonicalize_club_names(Warehouse(spark, args.warehouse), aliases_df)


def _delete(spark: SparkSession, args: argparse.Namespace) -> None:
    """delete the matches that meet a condition, with their player and lineup rows"""
    warehouse = Warehouse(spark, args.warehouse)
    maintenance.delete_matches(
        warehouse, warehouse.matches.read().filter(args.condition)
    )


def _compare(spark: SparkSession, args: argparse.Namespace) -> None:
    """compare two warehouses game by game, and show where they differ"""
    roots = {"warehouse": args.warehouse, "other": args.other}
    snapshots = {name: Warehouse(spark, root).read() for name, root in roots.items()}
    summary_df = compare_copies(snapshots, args.output).summary
    _show(
        summary_df.filter("only_warehouse + only_other > 0"), *MATCH_KEY, "table_name"
    )


def _index(spark: SparkSession, args: argparse.Namespace) -> None:
    """set up the lookups by season, date and player name"""
    Warehouse(spark, args.warehouse).create_lookups()


def _find(spark: SparkSession, args: argparse.Namespace) -> None:
    """look up the matches of a season or date, or the rows of a player"""
    table = Warehouse(spark, args.warehouse).tables[LOOKUPS[args.column]]
    _write_or_show(table.lookup(args.column).find(args.value), args.output)


def _reset(spark: SparkSession, args: argparse.Namespace) -> None:
    """empty a warehouse"""
    Warehouse(spark, args.warehouse).reset(confirm=args.yes)


def _audit(spark: SparkSession, args: argparse.Namespace) -> None:
    """run the quality suite, and exit with status 1 unless all seasons pass"""
    targets_df = Dataset(spark, args.data, args.built_in_rules).read("audit_targets")
    tables = Warehouse(spark, args.warehouse).read()
    results_df = materialize(audits.run_audit_suite(tables, targets_df, args.seasons))
    _show(results_df, "passed", *LEAGUE_SEASON)
    passed = dict(results_df.groupBy("season").agg(F.bool_and("passed")).collect())
    failed = [
        season for season in args.seasons or sorted(passed) if not passed.get(season)
    ]
    if failed or not passed:
        raise SystemExit(
            f"the audit failed for {', '.join(failed) or 'lack of any season'}"
        )


def _report(spark: SparkSession, args: argparse.Namespace) -> None:
    """write the standard reports and show their first places"""
    tables = Warehouse(spark, args.warehouse).read()
    report_dfs = reporting.write_reports(tables, args.output)
    _show(report_dfs["table_counts"], "league")
    _show(reporting.preview_leaderboards(report_dfs), "league", "report", "place")


def _sql(spark: SparkSession, args: argparse.Namespace) -> None:
    """run SQL over matches, player_stats and lineups"""
    tables = Warehouse(spark, args.warehouse).read()
    _write_or_show(
        reporting.run_sql(tables, args.statement, dict(args.param)), args.output
    )


def _unused(spark: SparkSession, args: argparse.Namespace) -> None:
    """list the folders that no table of a warehouse or stream uses any more"""
    for folder in unused_writes(spark, args.warehouse):
        print(folder)


def _run(spark: SparkSession, args: argparse.Namespace) -> None:
    """run a ready-made job on a folder of input tables"""
    _write_or_show(get_builtin_jobs()[args.job](spark, args.data), args.output)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser("touchline", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    flag_help = {
        "--data": "folder of the input tables",
        "--warehouse": "root folder of the warehouse",
        "--other": "root folder of the warehouse to compare with",
        "--landing": "folder in which the player files land",
        "--output": "new folder for the whole result, as Parquet",
    }

    def add_command(
        name: str, handler: Callable, *required_flags: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(action=handler)
        for flag in required_flags:
            subparser.add_argument(flag, required=True, help=flag_help[flag])
        return subparser

    load = add_command("load", _load, "--data", "--warehouse")
    load.add_argument("--mode", type=Mode, choices=list(Mode), default=Mode.RESUME)
    load.add_argument(
        "--reset", action="store_true", help="discard all seasons, if confirmed"
    )
    load.add_argument(
        "--yes", action="store_true", help="confirm the reset without being asked"
    )
    load.add_argument(
        "--strict", action="store_true", help="write nothing if a row is rejected"
    )
    reset = add_command("reset", _reset, "--warehouse")
    reset.add_argument(
        "--yes", action="store_true", required=True, help="confirm the reset"
    )
    ingest = add_command("take", _take, "--data", "--warehouse", "--landing")
    relink = add_command("relink", _relink, "--data", "--warehouse")
    relink.add_argument(
        "--accept", action="store_true", help="accept suggested rules first"
    )
    unify = add_command("unify", _unify, "--data", "--warehouse")
    delete = add_command("delete", _delete, "--warehouse")
    delete.add_argument("condition", help="an SQL condition on the columns of matches")
    delete.add_argument(
        "--yes", action="store_true", required=True, help="confirm the delete"
    )
    add_command("compare", _compare, "--warehouse", "--other", "--output")
    add_command("index", _index, "--warehouse")
    find = add_command("find", _find, "--warehouse")
    find.add_argument("column", choices=list(LOOKUPS))
    find.add_argument("value")
    audit = add_command("audit", _audit, "--data", "--warehouse")
    add_command("report", _report, "--warehouse", "--output")
    sql = add_command("sql", _sql, "--warehouse")
    sql.add_argument("statement", help="a query, with parameters written :name")
    sql.add_argument(
        "--param", nargs=2, action="append", default=[], metavar=("NAME", "VALUE")
    )
    add_command("unused", _unused, "--warehouse")
    run = add_command("run", _run, "--data")
    run.add_argument(
        "job", choices=sorted(get_builtin_jobs()), metavar="JOB", help="%(choices)s"
    )
    for subparser in (load, audit):
        subparser.add_argument(
            "--seasons", nargs="+", help="season labels; all if left out"
        )
    for subparser in (load, audit, ingest, relink, unify):
        subparser.add_argument(
            "--built-in-rules",
            action="store_true",
            help="use Spanish rows for absent rule tables",
        )
    for subparser in (sql, find, run):
        subparser.add_argument("--output", help=flag_help["--output"])
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected subcommand."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("touchline").setLevel(logging.INFO)
    args.action(build_session(), args)
