"""Decide which missing values are worth paying for. Input tables are read as Parquet."""

import inspect
from argparse import (
    ArgumentParser,
    BooleanOptionalAction,
    Namespace,
    RawDescriptionHelpFormatter,
)
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import timedelta
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from gapwise.jobs.acquisition import run_acquisition, run_configured
from gapwise.jobs.backtest import run_backtest, write_report
from gapwise.jobs.datasets import (
    Trial,
    backtest_csv,
    backtest_samples,
    export_drift_data_set,
)
from gapwise.jobs.loads import process_load
from gapwise.operators.bayes import predict_naive_bayes
from gapwise.operators.refitting import predict_tree
from gapwise.policy import CHOICES, SCORERS, Policy
from gapwise.queries import (
    acquisition,
    backtests,
    budgets,
    live,
    prediction,
    preparation,
    scoring,
    selection,
)
from gapwise.session import get_or_create_session
from gapwise.sources.csv import CsvInference, merge_part_files, read_lines
from gapwise.sources.feed import Feed
from gapwise.sources.store import publish_tables
from gapwise.sources.tables import INSTANCES
from gapwise.streaming.buying import acquire_in_event_order, acquire_on_arrival
from gapwise.streaming.outputs import Outputs

CLASSIFIERS = {"bayes": predict_naive_bayes, "tree": predict_tree}
_QUERY_MODULES = (
    acquisition,
    backtests,
    budgets,
    live,
    prediction,
    preparation,
    scoring,
    selection,
)
QUERIES = {
    name: function
    for module in _QUERY_MODULES
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}


def main(arguments: Sequence[str] | None = None) -> None:
    """Run one command. Bad settings are refused before Spark starts."""
    parser = _build_parser()
    args = parser.parse_args(arguments)
    try:
        args.policy, args.trial = _settings(Policy, args), _settings(Trial, args)
    except ValueError as error:
        parser.error(str(error))
    args.run(SparkSession.getActiveSession() or get_or_create_session(), args)


def _acquire(spark: SparkSession, args: Namespace) -> None:
    """Buy missing values for stored records."""
    if args.settings:
        settings = spark.read.parquet(args.settings)
        run_configured(*_read_inputs(spark, args), settings, args.output, args.policy)
    else:
        run_acquisition(*_read_inputs(spark, args), args.output, args.policy)


def _load(spark: SparkSession, args: Namespace) -> None:
    """Buy for one scheduled load, continuing from the state in the output folder."""
    process_load(*_read_inputs(spark, args), args.output, args.number, args.policy)


def _live(spark: SparkSession, args: Namespace) -> None:
    """Buy for the files that arrive in the observed folder, resuming where it last stopped."""
    trigger = {"processingTime": args.every} if args.every else {}
    outputs = Outputs(spark, args.output, **trigger)
    start = acquire_in_event_order if args.event_order else acquire_on_arrival
    feed = Feed(spark, args.observed, args.schema, delay=timedelta(seconds=args.delay))
    start(feed, spark.read.parquet(args.provider), outputs, args.policy)
    outputs.wait()


def _backtest(spark: SparkSession, args: Namespace) -> None:
    """Report what a policy would have done on stored records with their real gaps."""
    run_backtest(
        *_read_inputs(spark, args),
        args.output,
        args.policy,
        CLASSIFIERS[args.classifier],
    )
    write_report(spark, args.output, f"{args.output}/report")


def _backtest_csv(spark: SparkSession, args: Namespace) -> None:
    """Hide values of labelled CSV files, buy them back and report the effect."""
    lines = read_lines(spark, args.input)
    predict = CLASSIFIERS[args.classifier]
    lines = merge_part_files(lines) if args.parts else lines
    layout = CsvInference(args.target or -1, tuple(args.ignore), args.numeric_share)
    backtest_csv(lines, layout, args.output, args.trial, args.policy, predict)
    write_report(spark, args.output, f"{args.output}/report", "file_id string")


def _backtest_samples(spark: SparkSession, args: Namespace) -> None:
    """Hide values of samples of named readings, buy them back and report the effect."""
    samples = spark.read.parquet(args.input)
    predict = CLASSIFIERS[args.classifier]
    backtest_samples(samples, args.output, args.trial, args.policy, predict)
    key = samples.select("dataset_id").schema.toDDL()
    write_report(spark, args.output, f"{args.output}/report", key)


def _drift_data(spark: SparkSession, args: Namespace) -> None:
    """Write a CSV data set whose important feature changes."""
    switch_at = args.size // 2 if args.switch_at is None else args.switch_at
    export_drift_data_set(spark, args.size, switch_at, args.output, args.trial.seed)


def _query(spark: SparkSession, args: Namespace) -> None:
    """Store the result of a ready-made query over a folder of input tables."""
    publish_tables(args.output, **{args.name: QUERIES[args.name](spark, args.data)})


def _read_inputs(spark: SparkSession, args: Namespace) -> tuple[DataFrame, DataFrame]:
    return spark.read.parquet(args.observed), spark.read.parquet(args.provider)


def _settings(kind: type, args: Namespace) -> Policy | Trial:
    given = {field.name: getattr(args, field.name, None) for field in fields(kind)}
    return kind(**{name: value for name, value in given.items() if value is not None})


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="gapwise", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(run: Callable, *paths: str, buys: bool = True) -> ArgumentParser:
        name = run.__name__.strip("_").replace("_", "-")
        options = commands.add_parser(name, help=run.__doc__, description=run.__doc__)
        options.set_defaults(run=run)
        for path in (*paths, "output"):
            options.add_argument(f"--{path}", required=True, metavar="PATH")
        if buys:
            _add_policy_options(options)
        return options

    records = ("observed", "provider")
    command(_acquire, *records).add_argument(
        "--settings", help="a table of settings per stream"
    )
    command(_load, *records).add_argument(
        "--number", type=int, required=True, help="must rise"
    )

    options = command(_live, *records)
    options.add_argument(
        "--schema", default=INSTANCES.schema, help="of the arriving files"
    )
    options.add_argument(
        "--event-order", action="store_true", help="decide by event time"
    )
    options.add_argument(
        "--delay", type=float, default=1, help="seconds of disorder to wait out"
    )
    options.add_argument(
        "--every", help="keep running with this trigger, such as '1 minute'"
    )

    command(_backtest, *records).add_argument(
        "--classifier", choices=CLASSIFIERS, default="bayes"
    )
    on_csv = command(_backtest_csv, "input")
    on_csv.add_argument(
        "--target", help="the class column; each file's last if not given"
    )
    on_csv.add_argument(
        "--ignore", nargs="+", default=(), help="columns that are no features"
    )
    on_csv.add_argument(
        "--numeric-share", type=float, default=0.9, help="in a numeric column"
    )
    on_csv.add_argument(
        "--parts", action="store_true", help="a folder's files are one data set"
    )
    for options in (on_csv, command(_backtest_samples, "input")):
        options.add_argument("--classifier", choices=CLASSIFIERS, default="tree")
        options.add_argument("--missing-rate", type=Decimal)
        options.add_argument("--max-records", type=int)
        options.add_argument("--encode", action=BooleanOptionalAction)

    options = command(_drift_data, buys=False)
    options.add_argument("--size", type=int, required=True)
    options.add_argument("--switch-at", type=int, help="halfway if not given")
    options.add_argument("--seed", type=int)

    options = command(_query, "data", buys=False)
    options.add_argument(
        "name", choices=QUERIES, metavar="name", help="one of the queries below"
    )
    options.formatter_class = RawDescriptionHelpFormatter
    options.epilog = "\n".join(
        f"{name}: {query.__doc__.splitlines()[0]}" for name, query in QUERIES.items()
    )
    return parser


def _add_policy_options(options: ArgumentParser) -> None:
    group = options.add_argument_group(
        "policy", "see gapwise.policy.Policy for their meaning"
    )
    for name, choices in (CHOICES | {"scorer": SCORERS}).items():
        group.add_argument(f"--{name.replace('_', '-')}", choices=choices)
    for name in ("k", "window-size", "budget-window", "seed"):
        group.add_argument(f"--{name}", type=int)
    for name in ("budget-rate", "base-cost", "penalty"):
        group.add_argument(f"--{name}", type=Decimal)
    group.add_argument("--feedback", action=BooleanOptionalAction)
