"""Command-line interface to list, describe and run jobs, or to process user-supplied CSV files."""

import argparse
import inspect
import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from lendlens.datasets.loading import load_csv
from lendlens.datasets.profile import profile_csv
from lendlens.datasets.scoring import score_csv, train_on_csv
from lendlens.datasets.study import study_csv
from lendlens.jobs import Job, get_job_registry
from lendlens.plans.policy import DECLINE_THRESHOLD
from lendlens.session import build_session, create_local_session
from lendlens.sources.store import Store


def _build_parser(job_names: Sequence[str]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="lendlens", description="Credit-risk analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="list the jobs")
    describe = subparsers.add_parser(
        "describe", help="show what a job does and returns"
    )
    run = subparsers.add_parser("run", help="run a job and store its result")
    for command in (describe, run):
        command.add_argument("job", choices=job_names, metavar="JOB")
    run.add_argument("data_dir", help="the folder that holds the input tables")

    load = subparsers.add_parser(
        "load", help="load your own CSV files as one typed table"
    )
    profile = subparsers.add_parser(
        "profile", help="infer the types of your own CSV files and profile them"
    )
    study = subparsers.add_parser(
        "study", help="train, choose and test a model on your own CSV files"
    )
    train = subparsers.add_parser(
        "train", help="fit a default model to your own CSV files and save it"
    )
    score = subparsers.add_parser(
        "score", help="score CSV files with a model that was saved by train"
    )
    for command in (load, profile, study, train, score):
        command.add_argument(
            "path", help="a CSV file with a header, or a folder of such files"
        )
    for command in (profile, study, train):
        command.add_argument(
            "--target",
            required=command is not profile,
            help="the column with the 0/1 outcome",
        )
    for command in (study, train):
        command.add_argument(
            "--key", required=True, help="the column that identifies a row"
        )
        command.add_argument(
            "--ignore",
            nargs="*",
            default=[],
            metavar="COLUMN",
            help="columns that are no features",
        )
    study.add_argument(
        "--miss-cost",
        type=float,
        default=3,
        help="what a missed 1 costs, in false alarms",
    )
    score.add_argument("--model", required=True, help="the folder that train wrote to")
    score.add_argument(
        "--threshold",
        type=float,
        default=DECLINE_THRESHOLD,
        help="the probability from which to decline",
    )

    for command in (run, load, profile, study, train, score):
        command.add_argument(
            "--out",
            help="the folder for the outputs (default: a new one in spark.checkpoint.dir)",
        )
        command.add_argument(
            "--local",
            type=int,
            metavar="CORES",
            help="run on this machine, not under spark-submit",
        )
        command.add_argument(
            "--show",
            type=int,
            default=0,
            metavar="ROWS",
            help="also print this many rows",
        )
    return parser


def _run_job(jobs: Mapping[str, Job], args: argparse.Namespace) -> DataFrame:
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("lendlens").setLevel(logging.INFO)
    spark = create_local_session(args.local) if args.local else build_session()
    store = Store(spark, args.out)
    match args.command:
        case "load":
            return load_csv(spark, args.path, store.root)
        case "profile":
            return profile_csv(spark, args.path, args.target, store.root)
        case "study":
            column_args = args.key, args.target, args.ignore
            return study_csv(
                spark, args.path, *column_args, miss_cost=args.miss_cost, out=store.root
            )
        case "train":
            train_on_csv(
                spark, args.path, args.key, args.target, args.ignore, store.root
            )
            return store.read("leakage_audit")
        case "score":
            return score_csv(spark, args.path, args.model, args.threshold, store.root)
    job = jobs[args.job]
    job_kwargs = (
        {"out": store.root} if "out" in inspect.signature(job).parameters else {}
    )
    return store.write("result", job(spark, args.data_dir, **job_kwargs))


def main(argv: Sequence[str] | None = None) -> None:
    """Parse ``argv``, which defaults to the command-line arguments, and run the requested command."""
    jobs = get_job_registry()
    args = _build_parser(sorted(jobs)).parse_args(argv)
    if args.command == "list":
        for name in sorted(jobs):
            print(f"{name:34}{inspect.getdoc(jobs[name]).splitlines()[0]}")
    elif args.command == "describe":
        print(f"{inspect.getdoc(jobs[args.job])}\n\nReturns: {jobs[args.job].schema}")
    else:
        result_df = _run_job(jobs, args)
        if args.show:
            result_df.show(args.show, truncate=False)
