"""Command line: run one job over folders of text files.

    python -m cinetally highest-rated-lenient RATINGS_IN OUT
    python -m cinetally favourites-end-to-end RATINGS_IN MOVIES_IN COUNTS_OUT GROUPS_OUT

Each job reads every file under its input folders, writes tab-separated text folders,
prints its counters as ``group.name=value`` lines and exits with 0 on success, 1 when
the job fails (for example an unparsable rating in the strict job) and 2 on bad usage.
Spark settings come from ``spark-submit`` or the environment; see ``session.py``.
"""

from __future__ import annotations

import argparse
import sys
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from cinetally.plans import jobs
from cinetally.session import recommended_session
from cinetally.sources.lines import read_lines

Runner = Callable[[SparkSession, argparse.Namespace], jobs.JobResult]


def _favourite_names_end_to_end(spark: SparkSession, a: argparse.Namespace) -> jobs.JobResult:
    jobs.require_paths([a.ratings_in, a.movies_in], [a.out])
    return jobs.run_favourite_names_end_to_end(
        read_lines(spark, a.ratings_in), read_lines(spark, a.movies_in), a.out
    )


def _like_groups_from_favourites(spark: SparkSession, a: argparse.Namespace) -> jobs.JobResult:
    jobs.require_paths([a.favourites_in, a.movies_in], [a.counts_out, a.groups_out])
    return jobs.run_like_groups_from_favourites(
        read_lines(spark, a.favourites_in), read_lines(spark, a.movies_in), a.counts_out, a.groups_out
    )


def _like_groups_from_counts(spark: SparkSession, a: argparse.Namespace) -> jobs.JobResult:
    jobs.require_paths([a.counts_in], [a.out])
    return jobs.run_like_groups_from_counts(read_lines(spark, a.counts_in), a.out)


COMMANDS: dict[str, tuple[list[str], Runner, str]] = {
    "highest-rated-strict": (
        ["ratings_in", "out"],
        lambda s, a: jobs.highest_rated_strict(s, a.ratings_in, a.out),
        "favourite movie id per user from three-column exports; fails on a bad rating",
    ),
    "highest-rated-lenient": (
        ["ratings_in", "out"],
        lambda s, a: jobs.highest_rated_lenient(s, a.ratings_in, a.out),
        "favourite movie id per user, skipping and counting bad lines",
    ),
    "highest-rated-names": (
        ["favourites_in", "movies_in", "out"],
        lambda s, a: jobs.highest_rated_names(s, a.favourites_in, a.movies_in, a.out),
        "favourite hand-off lines joined to the catalogue by movie id",
    ),
    "like-count-groups": (
        ["named_in", "counts_out", "groups_out"],
        lambda s, a: jobs.like_count_groups(s, a.named_in, a.counts_out, a.groups_out),
        "likes per title, then titles grouped by like count",
    ),
    "favourites-end-to-end": (
        ["ratings_in", "movies_in", "counts_out", "groups_out"],
        lambda s, a: jobs.favourites_end_to_end(
            s, a.ratings_in, a.movies_in, a.counts_out, a.groups_out
        ),
        "rating exports and catalogue to titles grouped by like count",
    ),
    "favourite-names-end-to-end": (
        ["ratings_in", "movies_in", "out"],
        _favourite_names_end_to_end,
        "rating exports and catalogue to each user's favourite movie name",
    ),
    "like-groups-from-favourites": (
        ["favourites_in", "movies_in", "counts_out", "groups_out"],
        _like_groups_from_favourites,
        "favourite hand-off lines and catalogue to titles grouped by like count",
    ),
    "like-groups-from-counts": (
        ["counts_in", "out"],
        _like_groups_from_counts,
        "titles grouped by like count from like-count hand-off lines",
    ),
}


def parser() -> argparse.ArgumentParser:
    top = argparse.ArgumentParser(prog="python -m cinetally", description=__doc__.split("\n")[0])
    top.add_argument("--master", help="Spark master, when not launched by spark-submit")
    commands = top.add_subparsers(dest="command", required=True)
    for name, (args, _, help_text) in COMMANDS.items():
        command = commands.add_parser(name, help=help_text, description=help_text)
        for arg in args:
            command.add_argument(arg)
    return top


def main(argv: Sequence[str] | None = None) -> int:
    args = parser().parse_args(argv)
    _, run, _ = COMMANDS[args.command]
    spark = recommended_session(f"cinetally {args.command}", args.master)
    try:
        job = run(spark, args)
    except Exception as error:
        print(f"{args.command} failed: {type(error).__name__}: {error}", file=sys.stderr)
        return 1
    for (group, name), value in sorted(job.report().items()):
        print(f"{group}.{name}={value}")
    for label, path in job.outputs.items():
        print(f"wrote {label}: {path}")
    return 0
