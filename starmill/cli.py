"""Command-line interface. Run with ``python -m starmill <command>`` or through spark-submit."""

import argparse
import inspect
import json
import logging
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession

from starmill import registry
from starmill.plans.exploration import explore
from starmill.plans.materialization import materialize_from_csv
from starmill.plans.previews import PREVIEW_ROWS, preview_movies, preview_users
from starmill.schemas import ENTITIES
from starmill.session import build_session
from starmill.sources.tables import stream_path
from starmill.store.export import export_entries, redis_connector
from starmill.store.feature_store import FeatureStore
from starmill.store.retention import RETENTION_DAYS, purge_inactive_users
from starmill.streaming.features import LiveFeatureStore

_ENTITIES = {entity.name: entity for entity in ENTITIES}
_JOB_OPTIONS = ("root", "cutoff_ts", "user_id", "movie_id")


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command."""
    parser = _parser()
    args = parser.parse_args(argv)
    if args.command == "list":
        for name, job in registry.jobs().items():
            summary = inspect.getdoc(job).splitlines()[0]
            print(
                f"{name:32}{summary} {_format_flags(registry.get_job_options(job))}".rstrip()
            )
        return
    if args.command == "run":
        unsupported = _get_job_options(args).keys() - registry.get_job_options(
            registry.jobs()[args.job]
        )
        if unsupported:
            parser.error(f"{args.job} does not take {_format_flags(unsupported)}")
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("starmill").setLevel(logging.INFO)
    args.handler(
        SparkSession.getActiveSession() or build_session(f"starmill {args.command}"),
        args,
    )


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="starmill")
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="List the jobs that 'run' offers.")

    def add_command(name: str, handler, *csv_inputs: str) -> argparse.ArgumentParser:
        sub = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        sub.set_defaults(handler=handler)
        for table in csv_inputs:
            sub.add_argument(
                f"--{table}", nargs="+", required=True, help="CSV files or folders"
            )
        return sub

    materialize = add_command("materialize", _materialize, "ratings", "movies")
    materialize.add_argument(
        "--store", required=True, help="root folder of the feature store"
    )
    materialize.add_argument(
        "--run-id", default="", help="repeat it to resume a stopped run"
    )
    materialize.add_argument(
        "--max-rejected", type=float, help="stop above this share of bad rows"
    )

    report = add_command("explore", _explore, "ratings", "movies", "tags")
    report.add_argument(
        "--report", required=True, help="a new folder for the report tables"
    )

    add_command("preview-users", _preview_users, "ratings")
    add_command("preview-movies", _preview_movies, "ratings", "movies")

    get = add_command("get", _get)
    get.add_argument("entity", choices=_ENTITIES)
    get.add_argument("id", type=int)
    get.add_argument("--store", required=True, help="root folder of the feature store")

    lookup = add_command("look-up", _lookup)
    lookup.add_argument("entity", choices=_ENTITIES)
    lookup.add_argument(
        "--requests", required=True, help="Parquet table with the entity's id"
    )
    lookup.add_argument(
        "--store", required=True, help="root folder of the feature store"
    )
    lookup.add_argument(
        "--output", help="a new folder for the result; without it, rows are shown"
    )

    export = add_command("export", _export)
    export.add_argument(
        "--store", required=True, help="root folder of the feature store"
    )
    export.add_argument(
        "--url", required=True, help="the server, as redis://host:port/database"
    )
    export.add_argument(
        "--since", type=int, default=0, help="the version that it last received"
    )

    follow = add_command("follow", _update_incrementally)
    follow.add_argument(
        "--store", required=True, help="root folder of the feature store"
    )
    follow.add_argument(
        "--history", required=True, help="Parquet table of the ratings so far"
    )
    follow.add_argument("--catalog", required=True, help="Parquet table of the movies")
    follow.add_argument(
        "--feed", required=True, help="folder in which new ratings arrive"
    )
    follow.add_argument(
        "--edits", required=True, help="folder in which catalog edits arrive"
    )

    compact = add_command("compact", _compact)
    compact.add_argument(
        "--store", required=True, help="root folder of the feature store"
    )

    erase = add_command("erase", _purge_inactive_users)
    erase.add_argument(
        "--store", required=True, help="root folder of the feature store"
    )
    erase.add_argument(
        "--successor", required=True, help="a new root; repeat it to resume"
    )
    erase.add_argument("--retention-days", type=int, default=RETENTION_DAYS)
    erase.add_argument(
        "--output", help="a new folder for the report; without it, rows are shown"
    )

    snapshot = add_command("snapshot", _print_snapshot_path)
    snapshot.add_argument("entity", choices=_ENTITIES)
    snapshot.add_argument(
        "--store", required=True, help="root folder of the feature store"
    )

    run = add_command("run", _run)
    run.add_argument("job", choices=registry.jobs(), metavar="job")
    run.add_argument("--data", required=True, help="folder that holds <table>.parquet")
    run.add_argument(
        "--output", help="a new folder for the result; without it, rows are shown"
    )
    run.add_argument(
        "--root", help="folder in which the job keeps its store, state or model"
    )
    run.add_argument(
        "--cutoff-ts", type=int, help="start of the held-out period, in epoch seconds"
    )
    run.add_argument("--user-id", type=int, help="the user to trace")
    run.add_argument("--movie-id", type=int, help="the movie to trace")
    return parser


def _materialize(spark: SparkSession, args: argparse.Namespace) -> None:
    """Build both feature tables from CSV and write them to the offline and serving stores."""
    samples = materialize_from_csv(
        spark, args.ratings, args.movies, args.store, args.run_id, args.max_rejected
    )
    print(json.dumps(samples))


def _explore(spark: SparkSession, args: argparse.Namespace) -> None:
    """Profile the ratings, movies and tags CSV exports and write the report tables."""
    tables = explore(spark, args.ratings, args.movies, args.tags, args.report)
    tables["metrics"].orderBy("metric").show(truncate=False)


def _preview_users(spark: SparkSession, args: argparse.Namespace) -> None:
    """Build user features from CSV and show the first rows."""
    preview_users(spark, args.ratings).show(PREVIEW_ROWS)


def _preview_movies(spark: SparkSession, args: argparse.Namespace) -> None:
    """Build movie features from CSV and show the first rows."""
    preview_movies(spark, args.ratings, args.movies).show(PREVIEW_ROWS)


def _get(spark: SparkSession, args: argparse.Namespace) -> None:
    """Print the features of one user or movie from the serving store."""
    print(
        json.dumps(FeatureStore(spark, args.store).get(_ENTITIES[args.entity], args.id))
    )


def _lookup(spark: SparkSession, args: argparse.Namespace) -> None:
    """Enrich each row of a table with user or movie features from the serving store."""
    store = FeatureStore(spark, args.store)
    _write_or_show(
        store.look_up(_ENTITIES[args.entity], spark.read.parquet(args.requests)),
        args.output,
    )


def _export(spark: SparkSession, args: argparse.Namespace) -> None:
    """Export the serving store, or its changes since a given version, to Redis."""
    serving = FeatureStore(spark, args.store).serving
    version = serving.version()
    exported_count = export_entries(
        serving.entries(args.since), redis_connector(args.url)
    )
    print(json.dumps({"keys": exported_count, "version": version}))


def _update_incrementally(spark: SparkSession, args: argparse.Namespace) -> None:
    """Apply new ratings and catalog edits to a store; the first run loads the rating history."""
    job = LiveFeatureStore(spark, args.store)
    job.initialize(spark.read.parquet(args.history), spark.read.parquet(args.catalog))
    feed = stream_path(spark, args.feed, "rating_feed")
    job.catch_up(feed, stream_path(spark, args.edits, "movie_edits"))
    print(json.dumps({"version": job.store.serving.version()}))


def _compact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Compact the serving store so that a key lookup reads a single file."""
    FeatureStore(spark, args.store).serving.compact()


def _purge_inactive_users(spark: SparkSession, args: argparse.Namespace) -> None:
    """Copy the store to a new root, excluding users inactive beyond the retention period."""
    stores = (FeatureStore(spark, root) for root in (args.store, args.successor))
    _write_or_show(purge_inactive_users(*stores, args.retention_days), args.output)


def _print_snapshot_path(spark: SparkSession, args: argparse.Namespace) -> None:
    """Print the path of the current offline snapshot, which any Parquet reader can open."""
    print(FeatureStore(spark, args.store).snapshot_folder(_ENTITIES[args.entity]))


def _run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a job on a directory of Parquet tables."""
    _write_or_show(
        registry.jobs()[args.job](spark, args.data, **_get_job_options(args)),
        args.output,
    )


def _write_or_show(df: DataFrame, output_path: str | None) -> None:
    if output_path:
        df.write.parquet(output_path)
    else:
        df.show()


def _get_job_options(args: argparse.Namespace) -> dict:
    return {
        name: vars(args)[name] for name in _JOB_OPTIONS if vars(args)[name] is not None
    }


def _format_flags(options: Iterable[str]) -> str:
    return " ".join(f"--{name.replace('_', '-')}" for name in options)
