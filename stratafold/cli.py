"""Build, load and read a dimensional warehouse on Spark."""

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from stratafold import catalog
from stratafold.models import actors, graph, players, traffic
from stratafold.models.corrections import apply_corrections, corrected_seasons
from stratafold.models.deliveries import TEAM_FIELDS
from stratafold.plans.catch_up import catch_up
from stratafold.plans.late_hits import apply_late_hits
from stratafold.plans.new_games import append_games
from stratafold.plans.purge import purge_users, without_purged_users
from stratafold.plans.rebuild import MODELS, RAW_TABLES, Periods, rebuild, reset_model
from stratafold.queries import get_all_queries
from stratafold.reports.as_of import REPORTS, build_reports_as_of
from stratafold.scratch import scratch_scope
from stratafold.session import build_session
from stratafold.sources import SchemaMismatch, Sources
from stratafold.sources.csv import read_csv
from stratafold.sources.schemas import SCHEMAS
from stratafold.streaming import web
from stratafold.streaming.actors import actor_history
from stratafold.streaming.games import game_facts
from stratafold.streaming.runner import read_source_stream
from stratafold.tables import ChangedPeriod, MissingPeriod, RejectedBatch, Warehouse

Command = Callable[[SparkSession, Namespace], DataFrame | None]

# Maps each streaming job to the raw table it reads from its inbox directory.
STREAM_SOURCES = {
    "clean-hits": "web_events",
    "user-datelists": "web_events",
    "host-arrays": "web_events",
    "user-sessions": "web_events",
    "game-facts": "game_details",
    "actor-history": "actor_films",
}

_PATH_OPTION_HELP = {
    "sources": "folder of the raw tables, as <name>.parquet",
    "warehouse": "folder of the model tables",
    "inbox": "folder in which new Parquet files land",
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a CLI command and show or write its result, if any."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("stratafold").setLevel(logging.INFO)
    with scratch_scope():
        try:
            result = args.run(SparkSession.getActiveSession() or build_session(), args)
        except (ChangedPeriod, MissingPeriod, RejectedBatch, SchemaMismatch) as exc:
            raise SystemExit(f"stratafold: {exc}") from exc
        if result is not None and args.output:
            result.write.parquet(args.output)
        elif result is not None:
            result.show(args.rows, truncate=60)


def _read_csv(spark: SparkSession, args: Namespace) -> DataFrame:
    """Read CSV files as a raw table, to be stored with --output."""
    schema = TEAM_FIELDS if args.table == "teams" else SCHEMAS[args.table]
    return read_csv(
        spark, args.path, schema, not args.no_header, "\r\n" if args.crlf else "\n"
    )


def _rebuild(spark: SparkSession, args: Namespace) -> DataFrame:
    """Build all twelve model tables, or resume an interrupted build."""
    return rebuild(spark, args.sources, args.warehouse, _parse_periods(args))


def _reset(spark: SparkSession, args: Namespace) -> DataFrame:
    """Rebuild one model table and its downstream tables from scratch."""
    return reset_model(
        spark, args.sources, args.warehouse, args.model, _parse_periods(args)
    )


def _load_season(spark: SparkSession, args: Namespace) -> None:
    """Advance the player dimension and its history by one season."""
    warehouse = _open_warehouse(spark, args)
    seasons = corrected_seasons(
        warehouse, Sources(spark, args.sources).read("player_seasons")
    )
    snapshots = players.load_season(warehouse, seasons, args.season).read()
    players.PLAYERS_SCD.load(warehouse, players.states(snapshots), args.season)


def _load_year(spark: SparkSession, args: Namespace) -> None:
    """Advance the actor dimension and its history by one year."""
    warehouse = _open_warehouse(spark, args)
    credits = Sources(spark, args.sources).read("actor_films")
    snapshots = actors.load_year(warehouse, credits, args.year).read()
    actors.ACTORS_SCD.load(warehouse, snapshots, args.year)


def _add_games(spark: SparkSession, args: Namespace) -> None:
    """Append the new games in a delivery to the facts, vertices and edges."""
    delivery = Sources(spark, args.sources)
    teams = delivery.read("teams") if args.with_teams else None
    append_games(
        args.warehouse, delivery.read("games"), delivery.read("game_details"), teams
    )


def _add_pairs(spark: SparkSession, args: Namespace) -> None:
    """Add a season's missing games to the teammate and opponent edges."""
    details, games = map(Sources(spark, args.sources).read, ("game_details", "games"))
    season_details = details.join(
        games.where(f"season = {args.season}"), "game_id", "left_semi"
    )
    graph.add_pairs(_open_warehouse(spark, args), season_details)


def _catch_up(spark: SparkSession, args: Namespace) -> DataFrame:
    """Load a range of days into all web models, resuming where the last run stopped."""
    warehouse, (events, devices) = _open_warehouse(spark, args), _read_web_sources(
        spark, args
    )
    return catch_up(warehouse, events, devices, args.first, args.last, args.max_loads)


def _apply_late_hits(spark: SparkSession, args: Namespace) -> None:
    """Update all web models with late-arriving hits received since a given date."""
    events, devices = _read_web_sources(spark, args)
    late_hits = events.where(
        f"{traffic.IS_LATE} AND received_at >= TIMESTAMP_NTZ '{args.since}'"
    )
    apply_late_hits(_open_warehouse(spark, args), events, devices, late_hits)


def _purge_users(spark: SparkSession, args: Namespace) -> None:
    """Remove users from all web models, including past snapshots and host totals."""
    users = spark.sql(
        "SELECT explode(:ids) AS user_id", args={"ids": lit(args.user_ids)}
    )
    purge_users(args.sources, args.warehouse, users)


def _correct_seasons(spark: SparkSession, args: Namespace) -> None:
    """Restate the player dimension and its history for corrected season rows."""
    names = ("player_seasons", "player_season_corrections")
    apply_corrections(
        _open_warehouse(spark, args), *map(Sources(spark, args.sources).read, names)
    )


def _apply_late_credits(spark: SparkSession, args: Namespace) -> DataFrame:
    """Restate the actor tables for late credits, and show what changed in one version."""
    credits = Sources(spark, args.sources).read("actor_films")
    warehouse = _open_warehouse(spark, args)
    first_year = actors.ACTORS_SCD.first_period(warehouse, actors.ACTORS)
    return actors.restate_history(warehouse, credits, first_year, args.as_of)


def _stream(spark: SparkSession, args: Namespace) -> None:
    """Keep a table up to date by streaming new files from an inbox directory."""
    warehouse = _open_warehouse(spark, args)
    sources = Sources(spark, args.sources)
    interval = args.every
    stream = read_source_stream(
        spark, STREAM_SOURCES[args.job], args.inbox, args.files_per_batch
    )
    jobs = {
        "clean-hits": lambda: web.clean_hits(
            stream, sources.read("devices"), warehouse, interval
        ),
        "user-datelists": lambda: web.user_datelists(stream, warehouse, interval),
        "host-arrays": lambda: web.host_arrays(stream, warehouse, interval),
        "user-sessions": lambda: web.user_sessions(stream, warehouse, interval),
        "game-facts": lambda: game_facts(
            stream, sources.read("games"), warehouse, interval
        ),
        "actor-history": lambda: actor_history(
            stream, warehouse, *args.years, interval
        ),
    }
    jobs[args.job]().awaitTermination()


def _compact(spark: SparkSession, args: Namespace) -> None:
    """Compact small files and revisions, and print the folders no table references any more."""
    for table in catalog.list_published_tables(_open_warehouse(spark, args)):
        table.compact()
        for folder in table.unused_folders():
            print(folder)


def _sql(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a Spark SQL statement over the stored tables."""
    catalog.register_views(_open_warehouse(spark, args))
    return spark.sql(args.statement)


def _report(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a report on the stored tables as of a season and a day."""
    return build_reports_as_of(spark, args.warehouse, args.season, args.day)[args.name]


def _query(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a predefined query over the raw tables."""
    return get_all_queries()[args.name](spark, args.sources)


def _open_warehouse(spark: SparkSession, args: Namespace) -> Warehouse:
    return Warehouse(spark, args.warehouse, bucketed=not args.no_buckets)


def _read_web_sources(
    spark: SparkSession, args: Namespace
) -> tuple[DataFrame, DataFrame]:
    events, devices = map(Sources(spark, args.sources).read, ("web_events", "devices"))
    return without_purged_users(_open_warehouse(spark, args), events), devices


def _parse_periods(args: Namespace) -> Periods:
    return Periods(
        **{field.name: getattr(args, field.name) for field in fields(Periods)}
    )


def _add_period_options(command: ArgumentParser) -> None:
    for field in fields(Periods):
        arg_type = date.fromisoformat if field.type is date else field.type
        option = f"--{field.name.replace('_', '-')}"
        command.add_argument(
            option, type=arg_type, default=field.default, help="default: %(default)s"
        )


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="stratafold", description=__doc__)
    parser.add_argument("--output", help="write the result to this new Parquet folder")
    parser.add_argument(
        "--rows", type=int, default=20, help="rows of the result to show otherwise"
    )
    parser.add_argument(
        "--no-buckets", action="store_true", help="keep out of Spark's catalog"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(name: str, handler: Command, *path_options: str) -> ArgumentParser:
        command = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        command.set_defaults(run=handler)
        for option in path_options:
            command.add_argument(
                f"--{option}", required=True, help=_PATH_OPTION_HELP[option]
            )
        return command

    command = add_command("read-csv", _read_csv)
    command.add_argument("table", choices=RAW_TABLES)
    command.add_argument("path")
    command.add_argument("--no-header", action="store_true")
    command.add_argument("--crlf", action="store_true", help="records end in CR LF")

    _add_period_options(add_command("rebuild", _rebuild, "sources", "warehouse"))
    command = add_command("reset", _reset, "sources", "warehouse")
    command.add_argument("model", choices=[spec.name for spec in MODELS])
    _add_period_options(command)

    add_command("load-season", _load_season, "sources", "warehouse").add_argument(
        "season", type=int
    )
    add_command("load-year", _load_year, "sources", "warehouse").add_argument(
        "year", type=int
    )
    add_command("add-pairs", _add_pairs, "sources", "warehouse").add_argument(
        "season", type=int
    )

    command = add_command("add-games", _add_games, "sources", "warehouse")
    command.add_argument(
        "--with-teams", action="store_true", help="the delivery lists teams too"
    )

    command = add_command("catch-up", _catch_up, "sources", "warehouse")
    command.add_argument("first", type=date.fromisoformat)
    command.add_argument("last", type=date.fromisoformat)
    command.add_argument(
        "--max-loads", type=int, help="stop after this many table loads"
    )

    command = add_command("late-hits", _apply_late_hits, "sources", "warehouse")
    command.add_argument("since", type=date.fromisoformat)

    command = add_command("purge-users", _purge_users, "sources", "warehouse")
    command.add_argument("user_ids", type=int, nargs="+")

    add_command("correct-seasons", _correct_seasons, "sources", "warehouse")
    add_command(
        "late-credits", _apply_late_credits, "sources", "warehouse"
    ).add_argument("as_of", type=int)

    command = add_command("stream", _stream, "sources", "inbox", "warehouse")
    command.add_argument("job", choices=STREAM_SOURCES)
    command.add_argument(
        "--every", help="such as '5 minutes'; default: stop when caught up"
    )
    command.add_argument("--files-per-batch", type=int)
    years = (Periods.first_year, Periods.last_year)
    command.add_argument(
        "--years", type=int, nargs=2, default=years, help="span of actor-history"
    )

    command = add_command("report", _report, "warehouse")
    command.add_argument("name", choices=REPORTS)
    command.add_argument("--season", type=int, default=Periods.last_season)
    command.add_argument("--day", type=date.fromisoformat, default=Periods.snapshot_day)

    add_command("compact", _compact, "warehouse")
    add_command("sql", _sql, "warehouse").add_argument("statement")
    command = add_command("query", _query, "sources")
    command.add_argument(
        "name", choices=sorted(get_all_queries()), metavar="name", help="%(choices)s"
    )
    return parser
