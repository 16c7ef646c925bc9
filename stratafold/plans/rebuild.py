"""Rebuild the whole warehouse, or a single model, from the raw tables."""

import logging
from collections.abc import Callable
from dataclasses import dataclass
from datetime import date
from functools import cache, partial
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession

from stratafold.models import (
    activity,
    actors,
    game_facts,
    graph,
    metrics,
    players,
    traffic,
)
from stratafold.models.corrections import corrected_seasons
from stratafold.models.snapshots import BUILT_FOR, HistoryModel, read_snapshot
from stratafold.operators.unions import union_all
from stratafold.parallel import run_in_parallel
from stratafold.plans.catch_up import WebModel, get_web_models
from stratafold.plans.purge import without_purged_users
from stratafold.scratch import scratch_scope, stage
from stratafold.sources import Sources
from stratafold.tables import TableSpec, Warehouse

logger = logging.getLogger(__name__)

RAW_TABLES = (
    "player_seasons",
    "actor_films",
    "games",
    "game_details",
    "teams",
    "web_events",
    "devices",
)

MODELS = (
    players.PLAYERS,
    players.PLAYERS_SCD.spec,
    actors.ACTORS,
    actors.ACTORS_SCD.spec,
    graph.VERTICES,
    graph.EDGES,
    game_facts.GAME_FACTS,
    activity.USERS.spec,
    activity.USER_DEVICES,
    activity.HOSTS.spec,
    metrics.USER_ARRAYS.spec,
    metrics.HOST_ARRAYS.spec,
)


@dataclass(frozen=True)
class Periods:
    """The periods that a rebuild covers.

    SCD Type 2 tables end one period before their dimension, ready for the next incremental load.
    Date lists get a single snapshot for `snapshot_day`, and monthly arrays cover all web events.
    """

    first_season: int = 1996
    last_season: int = 2022
    first_year: int = 1970
    last_year: int = 2021
    snapshot_day: date = date(2023, 1, 31)


class _LoadStep(NamedTuple):
    spec: TableSpec
    load: Callable[[], object]
    built_for: list[Any] | None = None


# Steps in dependency order: each table is derived from the previous one.
_LoadChain = list[_LoadStep]


def rebuild(
    spark: SparkSession,
    source_path: str,
    target_path: str,
    periods: Periods = Periods(),
) -> DataFrame:
    """Build the twelve model tables under `target_path` and return each table's `row_count`.

    Independent tables are built in parallel, and web events are read once for all five web
    models. Each table is committed atomically, so a rerun on the same target skips completed
    tables and rebuilds those that were interrupted or built for different periods.
    """
    sources = Sources(spark, source_path)
    warehouse = Warehouse(spark, target_path)
    run_in_parallel(spark, sources.check, RAW_TABLES)
    get_visits = cache(
        lambda: stage(
            traffic.aggregate_daily_visits(
                _read_source(sources, warehouse, "web_events")
            )
        )
    )

    def build_career_and_game_models() -> None:
        chains = _build_career_and_game_chains(sources, warehouse, periods)
        run_in_parallel(
            spark,
            _run_chain,
            [_get_pending_steps(warehouse, chain) for chain in chains],
        )

    def build_web_models() -> None:
        chains = _build_web_chains(sources, warehouse, periods.snapshot_day, get_visits)
        if any(
            pending_chains := [_get_pending_steps(warehouse, chain) for chain in chains]
        ):
            get_visits()
            run_in_parallel(spark, _run_chain, pending_chains)

    with scratch_scope():
        run_in_parallel(
            spark, lambda task: task(), [build_career_and_game_models, build_web_models]
        )
    return union_all(_count_rows(warehouse, spec) for spec in MODELS)


def reset_model(
    spark: SparkSession,
    source_path: str,
    target_path: str,
    name: str,
    periods: Periods = Periods(),
) -> DataFrame:
    """Rebuild one model table and its downstream tables, and return each table's `row_count`.

    All of their previous snapshots and versions are dropped, and no other table is written.
    Season corrections and user purges recorded in the warehouse still apply. An interrupted reset
    is safe to retry.
    """
    sources = Sources(spark, source_path)
    warehouse = Warehouse(spark, target_path)
    get_events = partial(_read_source, sources, warehouse, "web_events")
    web_chains = _build_web_chains(sources, warehouse, periods.snapshot_day, get_events)
    for chain in (
        _build_career_and_game_chains(sources, warehouse, periods) + web_chains
    ):
        if name in (table_names := [step.spec.name for step in chain]):
            steps = chain[table_names.index(name) :]
            with scratch_scope():
                _run_chain(steps)
            return union_all(_count_rows(warehouse, step.spec) for step in steps)
    raise ValueError(f"{name} is not one of {[spec.name for spec in MODELS]}")


def _read_source(sources: Sources, warehouse: Warehouse, name: str) -> DataFrame:
    """Read a raw table and apply any corrections or purges recorded in the warehouse."""
    transform = {
        "player_seasons": corrected_seasons,
        "web_events": without_purged_users,
    }.get(name)
    return transform(warehouse, sources.read(name)) if transform else sources.read(name)


def _run_chain(chain: _LoadChain) -> None:
    for step in chain:
        step.load()


def _get_pending_steps(warehouse: Warehouse, chain: _LoadChain) -> _LoadChain:
    """Return the steps starting at the first table that is missing or built for other periods."""
    for index, step in enumerate(chain):
        table = warehouse.table(step.spec)
        if not table.exists or table.marks.get(BUILT_FOR) != step.built_for:
            return chain[index:]
        logger.info("%s is already built", step.spec.name)
    return []


def _count_rows(warehouse: Warehouse, spec: TableSpec) -> DataFrame:
    df = warehouse.table(spec).read()
    return df.selectExpr(f"'{spec.name}' AS table_name", "count(*) AS row_count")


def _build_career_and_game_chains(
    sources: Sources, warehouse: Warehouse, periods: Periods
) -> list[_LoadChain]:
    """Build the player, actor and game load chains. Raw tables are only read when a step runs."""

    def build_source_step(
        spec: TableSpec,
        load: Callable[..., object],
        *source_names: str,
        bounds: list[int] | None = None,
    ) -> _LoadStep:
        read = partial(_read_source, sources, warehouse)
        return _LoadStep(
            spec,
            lambda: load(warehouse, *map(read, source_names), *(bounds or ())),
            bounds,
        )

    def build_scd_step(
        model: HistoryModel,
        upstream: _LoadStep,
        to_states: Callable[[DataFrame], DataFrame],
    ) -> _LoadStep:
        first_period = upstream.built_for[0]
        as_of = upstream.built_for[1] - 1

        def load() -> None:
            dimension = warehouse.table(upstream.spec)
            for period in (first_period, max(first_period, as_of)):
                read_snapshot(dimension, period)
            model.rebuild(warehouse, to_states(dimension.read()), first_period, as_of)

        return _LoadStep(model.spec, load, [first_period, as_of])

    season_bounds = [periods.first_season, periods.last_season]
    year_bounds = [periods.first_year, periods.last_year]
    players_step = build_source_step(
        players.PLAYERS, players.backfill, "player_seasons", bounds=season_bounds
    )
    actors_step = build_source_step(
        actors.ACTORS, actors.backfill, "actor_films", bounds=year_bounds
    )
    return [
        [
            players_step,
            build_scd_step(players.PLAYERS_SCD, players_step, players.states),
        ],
        [
            actors_step,
            build_scd_step(actors.ACTORS_SCD, actors_step, lambda snapshots: snapshots),
        ],
        [build_source_step(graph.EDGES, graph.load_edges, "game_details")],
        [
            build_source_step(
                graph.VERTICES, graph.load_vertices, "games", "game_details", "teams"
            )
        ],
        [
            build_source_step(
                game_facts.GAME_FACTS, game_facts.load, "game_details", "games"
            )
        ],
    ]


def _build_web_chains(
    sources: Sources,
    warehouse: Warehouse,
    snapshot_day: date,
    get_events: Callable[[], DataFrame],
) -> list[_LoadChain]:
    def build_step(model: WebModel) -> _LoadStep:
        def load_arrays() -> None:
            model.seed(warehouse, get_events(), model.latest_day(get_events()))

        def load_date_lists() -> None:
            model.rebuild(warehouse, get_events(), snapshot_day, snapshot_day)

        if isinstance(model, metrics.ArrayModel):
            return _LoadStep(model.spec, load_arrays)
        return _LoadStep(
            model.spec, load_date_lists, [str(snapshot_day), str(snapshot_day)]
        )

    return [[build_step(model)] for model in get_web_models(sources.read("devices"))]
