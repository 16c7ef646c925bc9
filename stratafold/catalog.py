"""Registry of all tables the jobs can write, used to query a warehouse with Spark SQL."""

from stratafold.models import (
    corrections,
    credits,
    deliveries,
    game_facts,
    metrics,
    visitors,
)
from stratafold.plans.catch_up import LOAD_LOG
from stratafold.plans.purge import PURGED_USERS
from stratafold.plans.rebuild import MODELS
from stratafold.streaming import web
from stratafold.streaming.actors import LIVE_ACTOR_HISTORY
from stratafold.streaming.games import LIVE_GAME_FACTS
from stratafold.tables import Table, Warehouse

TABLES = (
    *MODELS,
    corrections.SEASON_CORRECTIONS,
    credits.CREDITS,
    credits.REJECTED_CREDITS,
    game_facts.DAILY_APPEARANCES,
    metrics.DENSE_HOST_ARRAYS.spec,
    metrics.HOST_MONTHS,
    visitors.VISITOR_SKETCHES,
    deliveries.DELIVERED_TEAMS,
    deliveries.REJECTED_TEAM_LINES,
    deliveries.DELIVERED_HITS,
    deliveries.REJECTED_HIT_LINES,
    web.CLEAN_HITS,
    web.LIVE_DATELISTS,
    web.LIVE_HOST_ARRAYS,
    web.SESSIONS,
    LIVE_GAME_FACTS,
    LIVE_ACTOR_HISTORY,
    LOAD_LOG,
    PURGED_USERS,
)


def list_published_tables(warehouse: Warehouse) -> list[Table]:
    """Return the tables that have been published in the warehouse."""
    return [table for table in map(warehouse.table, TABLES) if table.exists]


def register_views(warehouse: Warehouse) -> None:
    """Register the current version of each published table as a temp view of the same name."""
    for table in list_published_tables(warehouse):
        table.read().createOrReplaceTempView(table.spec.name)
