"""Purge users, such as bots, from all stored web models."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from stratafold.models import traffic
from stratafold.parallel import run_in_parallel
from stratafold.plans.catch_up import WebModel, get_web_models
from stratafold.scratch import scratch_scope, stage
from stratafold.sources import Sources
from stratafold.tables import TableSpec, Warehouse

PURGED_USERS = TableSpec("purged_users", {"user_id": "bigint"}, key=("user_id",))


def purge_users(source_path: str, target_path: str, users: DataFrame) -> None:
    """Remove all activity of `users`, identified by `user_id`, from the five web tables.

    The users' rows are deleted from every stored snapshot and month. The hosts they visited are
    recomputed from the source events because distinct counts are not additive. Each table keeps
    its loaded dates, and other users and hosts are unaffected. An interrupted run is safe to retry.

    The users are recorded in `PURGED_USERS` so that a later purge does not reintroduce their hits.
    Replaced files remain until the retention job deletes them.
    """
    spark = users.sparkSession
    warehouse = Warehouse(spark, target_path)
    sources = Sources(spark, source_path)
    events = sources.read("web_events")
    purged_users_table = warehouse.table(PURGED_USERS)
    with scratch_scope():
        users = stage(users.select("user_id").dropna().distinct())
        if users.isEmpty():
            return
        purged_users_table.append(
            users.join(purged_users_table.read(), "user_id", "left_anti")
        )
        purged_hits = traffic.hits(events, "host").join(users, "user_id", "left_semi")
        affected_hosts = stage(purged_hits.select("host").distinct())
        visits = traffic.aggregate_daily_visits(
            events.join(affected_hosts, "host", "left_semi")
        )
        remaining_visits = stage(without_purged_users(warehouse, visits))

        def purge_model(model: WebModel) -> None:
            table = warehouse.table(model.spec)
            if not table.exists:
                return
            if user_id_type := model.spec.columns.get("user_id"):
                table.replace_entities(users.select(col("user_id").cast(user_id_type)))
            else:
                table.replace_entities(
                    affected_hosts, model.recomputed(table, remaining_visits)
                )

        run_in_parallel(spark, purge_model, get_web_models(sources.read("devices")))


def without_purged_users(warehouse: Warehouse, events: DataFrame) -> DataFrame:
    """Filter out purged users' events for later loads and repairs. Anonymous events are kept."""
    return events.join(warehouse.table(PURGED_USERS).read(), "user_id", "left_anti")
