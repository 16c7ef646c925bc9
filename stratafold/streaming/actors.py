"""Streaming job that maintains the SCD Type 2 actor history."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_set, explode, expr
from pyspark.sql.streaming import StreamingQuery

from stratafold.models.actors import ACTORS_SCD, derive_actor_states
from stratafold.streaming.runner import Sink, start
from stratafold.tables import Table, Warehouse
from stratafold.tables.spec import latest_batch_by
from stratafold.tables.table import CommitMetadata

LIVE_ACTOR_HISTORY = replace(
    ACTORS_SCD.spec,
    name="live_actor_history",
    current=latest_batch_by("actor", "current_year"),
)


def actor_history(
    credits: DataFrame,
    warehouse: Warehouse,
    first_year: int,
    as_of: int,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain actor history from `first_year` to `as_of`, handling out-of-order credits.

    The state store holds each actor's rating sums and counts by year. SCD intervals are recomputed
    from these for the actors in a batch, so a late credit can split, merge or extend them. Other
    actors' state and intervals are not read or written. The year range cannot change on restart.
    """

    def aggregate_by_year(agg_func: str) -> str:
        exprs = (
            f"{agg_func}(if(year = {year}, rating, NULL))"
            for year in range(first_year, as_of + 1)
        )
        return f"array({', '.join(exprs)})"

    def replace_intervals(
        table: Table, actors: DataFrame, marks: CommitMetadata
    ) -> None:
        yearly_ratings = actors.withColumn("film_year", explode("years")).selectExpr(
            "actor",
            "film_year",
            f"get(sums, film_year - {first_year}) AS rating_sum",
            f"get(counts, film_year - {first_year}) AS rated",
        )
        table.revise(
            ACTORS_SCD.runs(
                derive_actor_states(yearly_ratings, first_year, as_of), as_of
            ),
            marks,
        )

    # Years before `first_year` only establish that an actor exists, so collapse them into one.
    actor_aggregates = (
        credits.where(f"film_year <= {as_of}")
        .selectExpr("actor", "rating", f"greatest(film_year, {first_year - 1}) AS year")
        .groupBy("actor")
        .agg(
            collect_set("year").alias("years"),
            expr(f"{aggregate_by_year('sum')} AS sums"),
            expr(f"{aggregate_by_year('count')} AS counts"),
        )
    )
    return start(
        actor_aggregates,
        warehouse,
        [Sink(LIVE_ACTOR_HISTORY, replace_intervals)],
        every,
    )
