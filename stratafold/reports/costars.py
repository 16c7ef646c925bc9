"""Reports on the co-star graph, which links actors who appear in the same film."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, desc, expr

from stratafold.operators.graph.communities import propagate_labels
from stratafold.operators.graph.distances import shortest_path_lengths
from stratafold.operators.joins import lookup_join, with_group_totals
from stratafold.operators.pairs import generate_member_pairs
from stratafold.scratch import stage


def edges(credits: DataFrame) -> DataFrame:
    """Return one edge per pair of co-stars, with their shared film count and first and last year."""
    valid_credits = credits.where("filmid IS NOT NULL")
    film_years = valid_credits.groupBy("filmid").agg(F.min("film_year").alias("year"))
    casts = lookup_join(
        valid_credits.select("filmid", "actor").distinct(), film_years, ["filmid"]
    )
    return (
        generate_member_pairs(stage(casts), ["filmid"], "actor")
        .groupBy(expr("a.actor AS subject_actor"), expr("b.actor AS object_actor"))
        .agg(
            count("*").alias("num_films"),
            F.min("a.year").alias("first_year"),
            F.max("a.year").alias("last_year"),
        )
    )


def distances_from_busiest(credits: DataFrame) -> DataFrame:
    """Return each actor's hop count from the actor with the most films, or null if unreachable."""
    casts = _stage_cast_memberships(credits)
    actors = _get_distinct_actors(credits)
    by_actor = casts.unionByName(actors, allowMissingColumns=True).groupBy("member")
    top_actor = (
        by_actor.agg(count("group").alias("films"))
        .orderBy(desc("films"), "member")
        .limit(1)
    )
    distances = actors.join(shortest_path_lengths(casts, top_actor), "member", "left")
    return distances.toDF("actor", "hops", "via_actor")


def communities(credits: DataFrame, num_iterations: int = 10) -> DataFrame:
    """Return each actor's community and its size, using label propagation over shared films."""
    labels = propagate_labels(
        _get_distinct_actors(credits), _stage_cast_memberships(credits), num_iterations
    )
    labels_with_size = with_group_totals(
        labels, {("label",): ["count(*) AS community_size"]}
    )
    return labels_with_size.selectExpr(
        "member AS actor", "label AS community", "community_size"
    )


def _get_distinct_actors(credits: DataFrame) -> DataFrame:
    return credits.selectExpr("actor AS member").distinct()


def _stage_cast_memberships(credits: DataFrame) -> DataFrame:
    valid_credits = credits.where("filmid IS NOT NULL")
    return stage(
        valid_credits.selectExpr("actor AS member", "filmid AS group").distinct()
    )
