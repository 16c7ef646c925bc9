"""Career reports built from film credits and the SCD2 actor history."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lag

from stratafold.models.actors import aggregate_yearly_ratings


def class_headcounts(scd_df: DataFrame) -> DataFrame:
    """Return the actor count, new entrants and average years in state for each year and state.

    Rows with the same state and date range are aggregated before being exploded into years, so
    the explode does not grow with the number of actors.
    """
    return (
        scd_df.groupBy("quality_class", "is_active", "start_date", "end_date")
        .agg(count("*").alias("runs"))
        .withColumn("as_of_year", expr("explode(sequence(start_date, end_date))"))
        .groupBy("as_of_year", "quality_class", "is_active")
        .agg(
            expr("sum(runs) AS actors"),
            expr("sum(if(as_of_year = start_date, runs, 0)) AS entered"),
            expr(
                "sum(runs * (as_of_year - start_date + 1)) / sum(runs) AS avg_years_in_state"
            ),
        )
    )


def career_summary(credits: DataFrame) -> DataFrame:
    """Return each actor's career span, longest gap, film count, vote-weighted rating and best film."""
    weighted_filter = "FILTER (WHERE rating IS NOT NULL AND votes > 0)"
    ranking_filter = "FILTER (WHERE rating IS NOT NULL AND filmid IS NOT NULL)"
    sort_key = "struct(-rating, votes IS NULL, -CAST(votes AS BIGINT), filmid)"
    careers = (
        credits.where("film_year IS NOT NULL")
        .groupBy("actor")
        .agg(
            expr("sort_array(collect_set(film_year)) AS years"),
            expr("count(DISTINCT filmid) AS film_count"),
            expr(
                f"sum(CAST(rating AS DOUBLE) * votes) {weighted_filter} / sum(votes) {weighted_filter} AS mean"
            ),
            expr(f"min({sort_key}) {ranking_filter} AS best"),
        )
    )
    gaps_expr = "transform(years, (year, place) -> coalesce(year - get(years, place - 1) - 1, 0))"
    return careers.selectExpr(
        "actor",
        "array_min(years) AS first_year",
        "array_max(years) AS last_year",
        "size(years) AS active_years",
        f"array_max({gaps_expr}) AS longest_break",
        "film_count",
        "mean AS weighted_rating",
        "best.filmid AS best_filmid",
    )


def rating_trend(credits: DataFrame, recent_years: int = 3) -> DataFrame:
    """Return each actor's yearly rating with the previous, rolling and career-to-date averages."""
    career_window = Window.partitionBy("actor").orderBy("film_year")
    recent_window = career_window.rangeBetween(1 - recent_years, 0)
    avg_rating = expr("rating_sum / rated")
    rating_sum = F.sum("rating_sum")
    rating_count = F.sum("rated")
    return aggregate_yearly_ratings(credits.where("rating IS NOT NULL")).select(
        "actor",
        "film_year",
        col("rated").alias("rated_credits"),
        avg_rating.alias("year_rating"),
        lag(avg_rating).over(career_window).alias("previous_rating"),
        (rating_sum.over(recent_window) / rating_count.over(recent_window)).alias(
            "recent_rating"
        ),
        (rating_sum.over(career_window) / rating_count.over(career_window)).alias(
            "career_rating"
        ),
    )
