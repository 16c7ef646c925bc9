"""The cumulative actor dimension and its SCD Type 2 history of quality class and activity."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, when

from stratafold.functions.tiers import TIER_LABELS, TierThresholds
from stratafold.models.snapshots import (
    BUILT_FOR,
    HistoryModel,
    load_next_period,
    recompute_yearly_snapshots,
    write_seed_partitions,
)
from stratafold.operators.cumulative import Cumulative, forward_fill_periods
from stratafold.operators.scd import Type2History
from stratafold.operators.skew import HotKeys
from stratafold.scratch import stage
from stratafold.session import get_shuffle_partitions
from stratafold.tables import MissingPeriod, Table, TableSpec, Warehouse

# Mean film rating that a year must exceed to be classified as star, good or average.
QUALITY_TIERS = TierThresholds(star=8, good=7, average=6)

# Matches late-arriving credits: those received after their film year was loaded.
IS_LATE = "coalesce(year(received_on) > film_year, false)"

_HAS_TITLE = "film IS NOT NULL"

ACTORS = TableSpec(
    name="actors",
    columns={
        "actor": "string",
        "current_year": "int",
        "films": "array<struct<film:string,votes:int,rating:float,filmid:string>>",
        "quality_class": "string",
        "is_active": "boolean",
    },
    key=("actor", "current_year"),
    partition_by="current_year",
    labels={"quality_class": TIER_LABELS},
    bucket_by=("actor",),
    sort_by=("actor",),
)

ACTORS_SCD = HistoryModel(
    TableSpec(
        name="actors_history_scd",
        columns={
            "actor": "string",
            "quality_class": "string",
            "is_active": "boolean",
            "start_date": "int",
            "end_date": "int",
            "current_year": "int",
        },
        key=("actor", "start_date", "current_year"),
        partition_by="current_year",
        labels={"quality_class": TIER_LABELS},
        sort_by=("actor", "start_date"),
    ),
    Type2History(["actor"], ["quality_class", "is_active"], "start_date", "end_date"),
)

_FILMOGRAPHIES = Cumulative(
    ["actor"], period="period", history="films", as_of="current_year"
)


def snapshots(credits: DataFrame, first: int, last: int) -> DataFrame:
    """Build actor snapshots for years `first` to `last`, listing all credits from `first` onward.

    An actor with earlier credits is still included, with no films until their next credit.
    """
    return _build_cumulative_snapshots(
        _aggregate_by_period(credits, first, last, f"film_year >= {first}"), first, last
    )


def build_snapshot_as_of(credits: DataFrame, year: int) -> DataFrame:
    """Build the snapshot for `year` in one pass, equivalent to loading each year incrementally."""
    return _build_cumulative_snapshots(
        _aggregate_by_period(credits, year, year, _HAS_TITLE), year, year
    )


def build_next_snapshot(
    previous: DataFrame, credits: DataFrame, year: int
) -> DataFrame:
    """Build the snapshot for `year` from the previous snapshot and the new year's credits.

    Untitled credits count towards quality class and activity but are excluded from `films`.
    """
    current = _aggregate_by_period(
        credits.where(col("film_year") == year), year, year, _HAS_TITLE
    )
    return ACTORS.conform(
        _add_class_and_activity(_FILMOGRAPHIES.step(previous, current, year))
    )


def aggregate_yearly_ratings(credits: DataFrame) -> DataFrame:
    """Compute `rating_sum` and the `rated` count per actor and year, additive across batches."""
    grouped = credits.where("film_year IS NOT NULL").groupBy("actor", "film_year")
    return grouped.agg(
        F.sum("rating").alias("rating_sum"), count("rating").alias("rated")
    )


def derive_actor_states(rating_totals: DataFrame, first: int, last: int) -> DataFrame:
    """Derive each actor's quality class and activity for years `first` to `last`, without films."""
    mean_ratings = rating_totals.groupBy("actor", "film_year").agg(
        expr("try_divide(sum(rating_sum), sum(rated)) AS mean_rating")
    )
    return _add_class_and_activity(
        forward_fill_periods(
            mean_ratings, ["actor"], "film_year", "current_year", last, first
        )
    )


def backfill(warehouse: Warehouse, credits: DataFrame, first: int, last: int) -> Table:
    """Overwrite the actors table with the snapshots for years `first` to `last`."""
    periods = _aggregate_by_period(credits, first, last, f"film_year >= {first}")
    # Repartition explicitly: the output is far larger than the input Spark would size tasks by.
    repartitioned = periods.repartition(
        get_shuffle_partitions(warehouse.spark), "actor"
    )
    rows = _build_cumulative_snapshots(
        repartitioned, first, last, HotKeys.find(credits, ["actor"])
    )
    table = warehouse.table(ACTORS)
    table.replace(rows, {BUILT_FOR: [first, last]})
    return table


def seed(warehouse: Warehouse, credits: DataFrame, year: int) -> Table:
    """Write an initial snapshot of all years through `year` as the base for incremental loads."""
    return write_seed_partitions(
        warehouse.table(ACTORS), build_snapshot_as_of(credits, year), [year]
    )


def load_year(warehouse: Warehouse, credits: DataFrame, year: int) -> Table:
    """Load the snapshot for `year`, reading only the previous snapshot and that year's credits."""
    return load_next_period(
        warehouse,
        ACTORS,
        year,
        step=lambda previous: build_next_snapshot(previous, credits, year),
        seed=lambda: build_snapshot_as_of(credits, year),
    )


def restate_history(
    warehouse: Warehouse, credits: DataFrame, first: int, as_of: int
) -> DataFrame:
    """Recompute all stored snapshots and SCD records for actors with late-arriving credits.

    This ensures later loads build on corrected rows. Returns the changes to version `as_of`.
    """
    history = warehouse.table(ACTORS_SCD.spec)
    if as_of not in (versions := ACTORS_SCD.versions(history)):
        raise MissingPeriod(
            f"{history.spec.name} has no version as of {as_of} to restate"
        )
    affected_actors = stage(credits.where(IS_LATE).select("actor").distinct())
    affected_credits = credits.join(affected_actors, "actor", "left_semi")
    if (dimension := warehouse.table(ACTORS)).exists:
        affected_credits = stage(affected_credits)
        rows = recompute_yearly_snapshots(
            dimension,
            backfill=lambda first, last: snapshots(affected_credits, first, last),
            seed=lambda year: build_snapshot_as_of(affected_credits, year),
            step=lambda previous, year: build_next_snapshot(
                previous, affected_credits, year
            ),
        )
        dimension.upsert(rows)
    states = derive_actor_states(
        aggregate_yearly_ratings(affected_credits), first, versions[-1]
    )
    restated = ACTORS_SCD.restate(warehouse, states)
    return ACTORS_SCD.history.changes(history.read([as_of]), restated.read([as_of]))


def _aggregate_by_period(
    credits: DataFrame, first: int, last: int, film_filter: str
) -> DataFrame:
    """Aggregate credits per actor and year into a sorted film list and a mean rating.

    `film_filter` restricts only the list, not the mean. Years before `first` have no snapshot of
    their own, so they are grouped into the row for `first`.
    """
    entry_sql = (
        f"if({film_filter}, struct(film_year, filmid, film, votes, rating), NULL)"
    )
    return (
        credits.where(col("film_year") <= last)
        .groupBy("actor", expr(f"greatest(film_year, {first}) AS period"))
        .agg(
            expr(f"sort_array(collect_list({entry_sql})) AS entries"),
            expr("max(film_year) AS film_year"),
            expr(f"avg(if(film_year >= {first}, rating, NULL)) AS mean_rating"),
        )
        .selectExpr(
            "* EXCEPT (entries)",
            "arrays_zip(entries.film, entries.votes, entries.rating, entries.filmid) AS films",
        )
    )


def _build_cumulative_snapshots(
    periods: DataFrame, first: int, last: int, hot_keys: HotKeys | None = None
) -> DataFrame:
    return ACTORS.conform(
        _add_class_and_activity(_FILMOGRAPHIES.backfill(periods, first, last, hot_keys))
    )


def _add_class_and_activity(df: DataFrame) -> DataFrame:
    """Add quality class and activity from the snapshot year only, so inactive actors are 'bad'."""
    is_active = expr("film_year <=> current_year")
    quality_class = QUALITY_TIERS.classify(when(is_active, col("mean_rating")))
    return df.withColumns({"quality_class": quality_class, "is_active": is_active})
