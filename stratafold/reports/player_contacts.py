"""Teammate and opponent statistics for each player.

Results are aggregated from contact rows. Each row records that `player_id` played `together` games
with, and `against` games against, each of `players` other players. When a row represents a single
player, `other` holds that player's ID.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, row_number, struct

from stratafold.models.graph import pair_appearances, get_named_appearances
from stratafold.operators.joins import lookup_join, with_group_totals
from stratafold.operators.pairs import DENSE_GROUP_THRESHOLD, split_dense_groups
from stratafold.scratch import stage

_CONTACT_COLUMNS = "(other, together, against, players)"


def summary(details: DataFrame, crowd_size: int = DENSE_GROUP_THRESHOLD) -> DataFrame:
    """Return each player's teammate and opponent counts, and the most frequent of each.

    Games with more than `crowd_size` players are aggregated without generating pairs, which gives
    the same result.
    """
    appearances = get_named_appearances(details)
    sparse_df, dense_df = split_dense_groups(
        appearances, ["game_id"], "player_id", crowd_size
    )
    contacts = (
        pair_appearances(sparse_df)
        .groupBy("subject_id", "object_id")
        .agg(
            expr("count_if(same_team) AS together"),
            expr("count_if(!same_team) AS against"),
        )
        .selectExpr(
            "stack(2, subject_id, object_id, object_id, subject_id) AS (player_id, other)",
            "together",
            "against",
            "1 AS players",
        )
    )
    if dense_df is not None:
        contacts = _add_dense_group_contacts(contacts, dense_df)

    def count_players(condition: str) -> Column:
        return expr(f"sum(if({condition}, players, 0))")

    def get_top_contact(count_col: str) -> Column:
        is_candidate = f"{count_col} > 0 AND other IS NOT NULL"
        return expr(f"min(struct(-{count_col}, other)) FILTER (WHERE {is_candidate})")[
            "other"
        ]

    return (
        contacts.unionByName(
            details.select("player_id").distinct(), allowMissingColumns=True
        )
        .groupBy("player_id")
        .agg(
            count_players("together > 0").alias("teammates"),
            count_players("against > 0").alias("opponents"),
            count_players("together > 0 AND against > 0").alias("both_ways"),
            get_top_contact("together").alias("top_teammate_id"),
            get_top_contact("against").alias("top_rival_id"),
        )
    )


def _add_dense_group_contacts(contacts: DataFrame, dense_df: DataFrame) -> DataFrame:
    """Add contacts from games too large to self-join. Each player is in at most one such game.

    These contacts are first counted in bulk. If a pair also has an individual contact row, the
    game is added to that row, and an offsetting row with `players` = -1 prevents double counting.
    """
    # A player with a null team abbreviation has no teammates, so give them a unique side.
    side = "struct(team_abbreviation, if(team_abbreviation IS NULL, player_id, 0) AS loner) AS side"
    members = dense_df.selectExpr("player_id", "game_id", side, "player_name AS name")
    pairs = contacts.union(_get_min_id_contacts(members).selectExpr("*", "0", "0", "1"))
    memberships = members.select("player_id", struct("game_id", "side", "name"))
    is_contact = "a.game_id = b.game_id AND a.name != b.name"
    return (
        pairs.join(memberships.toDF("player_id", "a"), "player_id", "left")
        .join(memberships.toDF("other", "b"), "other", "left")
        .selectExpr(
            "*",
            f"if({is_contact} AND a.side = b.side, 1L, 0L) AS mates",
            f"if({is_contact} AND a.side != b.side, 1L, 0L) AS rivals",
        )
        .selectExpr(
            "player_id",
            f"""stack(2, other, together + mates, against + rivals, 1L,
                         other, mates, rivals, -1L) AS {_CONTACT_COLUMNS}""",
        )
        .union(_count_bulk_contacts(members))
    )


def _count_bulk_contacts(members: DataFrame) -> DataFrame:
    counts_df = with_group_totals(
        members,
        {
            ("game_id",): ["count(*) AS everyone"],
            ("game_id", "name"): ["count(*) AS same_name"],
            ("game_id", "side"): ["count(*) AS same_side"],
            ("game_id", "side", "name"): ["count(*) AS same_both"],
        },
    )
    return counts_df.selectExpr("*", "same_side - same_both AS mates").selectExpr(
        "player_id",
        f"stack(2, NULL, 1, 0, mates, NULL, 0, 1, everyone - same_name - mates) AS {_CONTACT_COLUMNS}",
    )


def _get_min_id_contacts(members: DataFrame) -> DataFrame:
    """Return up to seven candidates per member, including its lowest-ID teammate and opponent.

    Only the lowest ID per side and name matters. A member's own name excludes one candidate per
    side, and its own side excludes one opponent per name. After keeping two candidates per side
    and per name, at most four are excluded, so five opponent candidates are enough.
    """

    def keep_lowest_ids(df: DataFrame, n: int, *group_cols: str) -> DataFrame:
        row_num = row_number().over(
            Window.partitionBy("game_id", *group_cols).orderBy("other")
        )
        return df.withColumn("place", row_num).where(col("place") <= n)

    min_ids = members.groupBy("game_id", "side", "name").agg(
        F.min("player_id").alias("other")
    )
    teammates = stage(keep_lowest_ids(min_ids, 2, "side"))
    opponents = keep_lowest_ids(keep_lowest_ids(teammates, 2, "name"), 5)
    teammate_pairs, opponent_pairs = (
        lookup_join(members, candidates.select(*keys, "other"), keys, "inner").select(
            "player_id", "other"
        )
        for candidates, keys in (
            (teammates, ["game_id", "side"]),
            (opponents, ["game_id"]),
        )
    )
    return teammate_pairs.union(opponent_pairs)
