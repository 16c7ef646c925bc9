"""Community detection by label propagation over members linked by shared groups."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, desc, expr, lit, row_number

from stratafold.operators.joins import Links, lookup_join
from stratafold.operators.pairs import find_large_groups, generate_member_pairs
from stratafold.scratch import StagedResult, stage, stage_with_totals

MAX_PAIRED_GROUP_SIZE = 64
STEPS_PER_STAGE = 5


def propagate_labels(
    members: DataFrame,
    memberships: DataFrame,
    steps: int,
    largest_paired_group: int = MAX_PAIRED_GROUP_SIZE,
) -> DataFrame:
    """Return each `member` and its `label` after `steps` synchronous label propagation rounds.

    Labels start as member ids. In each round, a member casts one vote for its own label, and each
    neighbour casts one vote per shared group for theirs. The label with the most votes wins, with
    ties going to the smallest. `memberships` must be distinct, staged rows of `member` and `group`.

    Small groups are expanded into weighted edges once. Large groups are never expanded into pairs;
    their votes are aggregated per label instead, which gives an identical result.
    """
    large_group_votes = None
    if (
        large_groups := find_large_groups(memberships, ["group"], largest_paired_group)
    ) is not None:
        large_group_votes = _LargeGroupVotes(
            stage(lookup_join(memberships, large_groups, ["group"], "left_semi"))
        )
        memberships = lookup_join(memberships, large_groups, ["group"], "left_anti")

    labels = members.selectExpr("member", "member AS label")
    pending_cleanup: list[StagedResult] = []
    with Links(stage(_build_vote_weights(members, memberships)), ["voter"]) as edges:
        for step in range(1, steps + 1):
            voter_labels = labels.withColumnRenamed("member", "voter")
            votes = edges.join(voter_labels).select("member", "label", "votes")
            if large_group_votes:
                vote_totals, staged_counts = large_group_votes.add_votes(votes, labels)
                pending_cleanup += staged_counts
            else:
                vote_totals = _sum_votes(votes, "member")
            top_label = expr("min(struct(-votes, label)).label AS label")
            labels = vote_totals.groupBy("member").agg(top_label)
            if large_group_votes or step == steps or step % STEPS_PER_STAGE == 0:
                staged_labels = stage_with_totals(labels)
                for stale_result in pending_cleanup:
                    stale_result.folder.discard()
                labels, pending_cleanup = staged_labels.rows, [staged_labels]
    return labels


def _build_vote_weights(members: DataFrame, memberships: DataFrame) -> DataFrame:
    both_directions = (
        "stack(2, a.member, b.member, b.member, a.member) AS (voter, member)"
    )
    neighbours = generate_member_pairs(memberships, ["group"], "member").selectExpr(
        both_directions
    )
    edges = neighbours.union(members.selectExpr("member AS voter", "member"))
    return edges.groupBy("voter", "member").agg(count("*").alias("votes"))


def _sum_votes(votes: DataFrame, *keys: str) -> DataFrame:
    return votes.groupBy(*keys, "label").agg(F.sum("votes").alias("votes"))


class _LargeGroupVotes:
    """Aggregates votes within large groups without generating member pairs.

    Members of the same set of large groups share vote counts, keyed by a 128-bit hash of that set
    (the `circle` column). Among labels that reach a member only through large groups, only the top
    two can win: the first may be the member's own, from which its self-votes must be subtracted.
    """

    def __init__(self, memberships: DataFrame) -> None:
        digest_sql = (
            "struct(bit_xor(xxhash64(1, group)), bit_xor(xxhash64(2, group))) AS circle"
        )
        self._memberships = memberships
        self._circles = stage(
            memberships.groupBy("member").agg(
                expr(digest_sql), count("*").alias("own_votes")
            )
        )
        self._groups = stage(
            memberships.join(self._circles, "member")
            .select("circle", "group")
            .distinct()
        )

    def add_votes(
        self, votes: DataFrame, labels: DataFrame
    ) -> tuple[DataFrame, list[StagedResult]]:
        """Add large-group votes to the small-group `votes` for each member's candidate labels.

        Return the totals and the staged results they depend on, which can be discarded once the
        totals have been materialized.
        """
        member_votes = self._memberships.join(labels, "member").withColumn(
            "votes", lit(1)
        )
        circle_votes = _sum_votes(
            self._groups.join(_sum_votes(member_votes, "group"), "group"), "circle"
        )
        staged_counts = stage_with_totals(circle_votes.toDF("circle", "label", "crowd"))
        rank = row_number().over(
            Window.partitionBy("circle").orderBy(desc("crowd"), "label")
        )
        staged_top_two = stage_with_totals(
            staged_counts.rows.withColumn("place", rank).where("place <= 2")
        )

        top_labels = self._circles.join(staged_top_two.rows, "circle")
        self_vote_offsets = self._circles.join(labels, "member").selectExpr(
            "member", "label", "-own_votes"
        )
        combined_votes = votes.union(self_vote_offsets).union(
            top_labels.selectExpr("member", "label", "0")
        )
        candidates = _sum_votes(combined_votes, "member").join(
            self._circles, "member", "left"
        )
        joined_df = candidates.join(staged_counts.rows, ["circle", "label"], "left")
        vote_totals = joined_df.selectExpr(
            "member", "label", "votes + coalesce(crowd, 0) AS votes"
        )
        return vote_totals, [staged_counts, staged_top_two]
