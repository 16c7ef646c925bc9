"""Classification of a score into four tiers."""

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import when

# Ordered from best to worst.
TIER_LABELS = ("star", "good", "average", "bad")


class TierThresholds(NamedTuple):
    """Exclusive lower bounds on the score for each tier above 'bad'."""

    star: float
    good: float
    average: float

    def classify(self, score: Column) -> Column:
        """Return the tier label for `score`; a null score is 'bad'."""
        return (
            when(score > self.star, "star")
            .when(score > self.good, "good")
            .when(score > self.average, "average")
            .otherwise("bad")
        )
