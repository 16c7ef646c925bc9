"""User segmentation by daily activity pattern."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_position, bit_count, col, expr, lit

from stratafold.functions.masks import MASK_BITS, MASK_DAYS, activity_mask
from stratafold.scratch import stage_with_totals


def segment_users(
    snapshot: DataFrame, num_segments: int = 5, seed: int = 1
) -> DataFrame:
    """Cluster the users of a `users_cumulated` snapshot who were active in its last 31 days.

    Runs k-means on the distinct activity masks, weighted by user count. Segments are numbered
    from least to most active.
    """
    masks = snapshot.select(
        col("user_id").cast("bigint"),
        activity_mask("dates_active", "date").alias("mask"),
    )
    active_users = stage_with_totals(
        masks.where("mask != 0"), varied="min(mask) < max(mask)"
    )
    df, segment = active_users.rows, lit(0)
    if active_users.totals["varied"]:
        bits = ", ".join(
            f"getbit(mask, {MASK_BITS - 1 - age})" for age in range(MASK_DAYS)
        )
        features = array_to_vector(expr(f"array({bits})"))
        mask_counts = df.groupBy("mask").count().withColumn("features", features)
        model = KMeans(
            k=num_segments, weightCol="count", seed=seed, maxIter=50, tol=0.02
        ).fit(mask_counts)
        cluster_activity = [centroid.sum() for centroid in model.clusterCenters()]
        cluster_order = sorted(
            range(len(cluster_activity)), key=cluster_activity.__getitem__
        )
        df = model.transform(df.withColumn("features", features))
        segment = array_position(lit(cluster_order), col("prediction")).cast("int") - 1
    days_active = bit_count("mask").alias("days_active")
    return df.select("user_id", days_active, segment.alias("segment"))
