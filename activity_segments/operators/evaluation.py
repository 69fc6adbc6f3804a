"""Quality of a segmentation: silhouette, contingency against labels, purity, cost.

Inputs are *assignments*: rows with ``slots``, ``active``, ``prediction`` and
optionally ``weight`` (profiles sharing a slot set, default 1) and
``distance`` (squared distance to the assigned centre). Every metric is one or
two aggregations; per-cluster statistics (k x 170 integers) are the only
values collected to the Spark driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from activity_segments.operators.kmeans import Centres, cluster_stats, nearest, silhouette_column
from activity_segments.operators.profiles import compare_vectors


def _weighted(assigned: DataFrame) -> DataFrame:
    return assigned if "weight" in assigned.columns else assigned.withColumn("weight", F.lit(1).cast("long"))


def with_silhouette(assigned: DataFrame, k: int) -> DataFrame:
    """Add ``s``, each row's silhouette, computed from final-assignment cluster statistics."""
    weighted = _weighted(assigned)
    stats = cluster_stats(weighted, k)
    return weighted.withColumn("s", silhouette_column(stats))


def silhouette(assigned: DataFrame, k: int) -> DataFrame:
    """One row: mean silhouette over all profiles (null with fewer than two nonempty clusters) and profiles."""
    scored = with_silhouette(assigned, k)
    return scored.agg(
        F.try_divide(F.sum(F.col("s") * F.col("weight")), F.sum("weight")).alias("silhouette"),
        F.coalesce(F.sum("weight"), F.lit(0)).cast("long").alias("profiles"),
    )


def silhouette_per_cluster(assigned: DataFrame, k: int) -> DataFrame:
    """Per cluster with members: member count and mean silhouette."""
    scored = with_silhouette(assigned, k)
    return scored.groupBy("prediction").agg(
        F.sum("weight").cast("long").alias("members"),
        F.try_divide(F.sum(F.col("s") * F.col("weight")), F.sum("weight")).alias("silhouette"),
    )


def contingency_table(assigned: DataFrame, k: int, label: str = "antenna_id") -> DataFrame:
    """Profiles per (cluster 0..k-1, label present), zeros included. Rows are clusters, columns labels."""
    weighted = _weighted(assigned)
    counts = weighted.groupBy("prediction", F.col(label).alias("label")).agg(F.sum("weight").alias("profiles"))
    labels = weighted.select(F.col(label).alias("label")).distinct()
    grid = labels.select("label", F.explode(F.sequence(F.lit(0), F.lit(k - 1))).alias("prediction"))
    return grid.join(counts, ["prediction", "label"], "left").select(
        F.col("prediction").cast("int").alias("prediction"),
        "label",
        F.coalesce(F.col("profiles"), F.lit(0)).cast("long").alias("profiles"),
    )


def cluster_label_map(contingency: DataFrame, k: int) -> DataFrame:
    """Each cluster's dominant label, each label credited to one cluster only.

    A cluster claims its label with the largest count (ties to the lowest
    label); when clusters claim the same label, the larger count keeps it (ties
    to the lower cluster) and the others get no label and count 0.
    """
    by_cluster = Window.partitionBy("prediction").orderBy(F.col("profiles").desc(), F.col("label").asc())
    claims = contingency.withColumn("_r", F.row_number().over(by_cluster)).where("_r = 1").drop("_r")
    by_label = Window.partitionBy("label").orderBy(F.col("profiles").desc(), F.col("prediction").asc())
    kept = claims.withColumn("_r", F.row_number().over(by_label)).where("_r = 1").drop("_r")
    clusters = contingency.sparkSession.range(k).select(F.col("id").cast("int").alias("prediction"))
    return clusters.join(kept, "prediction", "left").select(
        "prediction", "label", F.coalesce(F.col("profiles"), F.lit(0)).cast("long").alias("profiles")
    )


def cluster_purity(contingency: DataFrame, label_map: DataFrame) -> DataFrame:
    """Textbook purity (every cluster's largest count) and matched purity (counts kept by the label map).

    One row; both null when there are no profiles. The three totals are scalar
    subqueries over the small contingency and label-map tables.
    """
    n = contingency.select(F.sum("profiles")).scalar()
    top = contingency.groupBy("prediction").agg(F.max("profiles").alias("top")).select(F.sum("top")).scalar()
    kept = label_map.select(F.sum("profiles")).scalar()
    row = contingency.sparkSession.range(1)
    return row.select(
        F.when(n > 0, top / n).alias("purity"),
        F.when(n > 0, kept / n).alias("matched_purity"),
        F.coalesce(n, F.lit(0)).cast("long").alias("profiles"),
    )


def rms_distance(assigned: DataFrame) -> DataFrame:
    """One row: cost (sum of squared distances to the assigned centre), rms and profiles."""
    weighted = _weighted(assigned)
    summary = weighted.agg(
        F.sum(F.col("distance") * F.col("weight")).alias("cost"), F.sum("weight").alias("profiles")
    )
    return summary.select(
        F.coalesce(F.col("cost"), F.lit(0.0)).alias("cost"),
        F.sqrt(F.try_divide(F.col("cost"), F.col("profiles"))).alias("rms"),
        F.coalesce(F.col("profiles"), F.lit(0)).cast("long").alias("profiles"),
    )


def segment_sizes(assigned: DataFrame, k: int) -> DataFrame:
    """Per cluster 0..k-1 (zero-filled): profiles, distinct clients and antennas, mean active slots."""
    per = assigned.groupBy("prediction").agg(
        F.count(F.lit(1)).alias("profiles"),
        F.count_distinct("client_id").alias("clients"),
        F.count_distinct("antenna_id").alias("antennas"),
        F.avg("active").alias("mean_active"),
    )
    clusters = assigned.sparkSession.range(k).select(F.col("id").cast("int").alias("prediction"))
    zero = F.lit(0).cast("long")
    return clusters.join(per, "prediction", "left").select(
        "prediction",
        F.coalesce("profiles", zero).alias("profiles"),
        F.coalesce("clients", zero).alias("clients"),
        F.coalesce("antennas", zero).alias("antennas"),
        "mean_active",
    )


def centre_profiles(spark, centres: Centres) -> DataFrame:
    """The centres as (cluster, slot, value, members)."""
    return centres.table(spark).select("cluster", "slot", "value", "members")


def cluster_peak_slots(centre_table: DataFrame, top: int = 5) -> DataFrame:
    """The ``top`` highest slots of each centre (ties to the lower slot), with day (Monday 1) and hour."""
    order = Window.partitionBy("cluster").orderBy(F.col("value").desc(), F.col("slot").asc())
    ranked = centre_table.withColumn("rank", F.row_number().over(order).cast("int")).where(F.col("rank") <= top)
    return ranked.select(
        "cluster",
        "rank",
        "slot",
        ((F.col("slot") / 24).cast("int") + 1).alias("day"),
        (F.col("slot") % 24).cast("int").alias("hour"),
        "value",
    )


def compare_centres(spark, centres: Centres, a: int = 0, b: int = 1, by: int = 24) -> DataFrame:
    """Centres ``a`` and ``b`` side by side, slot by slot, in blocks of ``by``."""
    pair = spark.createDataFrame(
        [(centres.centres[a].values(), centres.centres[b].values())], "a array<double>, b array<double>"
    )
    return compare_vectors(pair, by)


def nearest_centre_distances(profiles: DataFrame, centres: Centres) -> DataFrame:
    """One row per (profile, cluster): squared distance and whether it is the nearest centre."""
    with_d = profiles.select("client_id", "antenna_id", centres.distances().alias("_d"))
    with_n = with_d.withColumn("_n", nearest(F.col("_d")))
    return with_n.select(
        "client_id", "antenna_id", F.posexplode("_d").alias("cluster", "distance"), "_n"
    ).select(
        "client_id",
        "antenna_id",
        F.col("cluster").cast("int").alias("cluster"),
        "distance",
        (F.col("cluster") == F.col("_n")).alias("nearest"),
    )


def profile_outliers(assigned: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` profiles farthest from their own centre (ties by client_id, antenna_id)."""
    order = [F.col("distance").desc(), F.col("client_id").asc(), F.col("antenna_id").asc()]
    top = assigned.orderBy(*order).limit(n)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select("rank", "client_id", "antenna_id", "prediction", "distance", "active")
