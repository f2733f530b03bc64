"""Demand segmentation of product-months with k-means.

Product-months are described by four demand features (line count, total, mean and
largest quantity). Features are standardised to population z-scores, clustered with
k-means, and each cluster is named from its unscaled profile:

* ``frequent_small``: highest mean line count and lowest mean quantity per line
* ``rare_bulk``: lowest mean line count and highest mean quantity per line
* ``balanced_regular``: anything else

Only statistics and centroids (a few numbers per cluster) reach the driver; rows stay
on the executors. The fit seeds centers with k-means++ and then runs Lloyd steps, each
one aggregation pass, until the assignment is a fixed point: every row is nearest to
its own cluster's centroid, and every centroid is the mean of its rows. The seeding
draws come from hashes of the rows' values, so the same data and seed give the same
model however the data is partitioned.
"""

from __future__ import annotations

import json
from dataclasses import dataclass, field
from itertools import count

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from erpflow.sources.sinks import shared_folder

FEATURES = ("txn_count", "total_qty", "avg_qty", "max_qty")
Z_FEATURES = tuple(f"z_{f}" for f in FEATURES)
SEGMENT_FREQUENT_SMALL = "frequent_small"
SEGMENT_RARE_BULK = "rare_bulk"
SEGMENT_BALANCED = "balanced_regular"
SEGMENT_UNKNOWN = "unknown"
NO_CLUSTER = -1


@dataclass
class Scaling:
    """Population mean and standard deviation of each feature, after filling nulls with 0."""

    features: tuple[str, ...]
    means: list[float]
    deviations: list[float]

    def z_columns(self, prefix: str = "z_") -> list[Column]:
        cols = []
        for name, mean, dev in zip(self.features, self.means, self.deviations):
            x = F.coalesce(F.col(name).cast("double"), F.lit(0.0))
            z = (x - F.lit(mean)) / F.lit(dev) if dev and dev > 0 else F.lit(0.0)
            cols.append(z.alias(f"{prefix}{name}"))
        return cols


def fit_scaling(df: DataFrame, features=FEATURES) -> Scaling:
    """One aggregation pass; only 2 numbers per feature come back to the driver."""
    filled = [F.coalesce(F.col(f).cast("double"), F.lit(0.0)) for f in features]
    row = df.agg(
        *[F.avg(c).alias(f"m{i}") for i, c in enumerate(filled)],
        *[F.stddev_pop(c).alias(f"s{i}") for i, c in enumerate(filled)],
    ).first()
    means = [float(row[f"m{i}"] or 0.0) for i in range(len(features))]
    devs = [float(row[f"s{i}"] or 0.0) for i in range(len(features))]
    return Scaling(tuple(features), means, devs)


def feature_zscores(movement: DataFrame, scaling: Scaling | None = None) -> DataFrame:
    """Population z-scores of the four demand features per product-month (null as 0;
    a constant feature gives 0)."""
    scaling = scaling or fit_scaling(movement)
    return movement.select("product_id", "month", *scaling.z_columns())


def _squared_distance(cols: list[Column], center: list[float]) -> Column:
    total = F.lit(0.0)
    for c, v in zip(cols, center):
        d = c - F.lit(float(v))
        total = total + d * d
    return total


def nearest_center(cols: list[Column], centers: list[list[float]]) -> Column:
    """Index of the nearest center (Euclidean), ties to the lowest index."""
    best_index: Column = F.lit(0)
    best = _squared_distance(cols, centers[0])
    for i, center in enumerate(centers[1:], start=1):
        d = _squared_distance(cols, center)
        best_index = F.when(d < best, F.lit(i)).otherwise(best_index)
        best = F.least(best, d)
    return best_index.cast("int")


def _row_uniform(cols: list[Column], seed: int, draw: int) -> Column:
    """A number in (0, 1) fixed by the row's values, the seed and the draw number.

    Derived from a hash of the values rather than from a random generator, so the
    same data gives the same draws however it is partitioned.
    """
    bits = F.abs(F.xxhash64(*cols, F.lit(seed), F.lit(draw)) % F.lit(1 << 53)).cast("double")
    return (bits + F.lit(0.5)) / F.lit(float(1 << 53))


def _initial_centers(data: DataFrame, cols: list[str], k: int, seed: int) -> list[list[float]]:
    """k-means++ seeding: each next center is drawn with probability proportional to
    its squared distance from the centers drawn so far.

    The weighted draw is an exponential race (the row with the smallest
    -ln(u) / weight wins), so each center costs one aggregation pass that combines
    map-side; rows at distance 0 are never drawn, which stops early when there are
    fewer distinct rows than k.
    """
    refs = [F.col(c) for c in cols]
    point = F.array(*refs)
    centers: list[list[float]] = []
    for draw in range(k):
        u = _row_uniform(refs, seed, draw)
        if centers:
            weight = F.least(*[_squared_distance(refs, c) for c in centers]) if len(centers) > 1 else _squared_distance(refs, centers[0])
            candidates = data.where(weight > F.lit(0.0))
            key = -F.log(u) / weight
        else:
            candidates = data
            key = -F.log(u)
        row = candidates.select(F.min_by(point, F.struct(key, *refs)).alias("p")).first()
        if row is None or row["p"] is None:
            break
        centers.append([float(v) for v in row["p"]])
    return centers


def _lloyd_step(data: DataFrame, cols: list[str], centers: list[list[float]], previous: list[list[float]] | None):
    """Assign rows to their nearest center; returns the non-empty means by index and how
    many rows the previous centers had assigned otherwise (None without previous ones)."""
    refs = [F.col(c) for c in cols]
    now = nearest_center(refs, centers)
    before = nearest_center(refs, previous) if previous else F.lit(None).cast("int")
    rows = (
        data.select(now.alias("cluster"), (now != before).alias("moved"), *cols)
        .groupBy("cluster").agg(F.count_if("moved").alias("moved"), *[F.avg(c).alias(c) for c in cols]).collect()
    )
    means = {r["cluster"]: [float(r[c]) for c in cols] for r in rows}
    return means, sum(r["moved"] for r in rows) if previous else None


def _farthest_point(data: DataFrame, cols: list[str], centers: list[list[float]]) -> list[float]:
    """The row farthest from its nearest center (one pass, top-1 reduced map-side)."""
    col_refs = [F.col(c) for c in cols]
    dist = F.least(*[_squared_distance(col_refs, c) for c in centers]) if len(centers) > 1 else _squared_distance(
        col_refs, centers[0]
    )
    row = data.select(F.max_by(F.array(*col_refs), F.struct(dist, *col_refs)).alias("p")).first()
    return [float(v) for v in row["p"]]


def fit_kmeans(
    data: DataFrame, cols: list[str], k: int = 3, seed: int = 42, max_steps: int | None = None
) -> list[list[float]] | None:
    """Centroids of a k-means fixed point over `cols`, or None for fewer than k rows.

    The number of centroids is min(k, number of distinct vectors). `data` should be
    persisted or checkpointed by the caller: every step is one pass over it. Steps go on
    until no row changes its cluster; reaching `max_steps` before that is an error.
    """
    if data.limit(k).count() < k:
        return None
    centers = _initial_centers(data, cols, k, seed)
    distinct_needed: int | None = None
    previous: list[list[float]] | None = None
    for step in count(1):
        means, moved = _lloyd_step(data, cols, centers, previous)
        if moved == 0:
            break
        if max_steps is not None and step >= max_steps:
            raise RuntimeError(f"k-means had not settled after {max_steps} steps")
        previous, centers = centers, [means[i] for i in sorted(means)]
        if len(centers) < k:
            if distinct_needed is None:
                distinct_needed = data.select(*cols).distinct().limit(k).count()
            if len(centers) < distinct_needed:
                # An empty cluster: restart it at the row farthest from its centroid.
                centers = centers + [_farthest_point(data, cols, centers)]
            if len(centers) != len(previous) or len(means) < len(centers):
                previous = None
    # Stable labels: order centroids lexicographically.
    return sorted(centers)


def assign_clusters(df: DataFrame, cols: list[str], centers: list[list[float]] | None) -> DataFrame:
    if not centers:
        return df.withColumn("cluster_id", F.lit(NO_CLUSTER).cast("int"))
    return df.withColumn("cluster_id", nearest_center([F.col(c) for c in cols], centers))


def cluster_profile(clustered: DataFrame) -> DataFrame:
    """Row count and mean of the unscaled, unfilled features per cluster."""
    return clustered.groupBy("cluster_id").agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.avg(F.col(f).cast("double")).alias(f"mean_{f}") for f in FEATURES],
    )


def demand_segments(profile: DataFrame) -> DataFrame:
    """Name each cluster from its profile; equal means share a rank.

    The profile holds one row per cluster (at most k), so the unpartitioned window
    below always runs over k rows.
    """
    every = Window.partitionBy()
    txn, avg = F.col("mean_txn_count"), F.col("mean_avg_qty")
    most_txn = txn == F.max(txn).over(every)
    least_txn = txn == F.min(txn).over(every)
    most_qty = avg == F.max(avg).over(every)
    least_qty = avg == F.min(avg).over(every)
    name = (
        F.when(F.coalesce(most_txn & least_qty, F.lit(False)), F.lit(SEGMENT_FREQUENT_SMALL))
        .when(F.coalesce(least_txn & most_qty, F.lit(False)), F.lit(SEGMENT_RARE_BULK))
        .otherwise(F.lit(SEGMENT_BALANCED))
    )
    return profile.select(F.col("cluster_id").cast("int"), name.alias("demand_segment"))


def with_segments(clustered: DataFrame, segments: DataFrame) -> DataFrame:
    """Attach segment names by cluster id; a cluster without a name is 'unknown'.

    `segments` has one row per cluster (at most k), so broadcasting it is bounded.
    """
    joined = clustered.join(F.broadcast(segments), "cluster_id", "left")
    return joined.withColumn("demand_segment", F.coalesce(F.col("demand_segment"), F.lit(SEGMENT_UNKNOWN)))


def rule_clusters(movement: DataFrame) -> DataFrame:
    """Clusters by a fixed rule on the line count (1; 2-4; 5 or more), for reports and
    checks that need an exact, reproducible grouping."""
    c = F.col("txn_count")
    return movement.withColumn(
        "cluster_id", F.when(c <= 1, F.lit(0)).when(c <= 4, F.lit(1)).otherwise(F.lit(2)).cast("int")
    )


def slow_moving_summary(scored: DataFrame) -> DataFrame:
    """Row counts per slow-moving flag value and per demand segment."""
    flags = scored.groupBy(F.col("is_slow_moving").cast("string").alias("value")).agg(
        F.count(F.lit(1)).alias("rows")
    ).select(F.lit("flag").alias("dimension"), "value", "rows")
    segments = scored.groupBy(F.col("demand_segment").alias("value")).agg(F.count(F.lit(1)).alias("rows")).select(
        F.lit("segment").alias("dimension"), "value", "rows"
    )
    return flags.unionByName(segments)


@dataclass
class DemandModel:
    """A fitted segmentation: scaling, centroids and the segment name of each cluster."""

    scaling: Scaling
    centers: list[list[float]] | None
    names: dict[int, str] = field(default_factory=dict)

    def to_json(self) -> str:
        return json.dumps(
            {
                "features": list(self.scaling.features),
                "means": self.scaling.means,
                "deviations": self.scaling.deviations,
                "centers": self.centers,
                "names": {str(k): v for k, v in self.names.items()},
            }
        )

    @classmethod
    def from_json(cls, text: str) -> "DemandModel":
        d = json.loads(text)
        scaling = Scaling(tuple(d["features"]), d["means"], d["deviations"])
        return cls(scaling, d["centers"], {int(k): v for k, v in d["names"].items()})

    def save(self, spark: SparkSession, path: str) -> None:
        spark.createDataFrame([(self.to_json(),)], "value string").coalesce(1).write.mode("overwrite").text(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "DemandModel":
        return cls.from_json(spark.read.text(path).first()["value"])

    def score(self, movement: DataFrame) -> DataFrame:
        """Scale with the fitted parameters, assign the nearest centroid, attach names."""
        scaled = movement.select("*", *self.scaling.z_columns())
        clustered = assign_clusters(scaled, list(Z_FEATURES), self.centers)
        if self.names:
            mapping = F.create_map(*[x for k, v in sorted(self.names.items()) for x in (F.lit(k), F.lit(v))])
            name = F.coalesce(mapping[F.col("cluster_id")], F.lit(SEGMENT_UNKNOWN))
        else:
            name = F.lit(SEGMENT_UNKNOWN)
        return clustered.withColumn("demand_segment", name).drop(*Z_FEATURES)


def materialize(df: DataFrame) -> DataFrame:
    """Write `df` to the cluster's checkpoint folder and continue from that copy.

    Iterative steps then re-read the copy instead of re-running the joins that
    produced it, also after an executor is lost.
    """
    shared_folder(df.sparkSession)
    return df.checkpoint(eager=True)


def fit_demand_model(movement: DataFrame, k: int = 3, seed: int = 42, materialized: bool = False) -> "DemandModel":
    """Fit scaling, k-means and segment names on `movement`.

    Unless the caller already did (`materialized=True`), the four features are
    checkpointed first, so the scaling pass and every k-means step read one stored
    copy.
    """
    data = movement if materialized else materialize(movement.select(*FEATURES))
    scaling = fit_scaling(data)
    scaled = data.select(*FEATURES, *scaling.z_columns()).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        centers = fit_kmeans(scaled, list(Z_FEATURES), k=k, seed=seed)
        names: dict[int, str] = {}
        if centers:
            clustered = assign_clusters(scaled, list(Z_FEATURES), centers)
            rows = demand_segments(cluster_profile(clustered)).collect()
            names = {int(r["cluster_id"]): r["demand_segment"] for r in rows}
    finally:
        scaled.unpersist()
    return DemandModel(scaling, centers, names)


def demand_clusters(movement: DataFrame, k: int = 3, seed: int = 42) -> DataFrame:
    """Cluster id of every product-month from one k-means model over all of them."""
    stored = materialize(movement)
    model = fit_demand_model(stored, k=k, seed=seed, materialized=True)
    return model.score(stored).select("product_id", "month", "cluster_id")
