"""Segment physicians by payment count, total amount and number of distinct payers."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from remitflow.functions.amounts import is_positive
from remitflow.functions.text import filled
from remitflow.sources.scratch import materialize

_MEASURES = ("cnt", "total", "payers")


def segment_physicians(
    payments: DataFrame, num_segments: int = 5, seed: int = 0
) -> DataFrame:
    """Cluster physicians with k-means on log-scaled features, numbering segments by ascending total amount."""
    physicians = (
        payments.filter(filled("physician_id", "payer") & is_positive(F.col("amount")))
        .groupBy("physician_id")
        .agg(
            F.count("*").alias("cnt"),
            F.sum("amount").alias("total"),
            F.count_distinct("payer").alias("payers"),
        )
        .transform(materialize, "physicians")
    )
    if physicians.isEmpty():
        return physicians.withColumn("segment", F.lit(0))
    features = physicians.withColumn(
        "features", array_to_vector(F.array(*map(F.log1p, _MEASURES)))
    )
    model = KMeans(k=num_segments, seed=seed, maxIter=50, tol=5e-3).fit(features)
    centroid_totals = [
        centroid[_MEASURES.index("total")] for centroid in model.clusterCenters()
    ]
    clusters_by_total = sorted(
        range(len(centroid_totals)), key=centroid_totals.__getitem__
    )
    segment = (
        F.array_position(F.lit(clusters_by_total), F.col("prediction")).cast("int") - 1
    )
    return model.transform(features).select(
        *physicians.columns, segment.alias("segment")
    )
