"""Learned alternatives to the rule-based zones and homes (Spark MLlib)."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import IndexToString, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roamlake.functions.geo import unit_vector, valid_position
from roamlake.operators.locate import with_nearest_city


def position_clusters(messages: DataFrame, cities: DataFrame, k: int, seed: int = 7,
                      max_iter: int = 30) -> DataFrame:
    """K-means hot spots of message positions on the unit sphere.

    Positions are clustered as 3-D unit vectors, so distances do not bend
    at the antimeridian.  One row per cluster: its centre (degrees), its
    messages and distinct senders, and the nearest valid city with the
    distance to it.
    """
    pts = messages.where(valid_position(F.col("lat_rad"), F.col("lon_rad")))
    x, y, z = unit_vector(F.col("lat_rad"), F.col("lon_rad"))
    vec = VectorAssembler(inputCols=["x", "y", "z"], outputCol="features")
    data = vec.transform(pts.select("user_id", x.alias("x"), y.alias("y"), z.alias("z")))
    data = data.persist()
    model = KMeans(k=k, seed=seed, maxIter=max_iter, featuresCol="features",
                   predictionCol="cluster_id").fit(data)
    sizes = (model.transform(data).groupBy("cluster_id")
             .agg(F.count(F.lit(1)).alias("messages"),
                  F.countDistinct("user_id").alias("senders")))
    centres = [(i, float(c[0]), float(c[1]), float(c[2]))
               for i, c in enumerate(model.clusterCenters())]
    data.unpersist()
    spark = messages.sparkSession
    cdf = spark.createDataFrame(centres, "cluster_id int, cx double, cy double, cz double")
    cdf = cdf.select("cluster_id",
                     F.atan2("cz", F.sqrt(F.col("cx") ** 2 + F.col("cy") ** 2)).alias("lat_rad"),
                     F.atan2("cy", F.col("cx")).alias("lon_rad"))
    near = with_nearest_city(cdf, cities).select(
        "cluster_id", F.degrees("lat_rad").alias("center_lat"),
        F.degrees("lon_rad").alias("center_lon"), F.col("city_id").alias("nearest_city_id"),
        (F.lit(2 * 6371.0) * F.asin(F.sqrt(F.least(F.col("city_h"), F.lit(1.0)))))
        .alias("nearest_city_km"))
    return (near.join(sizes, "cluster_id")
            .select(F.col("cluster_id").cast("int"), "center_lat", "center_lon", "messages",
                    "senders", "nearest_city_id", "nearest_city_km"))


def city_share_features(located: DataFrame, city_ids: list[int]) -> DataFrame:
    """Per user: share of located messages and of active days in each city.

    ``city_ids`` is the bounded list of valid city IDs; the pivot uses it
    directly, so no extra pass discovers the values.
    """
    lm = located.where(F.col("city_id").isNotNull())
    msgs = lm.groupBy("user_id").pivot("city_id", city_ids).agg(F.count(F.lit(1)))
    days = (lm.select("user_id", "city_id", "date").distinct()
            .groupBy("user_id").pivot("city_id", city_ids).agg(F.count(F.lit(1))))
    m_cols = [F.coalesce(F.col(str(c)), F.lit(0)) for c in city_ids]
    total = sum(m_cols[1:], m_cols[0]) if m_cols else F.lit(1)
    msgs = msgs.select("user_id", *[(m / total).alias(f"m_{c}") for m, c in zip(m_cols, city_ids)])
    d_cols = [F.coalesce(F.col(str(c)), F.lit(0)) for c in city_ids]
    dtotal = sum(d_cols[1:], d_cols[0]) if d_cols else F.lit(1)
    days = days.select("user_id", *[(d / dtotal).alias(f"d_{c}") for d, c in zip(d_cols, city_ids)])
    return msgs.join(days, "user_id")


def home_city_model(features: DataFrame, labels: DataFrame, feature_cols: list[str]):
    """Fit a multinomial logistic regression from city shares to home city.

    ``labels`` has ``user_id, home_city_id`` for users with a known home.
    Returns a fitted pipeline whose ``prediction_city`` column is a city ID.
    """
    train = features.join(labels, "user_id")
    indexer = StringIndexer(inputCol="home_city_id", outputCol="label",
                            handleInvalid="skip").fit(train.withColumn(
                                "home_city_id", F.col("home_city_id").cast("string")))
    pipe = Pipeline(stages=[
        VectorAssembler(inputCols=feature_cols, outputCol="features"),
        LogisticRegression(maxIter=100, regParam=0.001, family="multinomial"),
        IndexToString(inputCol="prediction", outputCol="prediction_city",
                      labels=indexer.labelsArray[0]),
    ])
    labelled = indexer.transform(train.withColumn("home_city_id",
                                                  F.col("home_city_id").cast("string")))
    return pipe.fit(labelled)


def predict_home(model, features: DataFrame) -> DataFrame:
    """Predicted home city ID and the model's probability for it."""
    return model.transform(features).select(
        "user_id", F.col("prediction_city").cast("int").alias("home_city_id"),
        F.array_max(vector_to_array("probability")).alias("confidence"))
