"""Model training and scoring with Spark ML pipelines (distributed fit and transform)."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _features(features: list[str]) -> list:
    return [
        VectorAssembler(inputCols=features, outputCol="raw_features", handleInvalid="keep"),
        StandardScaler(inputCol="raw_features", outputCol="features", withMean=True, withStd=True),
    ]


def kmeans_regimes(df: DataFrame, features: list[str], k: int, seed: int = 42) -> DataFrame:
    """Cluster rows on standardised ``features`` with k-means; adds ``regime``."""
    clean = df.na.fill(0.0, subset=features)
    model = Pipeline(stages=_features(features) + [KMeans(k=k, seed=seed, featuresCol="features", predictionCol="regime")]).fit(clean)
    return model.transform(clean).drop("raw_features", "features")


def time_split(df: DataFrame, time_col: str, train_fraction: float = 0.8) -> DataFrame:
    """Label rows 'train' before the ``train_fraction`` quantile of ``time_col``, else 'test',
    so the model is always evaluated on later data than it learned from."""
    cut = df.select(F.percentile_approx(F.unix_micros(F.col(time_col).cast("timestamp")), train_fraction, 10_000)).first()[0]
    if cut is None:
        return df.withColumn("split", F.lit("train"))
    return df.withColumn(
        "split", F.when(F.unix_micros(F.col(time_col).cast("timestamp")) < F.lit(cut), "train").otherwise("test")
    )


def train_and_score(df: DataFrame, features: list[str], label: str, model_path: str, reg: float = 0.01) -> DataFrame:
    """Fit a logistic regression on the 'train' rows with a label, save the fitted pipeline to
    ``model_path``, and score every row with the saved model; adds ``probability`` (of label
    1) and ``prediction``.

    Scoring uses the model read back from storage: it is the artifact other jobs would load,
    and it carries no training summary (which would tie scoring tasks to the session).
    """
    clean = df.na.fill(0.0, subset=features).withColumn(label, F.col(label).cast("double"))
    lr = LogisticRegression(featuresCol="features", labelCol=label, regParam=reg, maxIter=50)
    Pipeline(stages=_features(features) + [lr]).fit(clean.filter((F.col("split") == "train") & F.col(label).isNotNull())).write().overwrite().save(model_path)
    scored = PipelineModel.load(model_path).transform(clean)
    return scored.withColumn("probability", vector_to_array("probability")[1]).drop(
        "raw_features", "features", "rawPrediction"
    )
