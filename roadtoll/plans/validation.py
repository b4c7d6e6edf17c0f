"""How far the lethal-crash forest can be trusted: on later years, at the real share of lethal crashes, and as a probability.

The forest learns from as many lethal as other accidents, although only a few
in a hundred are lethal.  These jobs measure it on all accidents it has not seen.
"""

from __future__ import annotations

from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadtoll.functions import columns as C
from roadtoll.operators import models, sampling
from roadtoll.plans import crash
from roadtoll.plans.classification import FOREST_FEATURES, mi_top_features
from roadtoll.plans.features import LABEL, lethality_table
from roadtoll.plans.io import checkpointed, output_dir
from roadtoll.sources import sinks

SEED = crash.DEFAULT_SEED
DEPTH, TREES = 10, 20
FIRST_TEST_YEAR = 2020
# Lower ends of the bands in which predicted and observed risks are compared.
RISK_BANDS = (0.0, 0.005, 0.01, 0.02, 0.05, 0.1, 0.2, 0.5)


def with_probability(rows: DataFrame, train: DataFrame, seed: int = SEED) -> DataFrame:
    """``rows`` with the ``probability`` of a death by a forest fitted to a balanced sample of ``train``; 0 if no training row is lethal."""
    sample = sampling.downsample_negatives(train, LABEL, ["accident_no"], seed, tag="balance")
    features = [row["feature"] for row in mi_top_features(sample, FOREST_FEATURES).orderBy("rank").collect()]
    if sample.isEmpty():
        return rows.withColumn("probability", F.lit(0.0))
    model = models.fit(models.forest_estimator(LABEL, DEPTH, TREES, seed), sample, features, LABEL)
    return models.predict(model, rows, features, keep=rows.columns).drop("prediction")


def forest_backtest_by_year(spark: SparkSession, data_dir: str, first_test_year: int = FIRST_TEST_YEAR) -> DataFrame:
    """Does a forest fitted to earlier years find the lethal accidents of later ones?  One row per later year.

    ``auc`` is the chance that a lethal accident gets a higher score than another
    one; ``top_tenth_recall`` is the share of lethal accidents that a check of the
    tenth with the highest scores would find.
    """
    table = lethality_table(spark, data_dir, balanced=False, also=["accident_date"])
    table = checkpointed(spark, table.withColumn("year", F.year(C.parse_date("accident_date", "yyyy-MM-dd"))).where(F.col("year").isNotNull()))
    scored = with_probability(table.where(F.col("year") >= first_test_year), table.where(F.col("year") < first_test_year))
    found = models.ranking_metrics(scored, LABEL, "probability", "accident_no", by="year")
    return found.select("year", F.col("rows").alias("accidents"), F.col("positives").alias("lethal"), "auc", F.col("top_recall").alias("top_tenth_recall"))


def calibrated(rows: DataFrame, known: DataFrame, score: str = "probability", label: str = LABEL) -> DataFrame:
    """``rows`` with ``risk``: the share of label 1 to expect at their score, learned from the ``known`` rows.

    Isotonic regression finds the non-decreasing function of the score with the
    least squared error.  Rows of equal score count as one with their mean, so
    the regression handles as many points as there are scores.  Without
    known rows the risk is null.
    """
    points = known.groupBy(score).agg(F.avg(F.col(label).cast("double")).alias("share"), F.count("*").cast("double").alias("weight"))
    if points.isEmpty():
        return rows.withColumn("risk", F.lit(None).cast("double"))
    regression = IsotonicRegression(featuresCol=score, labelCol="share", weightCol="weight", predictionCol="risk")
    return regression.fit(points).transform(rows)


def calibrated_death_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """The real probability of a death for every accident with complete person rows, and the score it comes from.

    Three fifths of the accidents fit the forest, a fifth turns its scores into
    risks, and a fifth is left to test them.  How predicted and observed
    shares agree there is published per band of risk as ``risk_bands``.
    """
    draw = C.uniform(SEED, "part", "accident_no")
    part = F.when(draw < 0.6, "fit").when(draw < 0.8, "calibrate").otherwise("test")
    table = checkpointed(spark, lethality_table(spark, data_dir, balanced=False).withColumn("part", part))
    scored = with_probability(table, table.where("part = 'fit'")).select("accident_no", "part", "probability", LABEL)
    risks = checkpointed(spark, calibrated(scored, scored.where("part = 'calibrate'")).select("accident_no", "part", "probability", "risk", LABEL))
    band = F.array_max(F.filter(F.array(*(F.lit(low) for low in RISK_BANDS)), lambda low: low <= F.col("risk")))
    bands = risks.where("part = 'test'").groupBy(band.alias("risk_from")).agg(
        F.count("*").alias("accidents"), F.avg("risk").alias("mean_risk"), F.avg(LABEL).alias("lethal_share"))
    sinks.publish_table(bands, output_dir(spark, data_dir, "calibrated_death_risk/risk_bands"))
    return risks
