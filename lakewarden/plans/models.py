"""Learn analysts' intrusion-detection flags (to_ids) and predict them for new indicators.

Features are what an analyst sees when adding an indicator: its type,
category, distribution, whether it has a comment or belongs to an object, and
the owning event's threat level, analysis state and organisation.  A
one-hot-encoded logistic regression is trained with Spark MLlib (distributed,
JVM-side) on the older indicators and scored on the newest ones, so the
reported predictions are for indicators the model has not seen, in time order.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakewarden.functions.times import whole_epoch_seconds

CATEGORICAL = ["attribute_type", "attribute_category", "attribute_distribution", "threat_level_id", "analysis", "org_id"]
FLAGS = ["has_comment", "in_object"]


def to_ids_examples(attributes: DataFrame, events: DataFrame) -> DataFrame:
    """One example per live attribute with a known to_ids flag and a whole-second timestamp."""
    ev = events.select(F.col("id").alias("attribute_event_id"), "threat_level_id", "analysis", "org_id")
    a = attributes.where(F.col("attribute_to_ids").isNotNull() & ~F.coalesce(F.col("attribute_deleted"), F.lit(False)))
    a = a.join(ev, "attribute_event_id", "left")
    return a.select(
        "attribute_id", "attribute_event_id", *CATEGORICAL,
        (F.coalesce(F.length(F.trim("attribute_comment")), F.lit(0)) > 0).cast("double").alias("has_comment"),
        (F.coalesce(F.col("attribute_object_id"), F.lit("0")) != "0").cast("double").alias("in_object"),
        whole_epoch_seconds(F.col("attribute_timestamp")).alias("ts"),
        F.col("attribute_to_ids").cast("double").alias("label"),
    ).where(F.col("ts").isNotNull()).fillna("", subset=CATEGORICAL)


def to_ids_pipeline() -> Pipeline:
    idx = [StringIndexer(inputCol=c, outputCol=c + "_ix", handleInvalid="keep") for c in CATEGORICAL]
    enc = OneHotEncoder(inputCols=[c + "_ix" for c in CATEGORICAL], outputCols=[c + "_oh" for c in CATEGORICAL],
                        handleInvalid="keep")
    vec = VectorAssembler(inputCols=[c + "_oh" for c in CATEGORICAL] + FLAGS, outputCol="features")
    lr = LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01)
    return Pipeline(stages=[*idx, enc, vec, lr])


def split_by_time(examples: DataFrame, holdout: float = 0.2) -> tuple[DataFrame, DataFrame]:
    """(older, newest) examples: the newest ``holdout`` share by timestamp is held out."""
    cutoff = examples.select(F.percentile_approx("ts", 1.0 - holdout, 10000)).scalar()
    return examples.where(F.col("ts") < cutoff), examples.where(F.col("ts") >= cutoff)


def train_to_ids(examples: DataFrame) -> PipelineModel:
    return to_ids_pipeline().fit(examples)


def to_ids_predictions(attributes: DataFrame, events: DataFrame, holdout: float = 0.2) -> DataFrame:
    """Held-out predictions: attribute, actual flag, predicted flag and probability of flagging."""
    examples = to_ids_examples(attributes, events)
    train, test = split_by_time(examples, holdout)
    model = train_to_ids(train.cache())
    scored = model.transform(test)
    return scored.select(
        "attribute_id", "attribute_type", "attribute_category",
        (F.col("label") == 1.0).alias("to_ids"),
        (F.col("prediction") == 1.0).alias("predicted"),
        vector_to_array("probability")[1].alias("probability"),
    )
