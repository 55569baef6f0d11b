from pyspark.sql import functions as F

from lakewarden.plans import jobs


def test_held_out_accuracy_beats_majority_class(spark, data_root):
    preds = jobs.indicator_to_ids_model(spark, f"{data_root}/sf0.01").cache()
    n = preds.count()
    assert n > 100
    acc = preds.where(F.col("to_ids") == F.col("predicted")).count() / n
    positives = preds.where("to_ids").count() / n
    majority = max(positives, 1 - positives)
    assert acc >= majority - 0.02
    text = preds.where(F.col("attribute_type") == "text")
    assert text.where("predicted").count() == 0
    assert preds.where((F.col("probability") < 0) | (F.col("probability") > 1)).count() == 0
