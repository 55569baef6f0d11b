from pyspark.sql import functions as F

from lakewarden.functions.text import ipv4_mentions, norm, text_after


def _one(spark, expr, value):
    return spark.createDataFrame([(value,)], "v string").select(expr(F.col("v"))).first()[0]


def test_ipv4_mentions_are_maximal_runs_of_four_numbers(spark):
    # Made-up log text for the test.
    cases = {
        "SRC=10.0.0.1 DST=192.168.1.20 LEN=60": ["10.0.0.1", "192.168.1.20"],
        "from 1.2.3.4.5 and 256.1.1.1 and 1.2.3.256": [],
        "at 8.8.8.8. then (9.9.9.9), 7.7.7.7:53": ["8.8.8.8", "9.9.9.9", "7.7.7.7"],
        "ver 10.0.0.1.2 x1.2.3.4 .5.6.7.8": ["1.2.3.4", "5.6.7.8"],
        "twice 4.4.4.4 4.4.4.4": ["4.4.4.4"],
        "": [],
    }
    for text, want in cases.items():
        assert _one(spark, ipv4_mentions, text) == want, text


def test_norm_and_text_after(spark):
    assert _one(spark, norm, "  AbC\t") == "abc"
    assert _one(spark, lambda c: text_after(c, "SRC="), "ACCEPT SRC=1.2.3.4 DST=x") == "1.2.3.4"
    assert _one(spark, lambda c: text_after(c, "SRC="), "no source") is None
