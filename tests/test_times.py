import datetime

from pyspark.sql import functions as F

from lakewarden.functions.times import local_text_to_instant, local_time_to_utc, utc_date, utc_hour

UTC = datetime.timezone.utc


def _convert(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    return [r[0] for r in df.select(local_text_to_instant(F.col("t"), "Asia/Muscat")).collect()]


def test_muscat_wall_clock_becomes_utc(spark):
    assert _convert(spark, ["2024-09-01 02:30:00"]) == [datetime.datetime(2024, 8, 31, 22, 30)]


def test_fractions_of_one_to_six_digits(spark):
    got = _convert(spark, ["2024-03-01 10:00:00.1", "2024-03-01 10:00:00.123456"])
    assert got == [datetime.datetime(2024, 3, 1, 6, 0, 0, 100000), datetime.datetime(2024, 3, 1, 6, 0, 0, 123456)]


def test_invalid_text_gives_null_without_failing(spark):
    bad = ["", "N/A", None, "2024/03/01 10:00:00", "2024-02-30 10:00:00", "2024-03-01 10:00:00.1234567",
           "2024-03-01T10:00:00", " 2024-03-01 10:00:00"]
    assert _convert(spark, bad) == [None] * len(bad)


def test_result_does_not_depend_on_session_zone(spark):
    before = _convert(spark, ["2024-03-10 02:30:00"])
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        during = _convert(spark, ["2024-03-10 02:30:00"])
        df = spark.createDataFrame([(datetime.datetime(2024, 3, 10, 23, 30, tzinfo=UTC),)], "ts timestamp")
        day, hour = df.select(utc_date(F.col("ts")), F.unix_micros(utc_hour(F.col("ts")))).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert before == during
    assert day == datetime.date(2024, 3, 10)
    assert hour == int(datetime.datetime(2024, 3, 10, 23, 0, tzinfo=UTC).timestamp() * 1_000_000)


def test_each_column_converted_on_its_own(spark):
    df = spark.createDataFrame([("2024-03-01 04:00:00", "x")], "`TimeGenerated [Abu Dhabi, Muscat]` string, other string")
    out = local_time_to_utc(df)
    assert out.columns == ["TimeGenerated [UTC]", "other"]
    assert out.first()[0] == datetime.datetime(2024, 3, 1, 0, 0)
