"""Where an attacker could have got to: chains of connections in time order from flagged addresses.

An address is reached at the earliest time at which some chain ends there.  Each round
follows the connections that leave, at that time or later, the addresses reached earlier
than was known before.  Rounds go on until none is, and are stored in the shared folder,
so a lost executor costs one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakewarden.functions.text import ipv4_mentions, norm_nonempty, text_after
from lakewarden.session import new_run_folder


def connections(current: DataFrame) -> DataFrame:
    """(src, dst, at) of the log lines: accepted traffic, and addresses that a host's other messages mention."""
    message = F.col("Syslog_Message")
    accepted = F.array(F.struct(text_after(message, " SRC=").alias("src"), text_after(message, " DST=").alias("dst")))
    mentioned = F.transform(ipv4_mentions(message), lambda ip: F.struct(ip.alias("src"), F.col("Host_IP").alias("dst")))
    pairs = F.when(message.startswith("ACCEPT "), accepted).when(~message.startswith("DROP "), mentioned)
    return current.where("TimeGenerated_UTC IS NOT NULL").select("TimeGenerated_UTC", F.inline(pairs)).select(
        norm_nonempty(F.col("src")).alias("src"), norm_nonempty(F.col("dst")).alias("dst"), F.col("TimeGenerated_UTC").alias("at")
    ).dropna().distinct()


def reached_addresses(links: DataFrame, flagged: DataFrame) -> DataFrame:
    """(address, reached_at, direct_at) for every unflagged address that a chain from ``flagged`` (value) ends at."""
    spark, folder = links.sparkSession, new_run_folder(links.sparkSession, "reach")
    start = flagged.select(F.col("value").alias("flagged")).distinct()
    # A chain through a flagged address is no better than one that starts there.
    onward = links.join(start, F.col("dst") == F.col("flagged"), "left_anti").join(start, F.col("src") == F.col("flagged"), "left")
    onward.withColumn("direct", F.col("flagged").isNotNull()).drop("flagged").write.parquet(f"{folder}/links")
    onward = spark.read.parquet(f"{folder}/links")
    first = onward.where("direct").groupBy(F.col("dst").alias("address")).agg(F.min("at").alias("direct_at"))
    first.select("address", F.col("direct_at").alias("reached_at"), "direct_at", F.lit(True).alias("earlier")).write.parquet(f"{folder}/round-0")
    onward, turn = onward.where("NOT direct"), 0
    while True:
        reached = spark.read.parquet(f"{folder}/round-{turn}")
        if reached.where("earlier").isEmpty():
            return reached.drop("earlier")
        moved = reached.where("earlier").select(F.col("address").alias("src"), "reached_at")
        found = onward.join(moved, "src").where("at >= reached_at").groupBy(F.col("dst").alias("address")).agg(F.min("at").alias("found_at"))
        reached.drop("earlier").join(found, "address", "full").select(
            "address", F.least("reached_at", "found_at").alias("reached_at"), "direct_at",
            F.coalesce(F.col("found_at") < F.col("reached_at"), F.col("reached_at").isNull()).alias("earlier"),
        ).write.parquet(f"{folder}/round-{turn + 1}")
        turn += 1
