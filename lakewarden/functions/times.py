"""Time handling that does not depend on the session time zone.

Syslog exports carry wall-clock text in a named local zone.  We parse the text
together with its zone id, so the resulting instant is right whatever
``spark.sql.session.timeZone`` says, and invalid text gives NULL instead of
failing the job under ANSI mode.  Day and hour buckets are computed from epoch
microseconds, which makes them UTC buckets in every session.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Accepted wall-clock text: date, space, time, optional 1-6 fraction digits.
WALL_CLOCK_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?$"

# Zone labels used in export headers and the zone each one means.
ZONE_LABELS = {"Abu Dhabi, Muscat": "Asia/Muscat"}

# Local-time columns of a syslog export: raw header or stored name -> output name.
# The stored names are the headers made plain, so both spellings are accepted.
LOCAL_TIME_COLUMNS = {
    "TimeGenerated [Abu Dhabi, Muscat]": ("TimeGenerated [UTC]", "Asia/Muscat"),
    "EventTime [Abu Dhabi, Muscat]": ("EventTime [UTC]", "Asia/Muscat"),
    "TimeGenerated_Abu_Dhabi_Muscat": ("TimeGenerated_UTC", "Asia/Muscat"),
    "EventTime_Abu_Dhabi_Muscat": ("EventTime_UTC", "Asia/Muscat"),
}

MICROS_PER_DAY = 86_400_000_000
MICROS_PER_HOUR = 3_600_000_000


def is_wall_clock_text(text: Column) -> Column:
    """True when the text has the accepted wall-clock shape (not yet date-checked)."""
    return text.rlike(WALL_CLOCK_PATTERN)


def local_text_to_instant(text: Column, zone: str) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss[.ffffff]`` read in ``zone``; NULL when invalid."""
    parsed = F.try_to_timestamp(
        F.concat(text, F.lit(" " + zone)), F.lit("yyyy-MM-dd HH:mm:ss[.SSSSSS] VV")
    )
    return F.when(is_wall_clock_text(text), parsed)


def local_time_to_utc(df: DataFrame, columns: dict | None = None) -> DataFrame:
    """Convert local wall-clock columns to UTC instants and relabel them.

    ``columns`` maps an input column to ``(output_name, zone)``; columns absent
    from ``df`` are skipped, and each present one is converted on its own.
    Text input is parsed; timestamp input is treated as wall-clock time.
    """
    columns = LOCAL_TIME_COLUMNS if columns is None else columns
    present = {c: columns[c] for c in df.columns if c in columns}
    if not present:
        return df
    exprs = []
    for c in df.columns:
        if c in present:
            out, zone = present[c]
            dtype = dict(df.dtypes)[c]
            if dtype == "string":
                value = local_text_to_instant(F.col(f"`{c}`"), zone)
            else:
                value = F.to_utc_timestamp(F.col(f"`{c}`").cast("timestamp_ntz").cast("string"), zone)
            exprs.append(value.alias(out))
        else:
            exprs.append(F.col(f"`{c}`"))
    return df.select(*exprs)


def utc_date(ts: Column) -> Column:
    """UTC calendar date of an instant."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int"))


def utc_hour(ts: Column) -> Column:
    """An instant truncated to the start of its UTC hour."""
    micros = F.unix_micros(ts)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(MICROS_PER_HOUR)))


def seconds_between(later: Column, earlier: Column) -> Column:
    """``later - earlier`` in seconds as a double, to the microsecond."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(1_000_000.0)


def whole_epoch_seconds(text: Column) -> Column:
    """Epoch seconds sent as text; NULL unless the text is a whole number."""
    return F.when(text.rlike(r"^-?\d{1,18}$"), text.cast("bigint"))
