"""Alarms for silent feeds: a stream that keeps the last page of every source and a timer on it.

The state of a source is the time of its last good page and whether its silence has been reported. A timer
set to the end of the allowed silence fires when any later page, of whatever source, shows that so much
time has passed. State, timers and written alarms are part of the stream's checkpoint, so a restart
neither loses nor repeats an alarm.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from pricefold.functions.text import key
from pricefold.session import new_table_path
from pricefold.sources.tables import SCHEMAS

DAY = 24 * 3600 * 1000  # in milliseconds, as timers are
ALLOWED_SILENCE = 4 * DAY
ALARM = "source string, silent_since long"


def silences(source: tuple[str], batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Alarms of one source: gaps between its pages, or after the last one once its timer has run out."""
    last, reported = state.get if state.exists else (None, False)
    since: list[int] = []
    if state.hasTimedOut:
        since, reported = [last], True
    else:
        times = [pages["at"][pages["good"]] for pages in batches]
        for at in sorted(t for part in times for t in part.tolist()):
            if last is not None and at - last > ALLOWED_SILENCE * 1000 and not reported:
                since.append(last)
            if last is None or at > last:
                last, reported = at, False
    if last is not None:
        state.update((last, reported))
        if not reported:
            # Event time stands one millisecond behind the latest page, and a timer fires once it is past.
            state.setTimeoutTimestamp(max(last // 1000 + ALLOWED_SILENCE - 1, state.getCurrentWatermarkMs() + 1))
    yield pd.DataFrame({"source": [source[0]] * len(since), "silent_since": pd.Series(since, dtype="int64")})


def watch_feeds(spark: SparkSession, landing: str, state_dir: str, file_glob: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read every landed page file not yet seen, then stop; return all alarms raised so far.

    Pages are expected in the order of their fetch time, batch by batch.
    """
    reader = spark.readStream.schema(SCHEMAS["price_pages"])
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    fetched = F.col("fetched_at").cast("timestamp")
    good = F.coalesce((F.col("status") == 200) & F.col("html").isNotNull(), F.lit(False))
    # Failed fetches stay in the stream: they tell the time, though they end no silence.
    pages = reader.parquet(landing).select(key("source").alias("source"), fetched.alias("fetched"), F.unix_micros(fetched).alias("at"), good.alias("good"))
    alarms = pages.withWatermark("fetched", "1 millisecond").groupBy("source").applyInPandasWithState(
        silences, ALARM, "last long, reported boolean", "append", GroupStateTimeout.EventTimeTimeout
    )
    target = f"{state_dir.rstrip('/')}/alarms"
    query = (
        alarms.writeStream.format("parquet").option("path", target).option("checkpointLocation", f"{state_dir.rstrip('/')}/_checkpoint")
        .outputMode("append").trigger(availableNow=True).start()
    )
    query.awaitTermination()
    at = lambda micros: F.timestamp_micros(micros).cast("timestamp_ntz")
    return spark.read.schema(ALARM).parquet(target).select(
        "source", at(F.col("silent_since")).alias("silent_since"), at(F.col("silent_since") + ALLOWED_SILENCE * 1000).alias("alarm_at")
    )


def silent_feed_alarms(spark: SparkSession, folder: str, state_dir: str | None = None) -> DataFrame:
    """One alarm for every time a source delivered no page for more than four days."""
    return watch_feeds(spark, folder, state_dir or new_table_path(spark, "feed_alarms"), file_glob="price_pages.parquet")
