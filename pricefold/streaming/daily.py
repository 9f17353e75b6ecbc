"""The daily incremental run under Structured Streaming.

Each run first standardizes the backlog: raw rows stored or appended earlier that have no
standardized row yet. Newly landed quote pages are then read as a file stream. Each micro-batch:

1. turns its pages into raw rows absent from the raw table as it stands
   (stored rows plus everything earlier batches appended), first valid quote
   per key in fetch order within the batch, and appends them;
2. standardizes exactly the raw rows appended for that batch against the
   standardized table as it stands, and appends those.

Every try of a step writes its own ``epoch=<id>/attempt=<id>`` folder, which counts
once Spark has marked it complete. A complete step is not redone and what a
failed try left behind is never read, so replaying a batch after a failure, or
restarting from the checkpoint, loses nothing and adds nothing twice. There is no
watermark: late pages for old days are still loaded, as a backfill should be.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricefold.functions.ids import assign_ids, next_id
from pricefold.operators import matching as M
from pricefold.plans.prices import quote_statuses, standard_candidates, standardize
from pricefold.session import as_of, new_table_path
from pricefold.sources.tables import SCHEMAS, Tables

STREAM_COLS = ["source_id", "product_id", "location_id", "source_date", "unit_id", "price", "price_per_base_unit", "raw_data_id"]


def _complete(spark: SparkSession, folder: str) -> dict[int, str]:
    """The complete folder of every epoch under ``folder``."""
    pattern = spark._jvm.org.apache.hadoop.fs.Path(f"{folder}/epoch=*/attempt=*/_SUCCESS")
    found = pattern.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(pattern)
    paths = sorted(status.getPath().getParent().toString() for status in found or [])
    return {int(path.rsplit("/epoch=", 1)[1].split("/")[0]): path for path in reversed(paths)}


class DailyRun:
    """State of one incremental run: base tables plus the folders its batches append to."""

    def __init__(self, spark: SparkSession, folder: str, state_dir: str):
        self.spark = spark
        self.t = Tables(spark, folder)
        self.state_dir = state_dir.rstrip("/")
        self.raw_dir = f"{self.state_dir}/raw_appended"
        self.std_dir = f"{self.state_dir}/standard_appended"
        self._base_next: dict[str, int] = {}

    def appended(self, folder: str, before: int | None = None) -> DataFrame | None:
        """Rows of all complete epochs, or of those before one epoch; None when there are none."""
        paths = [path for epoch, path in sorted(_complete(self.spark, folder).items()) if before is None or epoch < before]
        return self.spark.read.parquet(*paths) if paths else None

    def next_id(self, base: DataFrame, appended: DataFrame | None, id_col: str) -> int:
        """Next free id: the stored table's maximum is read once per run, then only this run's appends."""
        if id_col not in self._base_next:
            self._base_next[id_col] = next_id(base, id_col)
        return max(self._base_next[id_col], next_id(appended, id_col) if appended is not None else 1)

    def _current(self, base: DataFrame, appended: DataFrame | None, cols: list[str]) -> DataFrame:
        base = base.select(*cols)
        return base if appended is None else base.unionByName(appended.select(*cols))

    def raw_table(self, before: int | None = None) -> DataFrame:
        """The raw table as it stands: stored rows and those appended so far (before one epoch)."""
        return self._current(self.t.raw_prices, self.appended(self.raw_dir, before), ["raw_id", *M.RAW_KEY, "price_value", "product_category"])

    def standard_table(self, before: int | None = None) -> DataFrame:
        """The standardized table as it stands, likewise."""
        cols = ["std_id", "source_id", "product_id", "location_id", "source_date", "raw_data_id"]
        return self._current(self.t.standard_prices, self.appended(self.std_dir, before), cols)

    def standardize_backlog(self) -> None:
        """Standardize every raw row of earlier runs whose key has no standardized row.

        What it appends counts as an epoch before the first batch; a run without a backlog appends
        no rows. A stop on the way leaves nothing that is read, and the next run starts over.
        """
        epoch = min([0, *_complete(self.spark, self.std_dir)]) - 1
        candidates = standard_candidates(self.spark, self.t, raw=self.raw_table())
        new = standardize(candidates, self.standard_table(), self.next_id(self.t.standard_prices, self.appended(self.std_dir), "std_id"))
        self._append_standard(new, f"epoch={epoch}/attempt={uuid.uuid4().hex}")

    def _append_standard(self, new: DataFrame, attempt: str) -> None:
        stamp = F.lit(as_of(self.spark)).cast("timestamp_ntz")
        new.withColumn("last_update", stamp).write.mode("errorifexists").parquet(f"{self.std_dir}/{attempt}")

    def process(self, pages: DataFrame, epoch_id: int) -> None:
        attempt = f"epoch={epoch_id}/attempt={uuid.uuid4().hex}"
        raw_out = _complete(self.spark, self.raw_dir).get(epoch_id)
        if raw_out is None:
            raw_out = f"{self.raw_dir}/{attempt}"
            stored = self.raw_table(before=epoch_id)
            # A quote's price date is its page's date, so only stored keys inside the
            # batch's page dates can collide: the stored side is bounded by a filter
            # that Parquet statistics (or a date partitioning) can prune on, instead
            # of shuffling the whole history every batch.
            lo, hi = _date_range(pages, "page_date")
            bounded = stored.where(F.col("price_date").between(F.lit(lo), F.lit(hi)))
            # The statuses are written once per batch (a record of every quote's
            # outcome) and read back, so the parse is not repeated by the id step.
            status_out = f"{self.state_dir}/quote_status/{attempt}"
            statuses = quote_statuses(self.t, pages=pages, stored_raw=bounded).select(
                "page_id", "table_idx", "row_idx", *M.RAW_KEY, "price_value", "product_category", "status"
            )
            statuses.write.mode("errorifexists").parquet(status_out)
            statuses = self.spark.read.parquet(status_out)
            start = self.next_id(self.t.raw_prices, self.appended(self.raw_dir, epoch_id), "raw_id")
            new = assign_ids(M.raw_candidates(statuses), "raw_id", M.RAW_KEY, start)
            new.select(
                "raw_id", *M.RAW_KEY, "price_value", "product_category",
                F.lit(as_of(self.spark)).cast("timestamp_ntz").alias("last_update"),
            ).write.mode("errorifexists").parquet(raw_out)
        if epoch_id not in _complete(self.spark, self.std_dir):
            batch_raw = self.spark.read.parquet(raw_out)
            stored = self.standard_table(before=epoch_id)
            lo, hi = _date_range(batch_raw, "price_date")
            bounded = stored.where(F.col("source_date").between(F.lit(lo), F.lit(hi)))
            cands = standard_candidates(self.spark, self.t, raw=batch_raw)
            first_id = self.next_id(self.t.standard_prices, self.appended(self.std_dir, epoch_id), "std_id")
            self._append_standard(standardize(cands, bounded, first_id), attempt)


def _date_range(df: DataFrame, col: str):
    """(min, max) of a date column as one scalar aggregate; an empty input gives an empty range."""
    lo, hi = df.agg(F.min(col), F.max(col)).first()
    return (lo, hi) if lo is not None else ("9999-12-31", "0001-01-01")


def run_daily_stream(spark: SparkSession, folder: str, state_dir: str, landing: str | None = None,
                     file_glob: str | None = None, max_files_per_trigger: int | None = None) -> DailyRun:
    """Standardize the backlog, consume every landed page file not yet processed, then stop (``availableNow``).

    ``landing`` is the folder pages land in (default: ``folder``, with only files
    named ``price_pages.parquet`` picked up); ``file_glob`` filters file names.
    """
    run = DailyRun(spark, folder, state_dir)
    reader = spark.readStream.schema(SCHEMAS["price_pages"])
    if landing is None:
        landing, file_glob = folder, file_glob or "price_pages.parquet"
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    pages = reader.parquet(landing)
    run.standardize_backlog()
    query = (
        pages.writeStream.foreachBatch(run.process)
        .option("checkpointLocation", f"{run.state_dir}/_checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return run


def daily_run(spark: SparkSession, folder: str, transport, landing: str, state_dir: str,
              partitions: int | None = None, min_wait: float = 4.0, max_wait: float = 10.0) -> DataFrame:
    """One scheduled run: fetch the planned days, append them to ``landing``, load what landed.

    The days are planned from the standardized table as it stands, with what earlier runs with
    this ``state_dir`` appended, so the next day's run starts from the last
    loaded day. Override dates of a source hold for the first run only.

    Fetched pages are appended to the landing folder (a refetch of a day lands as
    another page of it). The stream then consumes every landed file it has not
    seen, from its checkpoint under ``state_dir``, so the run can be repeated
    or resumed after a stop. Returns the standardized rows appended so far.
    """
    from pricefold.plans.fetching import plan_and_fetch

    earlier = DailyRun(spark, folder, state_dir)
    plan_and_fetch(
        spark, folder, transport, partitions=partitions, min_wait=min_wait, max_wait=max_wait,
        standard_prices=earlier.standard_table(), overrides=earlier.appended(earlier.std_dir) is None,
    ).write.mode("append").parquet(landing)
    return _appended(spark, run_daily_stream(spark, folder, state_dir, landing=landing))


def _appended(spark: SparkSession, run: DailyRun) -> DataFrame:
    got = run.appended(run.std_dir)
    if got is None:
        return spark.createDataFrame([], "source_id bigint, product_id bigint, location_id bigint, source_date date, "
                                         "unit_id bigint, price decimal(18,4), price_per_base_unit double, raw_data_id bigint")
    return got.select(*STREAM_COLS)


def daily_price_stream(spark: SparkSession, folder: str, state_dir: str | None = None) -> DataFrame:
    """Run the daily incremental load over the landing table; return the standardized rows it appended."""
    return _appended(spark, run_daily_stream(spark, folder, state_dir or new_table_path(spark, "daily_stream")))
