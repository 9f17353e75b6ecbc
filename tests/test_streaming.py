"""The daily stream: batches equal one batch, and replays or restarts add nothing."""

from __future__ import annotations

import os
import time

import pyarrow.compute as pc
import pyarrow.parquet as pq

import brute
from pricefold.plans import prices
from pricefold.streaming.daily import run_daily_stream

KEY = ("source_id", "product_id", "location_id", "source_date")


def rows(df):
    return {tuple(r[k] for k in KEY): (r.price, r.raw_data_id is not None) for r in df.collect()}


def test_two_batches_equal_one_and_replays_add_nothing(spark, root, scratch):
    folder = f"{root}/sf0.01"
    pages = pq.read_table(f"{folder}/price_pages.parquet")
    cut = pc.quantile(pc.cast(pages["fetched_at"], "int64"), q=0.5)[0].as_py()
    early = pages.filter(pc.less(pc.cast(pages["fetched_at"], "int64"), cut))
    late = pages.filter(pc.greater_equal(pc.cast(pages["fetched_at"], "int64"), cut))
    landing = f"{scratch}/landing"
    os.makedirs(landing)
    pq.write_table(early, f"{landing}/batch-1.parquet")
    time.sleep(1.1)
    pq.write_table(late, f"{landing}/batch-2.parquet")

    split = run_daily_stream(spark, folder, f"{scratch}/two", landing=landing, max_files_per_trigger=1)
    two = split.appended(split.std_dir)
    assert sorted({r.epoch for r in spark.read.parquet(split.raw_dir).select("epoch").distinct().collect()}) == [0, 1]

    single = run_daily_stream(spark, folder, f"{scratch}/one", landing=landing)
    one = single.appended(single.std_dir)
    assert rows(two) == rows(one)

    # The one-batch stream equals the raw load followed by standardizing the appended rows.
    cols = ["source_id", "product_config_id", "price_date", "price_value", "product_category"]
    raw_new = prices.pages_to_raw_prices(spark, folder, target=f"{scratch}/raw")
    streamed = spark.read.parquet(single.raw_dir)
    assert {tuple(r) for r in streamed.select(*cols).collect()} == {tuple(r) for r in raw_new.select(*cols).collect()}
    assert streamed.count() == raw_new.count()

    # The standardized rows are those a row-by-row standardizer makes from all raw rows, stored ones first.
    appended_raw = [r.asDict() for r in streamed.collect()]
    stored_raw = brute.read(folder, "raw_prices")
    want = brute.standardized(folder, stored_raw + appended_raw)
    assert {r[0] for r in want.values()} & {r["raw_id"] for r in stored_raw}
    got = {tuple(r[k] for k in KEY): (r.raw_data_id, r.unit_id, r.price) for r in one.collect()}
    assert got == {k: v[:3] for k, v in want.items()}

    # Restarting from the checkpoint with no new files adds nothing.
    before = two.count()
    run_daily_stream(spark, folder, f"{scratch}/two", landing=landing, max_files_per_trigger=1)
    assert split.appended(split.std_dir).count() == before

    # Replaying a committed batch adds nothing either.
    split.process(spark.read.parquet(f"{landing}/batch-2.parquet"), 1)
    assert split.appended(split.std_dir).count() == before
    assert spark.read.parquet(split.raw_dir).count() == spark.read.parquet(single.raw_dir).count()


def test_a_restart_ignores_what_a_failed_try_left(spark, root, scratch):
    folder = f"{root}/sf0.001"
    whole = run_daily_stream(spark, folder, f"{scratch}/whole")
    # Leftovers of a failed try, made up from complete files: one folder half moved, one just begun.
    state = f"{scratch}/restarted"
    part = whole.appended(whole.raw_dir).limit(3)
    part.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{state}/raw_appended/epoch=0/attempt=0")
    os.makedirs(f"{state}/standard_appended/epoch=0/attempt=0/_temporary")
    restarted = run_daily_stream(spark, folder, state)
    assert rows(restarted.appended(restarted.std_dir)) == rows(whole.appended(whole.std_dir))
    assert restarted.appended(restarted.raw_dir).count() == whole.appended(whole.raw_dir).count() > 3
