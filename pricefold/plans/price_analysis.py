"""What the stored prices say: how much they move, a monthly index, who moves first, and prices that look wrong."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricefold.operators.merge import first_per_key
from pricefold.plans.corrections import edit_raw_prices
from pricefold.session import new_table_path
from pricefold.sources.tables import Tables

QUANTILES = {"low_pct": 0.05, "median_pct": 0.5, "high_pct": 0.95}
# Size of the quantile sketches: ranks are off by less than one hundredth.
SKETCH_SIZE = 1000
# Days, to either side, by which one source may follow another, and the least days that a lag must be seen on.
MOST_LAG, LEAST_DAYS = 10, 30
# An outlier has so many earlier quotes, and is so many spreads and so much of the median away from their median.
AUDIT_DAYS, LEAST_QUOTES, MOST_SPREADS = 30, 5, 10
FROZEN_PRICES = 5


def price_moves(raw_prices: DataFrame, product_inputs: DataFrame) -> DataFrame:
    """Percent change from each price of a configuration to its next one, with the later price's source and month."""
    history = Window.partitionBy("product_config_id").orderBy("price_date", "raw_id")
    price = F.col("price_value").cast("double")
    moves = raw_prices.select(
        "product_config_id", "source_id", F.trunc("price_date", "month").alias("month"),
        (100 * (F.try_divide(price, F.lag(price).over(history)) - 1)).alias("move"),
    ).where("move is not null")
    products = product_inputs.select(F.col("input_id").alias("product_config_id"), "product_id")
    return moves.join(products, "product_config_id").select("source_id", "product_id", "month", "move")


def price_move_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Number, mean and quantiles of price changes by source, product and month, with all subtotals.

    Moves are summed up once, by all three columns; the subtotals merge these sums and sketches, so the
    moves themselves are not repeated for each of the eight levels.
    """
    t = Tables(spark, folder)
    levels = ["source_id", "product_id", "month"]
    groups = price_moves(t.raw_prices, t.product_inputs).groupBy(*levels).agg(
        F.count(F.lit(1)).alias("_n"), F.sum("move").alias("_sum"), F.kll_sketch_agg_double("move", SKETCH_SIZE).alias("_sketch")
    )
    summed = groups.cube(*levels).agg(
        F.sum("_n").alias("moves"), (F.sum("_sum") / F.sum("_n")).alias("mean_pct"), F.kll_merge_agg_double("_sketch", SKETCH_SIZE).alias("_sketch")
    ).where("moves > 0")
    quantiles = [F.kll_sketch_get_quantile_double("_sketch", F.lit(q)).alias(name) for name, q in QUANTILES.items()]
    return summed.select(*levels, "moves", "mean_pct", *quantiles)


def source_price_index(spark: SparkSession, folder: str) -> DataFrame:
    """A chained monthly price index per source.

    Each month is linked to the source's month before by the prices that both have, so commodities that enter
    or leave cause no jump. Without a common price the index starts again at 100.
    """
    config = ["source_id", "product_config_id"]
    prices = Tables(spark, folder).raw_prices.where("price_value > 0").groupBy(*config, F.trunc("price_date", "month").alias("month"))
    prices = prices.agg(F.avg(F.col("price_value").cast("double")).alias("price"))
    by_config, by_source = Window.partitionBy(*config).orderBy("month"), Window.partitionBy("source_id").orderBy("month")
    months = prices.select("source_id", "month").distinct().withColumn("_before", F.lag("month").over(by_source))
    # A configuration's last month counts only where it is also its source's last month.
    steps = prices.select(
        "source_id", "month", F.lag("month").over(by_config).alias("_last"), F.log(F.col("price") / F.lag("price").over(by_config)).alias("_step")
    ).join(months, ["source_id", "month"])
    matched = F.col("_last") == F.col("_before")
    links = steps.groupBy("source_id", "month").agg(F.count_if(matched).alias("matched"), F.avg(F.when(matched, F.col("_step"))).alias("_log"))
    links = links.withColumn("_chain", F.sum(F.when(F.col("matched") == 0, 1).otherwise(0)).over(by_source))
    chain = Window.partitionBy("source_id", "_chain").orderBy("month")
    index = 100 * F.exp(F.sum(F.coalesce("_log", F.lit(0.0))).over(chain))
    return links.select("source_id", "month", "matched", F.exp("_log").alias("link"), index.alias("index_value"))


def weekly_moves(raw_prices: DataFrame, product_inputs: DataFrame) -> DataFrame:
    """Each source's mean change of a product's price against seven days before, by day (counted from 1970)."""
    day = F.unix_date("price_date").alias("day")
    daily = first_per_key(raw_prices.select("product_config_id", day, "raw_id", F.col("price_value").cast("double").alias("price")),
                          ["product_config_id", "day"], ["raw_id"])
    week_before = F.max("price").over(Window.partitionBy("product_config_id").orderBy("day").rangeBetween(-7, -7))
    moves = daily.select("product_config_id", "day", (F.try_divide("price", week_before) - 1).alias("move")).where("move is not null")
    configs = product_inputs.select(F.col("input_id").alias("product_config_id"), "source_id", "product_id")
    return moves.join(configs, "product_config_id").groupBy("product_id", "source_id", "day").agg(F.avg("move").alias("own"))


def source_lead_days(spark: SparkSession, folder: str) -> DataFrame:
    """For each product and source, by how many days its price moves come before (above 0) or after those of the others.

    A product's sources share one window sort; each lag is a frame of one day in it, so no row is repeated for the lags.
    """
    t = Tables(spark, folder)
    moves = weekly_moves(t.raw_prices, t.product_inputs)
    days = moves.groupBy("product_id", "day").agg(F.sum("own").alias("_sum"), F.count(F.lit(1)).alias("_n"))
    sources = moves.select("product_id", "source_id").distinct()
    series = days.join(sources, "product_id").join(moves, ["product_id", "source_id", "day"], "left")
    # Rounded, so that equal moves of the others stay equal after the source's own is taken out.
    others = F.try_divide(F.col("_sum") - F.coalesce("own", F.lit(0.0)), F.col("_n") - F.when(F.col("own").isNull(), 0).otherwise(1))
    series = series.select("product_id", "source_id", "day", "own", F.round(others, 12).alias("others"))
    by_day = Window.partitionBy("product_id", "source_id").orderBy("day")
    lags = range(-MOST_LAG, MOST_LAG + 1)
    shifted = series.select(
        "product_id", "source_id", "own", *[F.max("others").over(by_day.rangeBetween(lag, lag)).alias(f"_{lag + MOST_LAG}") for lag in lags]
    ).where("own is not null")

    def result(lag: int) -> list[Column]:
        other = F.col(f"_{lag + MOST_LAG}")
        return [F.corr(F.when(other.isNotNull(), F.col("own")), other).alias(f"c{lag + MOST_LAG}"), F.count(other).alias(f"n{lag + MOST_LAG}")]

    found = shifted.groupBy("product_id", "source_id").agg(*[column for lag in lags for column in result(lag)])
    each = F.array(*[F.struct(F.lit(lag).alias("lead_days"), F.col(f"c{lag + MOST_LAG}").alias("correlation"), F.col(f"n{lag + MOST_LAG}").alias("days"))
                     for lag in lags])
    counting = F.filter(each, lambda x: (x["days"] >= LEAST_DAYS) & x["correlation"].isNotNull() & ~F.isnan(x["correlation"]))
    rank = lambda x: F.struct(F.round(x["correlation"], 9), -F.abs(x["lead_days"]), x["lead_days"], x.alias("found"))
    return found.select("product_id", "source_id", F.array_max(F.transform(counting, rank))["found"].alias("_best")).where(
        "_best is not null"
    ).select("product_id", "source_id", "_best.*")


def _middle(values: Column) -> Column:
    """Twice the median of a sorted array, which needs no division."""
    n = F.size(values)
    return F.get(values, F.floor((n - 1) / 2).cast("int")) + F.get(values, F.floor(n / 2).cast("int"))


def audited_prices(raw: DataFrame) -> DataFrame:
    """Every price against its configuration's earlier 30 days, and the run of equal prices it belongs to.

    Deviations are compared as exact decimals, multiplied out instead of divided.
    """
    exact = F.col("price_value").cast("decimal(24,4)")
    rows = raw.select("raw_id", "product_config_id", "price_date", exact.alias("price"), F.unix_date("price_date").alias("_day"))
    history = Window.partitionBy("product_config_id").orderBy("price_date", "raw_id")
    before = Window.partitionBy("product_config_id").orderBy("_day").rangeBetween(-AUDIT_DAYS, -1)
    rows = rows.withColumns({
        "_earlier": F.sort_array(F.collect_list("price").over(before)),
        "_starts": F.when(F.lag("price").over(history) == F.col("price"), 0).otherwise(1),
    })
    rows = rows.withColumns({"_run": F.sum("_starts").over(history), "_twice": _middle(F.col("_earlier"))})
    # Twice each distance from the median, so four times the spread.
    distances = F.sort_array(F.transform("_earlier", lambda x: F.abs(2 * x - F.col("_twice"))))
    rows = rows.withColumns({"_spread": _middle(distances), "_away": F.abs(2 * F.col("price") - F.col("_twice"))})
    far = (2 * F.col("_away") > MOST_SPREADS * F.col("_spread")) & (10 * F.col("_away") > F.abs("_twice"))
    run = Window.partitionBy("product_config_id", "_run")
    length = F.count(F.lit(1)).over(run)
    return rows.select(
        "raw_id", F.size("_earlier").cast("bigint").alias("quotes"), (F.col("_twice").cast("double") / 2).alias("median_price"),
        (F.col("_spread").cast("double") / 4).alias("spread"),
        F.coalesce((F.size("_earlier") >= LEAST_QUOTES) & far, F.lit(False)).alias("outlier"),
        F.min("price_date").over(run).alias("run_start"), F.max("price_date").over(run).alias("run_end"),
        length.alias("run_length"), (length >= FROZEN_PRICES).alias("frozen"),
    )


def raw_price_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Mistyped, misread and frozen prices among the stored raw prices, after the administrators' logged changes."""
    _, _, raw = edit_raw_prices(Tables(spark, folder), new_table_path(spark, "price_audit"))
    return audited_prices(raw)
