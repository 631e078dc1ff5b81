"""Exchange rates: quote validation, a daily rate calendar, as-of lookups and conversion.

A quote (date, asset, quote, rate) says that ``rate`` units of ``quote`` buy one
``asset``. Null, zero and negative rates are unusable.

The as-of join is done on the small side. Quotes are reduced to one row per
(pair, day) holding the *exact* rate (the highest quote stamped at that day's
midnight) and the *carry* rate (the day's last quote, highest on equal
timestamps). ``lead`` and ``explode(sequence(...))`` extend each quoted day up
to the day before the pair's next quoted day, and the pair's last day up to the
horizon, one day past the latest day in the table. The calendar's size is
pairs times days, whatever the number of transactions, so the transactions
only take part in one equi-join on (currency, day), broadcast when the calendar
is under ``BROADCAST_CALENDAR_ROWS``. Transaction days past the horizon are
clamped to it, which keeps the lookup exact without a staleness limit.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.schema import RATE

ASSETS = ["EUR", "USD", "CZK", "UAH", "BTC"]
BROADCAST_CALENDAR_ROWS = 500_000


def _usable_cond() -> Column:
    return F.col("rate").isNotNull() & (F.col("rate") > 0)


def usable_quotes(fx_quotes: DataFrame) -> DataFrame:
    """Quotes with a rate above zero, plus their ``day``."""
    return fx_quotes.where(_usable_cond()).withColumn("day", F.col("date").cast("date"))


def clean_rate_quotes(fx_quotes: DataFrame) -> DataFrame:
    """Usable quotes, exact duplicate rows collapsed: date, asset, quote, rate, day."""
    return usable_quotes(fx_quotes).select("date", "asset", "quote", F.col("rate").cast(RATE), "day").dropDuplicates()


def rejected_quotes(fx_quotes: DataFrame) -> DataFrame:
    """Unusable quotes with reason 'null_rate' or 'non_positive_rate'."""
    reason = F.when(F.col("rate").isNull(), F.lit("null_rate")).otherwise(F.lit("non_positive_rate"))
    return fx_quotes.where(~F.coalesce(_usable_cond(), F.lit(False))).select(
        "date", "asset", "quote", "rate", reason.alias("reason"))


def daily_quotes(fx_quotes: DataFrame) -> DataFrame:
    """One row per (asset, quote, day) with a usable quote: ``exact`` (highest quote at the
    day's midnight, null if none) and ``carry`` (the day's latest quote, highest on ties)."""
    q = usable_quotes(fx_quotes)
    at_midnight = F.col("date") == F.col("day").cast("timestamp_ntz")
    return q.groupBy("asset", "quote", "day").agg(
        F.max(F.when(at_midnight, F.col("rate"))).alias("exact"),
        F.max(F.struct("date", "rate")).getField("rate").alias("carry"),
    )


def horizon_day(fx_quotes: DataFrame) -> dt.date | None:
    """One day past the latest quote day in the table (a single aggregated value)."""
    latest = fx_quotes.agg(F.max(F.col("date").cast("date")).alias("d")).first()
    return None if latest is None or latest.d is None else latest.d + dt.timedelta(days=1)


def rate_days(fx_quotes: DataFrame, horizon: dt.date | None = None) -> DataFrame:
    """Every (asset, quote, day) from the pair's first usable day to the horizon, with the
    ``exact`` rate of that day (or null) and the ``carry`` rate of the latest quote on or
    before it."""
    horizon = horizon or horizon_day(fx_quotes)
    daily = daily_quotes(fx_quotes)
    if horizon is None:
        return daily.select("asset", "quote", "day", "exact", "carry")
    pair = Window.partitionBy("asset", "quote").orderBy("day")
    nxt = F.lead("day").over(pair)
    spans = daily.withColumn("_end", F.coalesce(F.date_sub(nxt, 1), F.lit(horizon)))
    filled = spans.select("asset", "quote", F.col("day").alias("_quoted"), "exact", "carry",
                          F.explode(F.sequence(F.col("day"), F.col("_end"))).alias("day"))
    return filled.select("asset", "quote", "day",
                         F.when(F.col("day") == F.col("_quoted"), F.col("exact")).alias("exact"),
                         "carry")


def daily_rate_calendar(fx_quotes: DataFrame) -> DataFrame:
    """One effective rate per pair and day: the exact midnight rate, else the carried one."""
    days = rate_days(fx_quotes)
    return days.select("asset", "quote", "day",
                       F.coalesce("exact", "carry").cast(RATE).alias("rate"),
                       F.col("exact").isNotNull().alias("is_exact"))


def _size_checked(side: DataFrame, limit: int = BROADCAST_CALENDAR_ROWS) -> DataFrame:
    """Broadcast a rate table only when its row count is within ``limit``."""
    return F.broadcast(side) if side.count() <= limit else side


def _clamped_day(day: Column, horizon: dt.date | None) -> Column:
    if horizon is None:
        return day
    return F.when(day > F.lit(horizon), F.lit(horizon)).otherwise(day)


def _lookup(tx: DataFrame, fx_quotes: DataFrame, asset: str, value: str) -> DataFrame:
    horizon = horizon_day(fx_quotes)
    days = rate_days(fx_quotes, horizon).where(F.col("asset") == F.lit(asset))
    if value == "exact":
        side = days.where(F.col("exact").isNotNull()).select("quote", F.col("day").alias("_rday"),
                                                              F.col("exact").alias("rate"))
        key = F.col("day")
    else:
        side = days.select("quote", F.col("day").alias("_rday"), F.col("carry").alias("rate"))
        key = _clamped_day(F.col("day"), horizon)
    side = _size_checked(side)
    probe = tx.withColumn("_key", key)
    joined = probe.join(side, on=(probe["currency"] == side["quote"]) & (probe["_key"] == side["_rday"]), how="left")
    return joined.drop("quote", "_rday", "_key").withColumn("rate", F.col("rate").cast(RATE))


def rate_exact_lookup(tx: DataFrame, fx_quotes: DataFrame, asset: str) -> DataFrame:
    """``tx`` (with ``day`` and ``currency``) plus ``rate``: the highest usable quote for
    ``asset`` in the row's currency stamped exactly at the day's midnight, else null."""
    return _lookup(tx, fx_quotes, asset, "exact")


def rate_asof_lookup(tx: DataFrame, fx_quotes: DataFrame, asset: str) -> DataFrame:
    """``tx`` plus ``rate``: the latest usable quote on or before the row's day (highest on
    equal timestamps); null before the pair's first quote or for an unknown currency."""
    return _lookup(tx, fx_quotes, asset, "carry")


def rates_by_asset(fx_quotes: DataFrame, assets: list[str] = ASSETS,
                   horizon: dt.date | None = None) -> DataFrame:
    """(quote, day) with one effective-rate column per asset (``rate_<ASSET>``), pivoted
    after filling so that each pair keeps its own gaps."""
    days = rate_days(fx_quotes, horizon).where(F.col("asset").isin(*assets))
    eff = days.select("asset", "quote", "day", F.coalesce("exact", "carry").alias("rate"))
    pivoted = eff.groupBy("quote", "day").pivot("asset", assets).agg(F.first("rate"))
    return pivoted.select("quote", "day", *[F.col(a).alias(f"rate_{a}") for a in assets])


def convert_amounts(tx: DataFrame, fx_quotes: DataFrame, assets: list[str] = ASSETS) -> DataFrame:
    """``tx`` (with ``day``, ``currency`` and ``amount``) plus ``<asset>_amount`` columns:
    amount divided by the exact-else-as-of rate, as a double; null without a rate."""
    horizon = horizon_day(fx_quotes)
    side = _size_checked(rates_by_asset(fx_quotes, assets, horizon).withColumnRenamed("day", "_rday"))
    probe = tx.withColumn("_key", _clamped_day(F.col("day"), horizon))
    joined = probe.join(side, on=(probe["currency"] == side["quote"]) & (probe["_key"] == side["_rday"]), how="left")
    amounts = {f"{a.lower()}_amount": F.col("amount").cast("double") / F.col(f"rate_{a}").cast("double")
               for a in assets}
    return joined.withColumns(amounts).drop("quote", "_rday", "_key", *[f"rate_{a}" for a in assets])


def _effective(fx_quotes: DataFrame, horizon: dt.date | None, name: str) -> DataFrame:
    """The rate of each pair and day as column ``name``."""
    return rate_days(fx_quotes, horizon).select("asset", "quote", "day", F.coalesce("exact", "carry").cast(RATE).alias(name))


def changed_rates(before: DataFrame, after: DataFrame, assets: list[str] = ASSETS) -> tuple[DataFrame, dt.date | None]:
    """Pairs and days whose effective rate differs between two quote tables, and the last day compared.

    A quote counts until the next one, so one late quote may change many days. Days after the
    last one have its rates.
    """
    horizon = max(filter(None, (horizon_day(before), horizon_day(after))), default=None)
    pair = ["asset", "quote", "day"]
    both = _effective(before, horizon, "rate_before").join(_effective(after, horizon, "rate_after"), pair, "full")
    return both.where(F.col("asset").isin(*assets) & ~F.col("rate_before").eqNullSafe(F.col("rate_after"))), horizon


def revaluations(tx: DataFrame, changes: DataFrame, horizon: dt.date | None) -> DataFrame:
    """``tx`` once for each asset in which a changed rate gives it another value: both rates and both values."""
    side = _size_checked(changes.withColumnRenamed("day", "_rday"))
    joined = tx.join(side, (tx["currency"] == side["quote"]) & (_clamped_day(tx["day"], horizon) == side["_rday"]))
    value = lambda rate: F.col("amount").cast("double") / F.col(rate).cast("double")
    return joined.withColumns({"amount_before": value("rate_before"), "amount_after": value("rate_after")}).drop("quote", "_rday")


def hryvnia_value(tx: DataFrame, fx_quotes: DataFrame, currency: str) -> DataFrame:
    """``tx`` (with ``day``) plus ``rate``: hryvnias for one unit of the row's ``currency`` on its day, null if unknown."""
    horizon = horizon_day(fx_quotes)
    side = _size_checked(_effective(fx_quotes.where("quote = 'UAH'"), horizon, "rate").withColumnsRenamed({"day": "_rday", "asset": "_asset"}))
    return tx.join(side, (tx[currency] == side["_asset"]) & (_clamped_day(tx["day"], horizon) == side["_rday"]), "left").drop(
        "quote", "_rday", "_asset")


def latest_rate_per_pair(fx_quotes: DataFrame, day: dt.date | str) -> DataFrame:
    """Per pair, its latest usable quote on a day up to ``day`` (highest rate on ties)."""
    limit = F.lit(day).cast("date")
    last = usable_quotes(fx_quotes).where(F.col("day") <= limit).groupBy("asset", "quote").agg(
        F.max(F.struct("date", "rate")).alias("l"))
    return last.select("asset", "quote", F.col("l.date").alias("date"), F.col("l.rate").cast(RATE).alias("rate"))


def rate_gap_report(fx_quotes: DataFrame) -> DataFrame:
    """Per pair: first and last quoted day, quoted days, missing days in between and the
    longest run of consecutive missing days."""
    days = usable_quotes(fx_quotes).select("asset", "quote", "day").distinct()
    gap = F.datediff(F.lead("day").over(Window.partitionBy("asset", "quote").orderBy("day")), F.col("day")) - 1
    with_gap = days.withColumn("_gap", gap)
    report = with_gap.groupBy("asset", "quote").agg(
        F.min("day").alias("first_day"), F.max("day").alias("last_day"),
        F.count(F.lit(1)).alias("quoted_days"),
        F.coalesce(F.max("_gap"), F.lit(0)).cast("long").alias("longest_gap"),
    )
    missing = (F.datediff("last_day", "first_day") + 1 - F.col("quoted_days")).cast("long")
    return report.select("asset", "quote", "first_day", "last_day", "quoted_days",
                         missing.alias("missing_days"), "longest_gap")


def complete_quotes(fx_quotes: DataFrame, feed: DataFrame, assets: list[str] = ASSETS) -> DataFrame:
    """Usable quotes plus, where a pair has none on a day, the rate that follows from the feed.

    ``feed`` (``decode_rate_feed`` output) values currencies in UAH; a pair's rate is the
    asset's value divided by the quote currency's. ``origin`` is 'quote' or 'feed'.
    """
    quotes = clean_rate_quotes(fx_quotes)
    day = F.try_to_date(F.col("feed_date"), "yyyyMMdd")
    known = (feed.where(F.col("latest") & (F.col("rate") > 0) & F.col("asset").isNotNull())
             .groupBy(day.alias("day"), "asset").agg(F.max("rate").alias("value")).where("day IS NOT NULL"))
    hryvnia = known.select("day", F.lit("UAH").alias("asset"), F.lit(1).cast(RATE).alias("value")).distinct()
    values = known.where("asset <> 'UAH'").unionByName(hryvnia)
    crossed = (values.where(F.col("asset").isin(*assets))
               .join(values.select("day", F.col("asset").alias("quote"), F.col("value").alias("quote_value")), "day")
               .join(quotes.select("day", "asset", "quote").distinct(), ["day", "asset", "quote"], "left_anti")
               .select(F.col("day").cast("timestamp_ntz").alias("date"), "asset", "quote",
                       F.round(F.col("value") / F.col("quote_value"), 8).try_cast(RATE).alias("rate"))
               .where("rate > 0"))
    return (quotes.select("date", "asset", "quote", "rate", F.lit("quote").alias("origin"))
            .unionByName(crossed.withColumn("origin", F.lit("feed"))))


def fill_missing_uah_rate(tx: DataFrame, feed: DataFrame) -> DataFrame:
    """Keep a non-null ``rate``; otherwise take the feed's UAH rate of the row's currency
    on the row's exact day (``feed`` is ``decode_rate_feed`` output)."""
    latest = (feed.where(F.col("latest"))
              .groupBy("feed_date", "asset").agg(F.max("rate").alias("_feed_rate")))
    side = _size_checked(latest)
    probe = tx.withColumn("_fkey", F.date_format("day", "yyyyMMdd"))
    joined = probe.join(side, on=(probe["currency"] == side["asset"]) & (probe["_fkey"] == side["feed_date"]),
                        how="left")
    return joined.withColumn("rate", F.coalesce(F.col("rate"), F.col("_feed_rate")).cast(RATE)).drop(
        "asset", "feed_date", "_feed_rate", "_fkey")


def rate_feed_vs_quotes(feed: DataFrame, fx_quotes: DataFrame) -> DataFrame:
    """Where the feed (latest fetches) and the quotes table both have an exact UAH rate for a
    currency and day: both rates and their relative difference."""
    feed_days = (feed.where(F.col("latest"))
                 .select("asset", F.try_to_date(F.col("feed_date"), "yyyyMMdd").alias("day"), "rate")
                 .groupBy("asset", "day").agg(F.max("rate").alias("feed_rate")))
    table = (daily_rate_calendar(fx_quotes).where((F.col("quote") == "UAH") & F.col("is_exact"))
             .select("asset", "day", F.col("rate").alias("table_rate")))
    both = feed_days.join(table, on=["asset", "day"])
    rel = (F.col("table_rate").cast("double") - F.col("feed_rate").cast("double")) / F.col("feed_rate").cast("double")
    return both.select("asset", "day", F.col("feed_rate").cast(RATE), F.col("table_rate").cast(RATE),
                       rel.alias("rel_diff"))
