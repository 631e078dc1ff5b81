"""Household reports: balances at month ends, trends, budgets, cash flow and missing statements.

Each first reduces the transactions to one row per group and month. Windows and gap filling
work on that table, so a busy account or merchant costs them no more than a quiet one.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.parsing import month_start, op_key
from ledgerline.operators.rates import convert_amounts, hryvnia_value
from ledgerline.schema import SUM_MONEY
from ledgerline.session import ensure_checkpoint_dir


def _month_number(month: Column | str) -> Column:
    return F.year(month) * 12 + F.month(month)


def _spend(amount: Column) -> Column:
    """Minus the sum of negative amounts, 0 if there are none."""
    return -F.coalesce(F.sum(F.when(amount < 0, amount)), F.lit(0.0))


def month_end_balances(tx: DataFrame, fx_quotes: DataFrame) -> DataFrame:
    """Balance of every (source, account, currency) at each month end, also in EUR.

    Months run from the group's first one to the latest of all groups; one without
    transactions repeats the balance before it.
    """
    group = ["source", "account", "currency"]
    ensure_checkpoint_dir(tx.sparkSession)
    months = (tx.groupBy(*group, month_start(F.col("date_time").cast("date")).alias("month"))
              .agg(F.sum(F.col("amount").cast(SUM_MONEY)).alias("change")).checkpoint())
    latest = months.agg(F.max("month").alias("month")).first().month
    in_order = Window.partitionBy(*group).orderBy("month")
    until = F.coalesce(F.add_months(F.lead("month").over(in_order), -1), F.lit(latest).cast("date"))
    filled = (months.withColumns({"balance": F.sum("change").over(in_order).cast(SUM_MONEY), "until": until})
              .withColumn("month", F.explode(F.expr("sequence(month, until, interval 1 month)"))))
    ends = filled.select(*group, F.last_day("month").alias("day"), "balance", F.col("balance").alias("amount"))
    return convert_amounts(ends, fx_quotes, ["EUR"]).select(
        *group, F.col("day").alias("month_end"), "balance", F.col("eur_amount").alias("eur_balance"))


def merchant_spend_trend(converted: DataFrame) -> DataFrame:
    """EUR spend per operation key and month, next to that of the same month a year earlier."""
    x = F.col("eur_amount")
    months = (converted.where((x < 0) & F.col("operation").isNotNull())
              .groupBy(op_key("operation").alias("op_key"), month_start(F.col("day")).alias("month"))
              .agg((-F.sum(x)).alias("spend")))
    year_before = Window.partitionBy("op_key").orderBy(_month_number("month")).rangeBetween(-12, -12)
    return (months.withColumn("year_ago", F.max("spend").over(year_before))
            .withColumn("change", F.col("spend") - F.col("year_ago")))


def budget_overruns(monthly: DataFrame, budgets: DataFrame, fx_quotes: DataFrame) -> DataFrame:
    """Spend against budget in EUR for every month of ``monthly`` (month, category, spend).

    A budget holds for each month and is converted at the rate of the month's first day.
    Budgeted categories without spending are listed too.
    """
    ensure_checkpoint_dir(monthly.sparkSession)
    spent = monthly.select("month", "category", "spend").checkpoint()
    months = [r.month for r in spent.select("month").distinct().collect()]  # twelve a year
    planned = budgets.select("category", "amount", "currency", F.explode(
        F.array(*map(F.lit, months)).cast("array<date>")).alias("day"))
    planned = convert_amounts(planned, fx_quotes, ["EUR"]).select(
        F.col("day").alias("month"), "category", F.col("eur_amount").alias("budget_eur"))
    spend = F.coalesce("spend", F.lit(0.0))
    over = F.when(F.col("budget_eur").isNotNull(), F.greatest(spend - F.col("budget_eur"), F.lit(0.0)))
    return spent.join(planned, ["month", "category"], "full").select(
        "month", "category", spend.alias("spend"), "budget_eur", over.alias("overrun"))


def missing_statements(lines: DataFrame) -> DataFrame:
    """Unbroken runs of months without a transaction, per account (source, account, day).

    Every account is expected to have transactions from its first month to the latest month of all accounts.
    """
    ensure_checkpoint_dir(lines.sparkSession)
    months = lines.select("source", "account", month_start(F.col("day")).alias("month")).distinct().checkpoint()
    latest = months.agg(F.max("month").alias("month")).first().month
    following = F.lead("month").over(Window.partitionBy("source", "account").orderBy("month"))
    following = F.coalesce(following, F.add_months(F.lit(latest).cast("date"), 1))
    return (months.withColumn("following", following)
            .withColumn("months", (_month_number("following") - _month_number("month") - 1).cast("long"))
            .where("months > 0")
            .select("source", "account", F.add_months("month", 1).alias("first_month"),
                    F.add_months("following", -1).alias("last_month"), "months"))


def cash_flow(converted: DataFrame) -> DataFrame:
    """Income, spending and savings per month from rows with ``day`` and ``eur_amount``."""
    x = F.col("eur_amount")
    return (converted.groupBy(month_start(F.col("day")).alias("month"))
            .agg(F.count(F.lit(1)).alias("tx_count"), F.coalesce(F.sum(F.when(x > 0, x)), F.lit(0.0)).alias("income"),
                 _spend(x).alias("spend"), F.count(F.when(x.isNull(), 1)).alias("no_rate"))
            .select("month", "tx_count", "income", "spend", (F.col("income") - F.col("spend")).alias("saved"), "no_rate"))


def restated_months(rows: DataFrame, published: dt.date) -> DataFrame:
    """Monthly figures that have changed since the day ``published``.

    ``rows`` has ``day``, ``category`` and ``eur_amount``, and tells whether a row counts in
    the figures of that day (``known_then``) and in those of today (``known_now``).
    """
    x = F.col("eur_amount")
    count = lambda known: F.count(F.when(F.col(known), 1))
    spend = lambda known: _spend(F.when(F.col(known), x))
    return (rows.groupBy(month_start(F.col("day")).alias("month"), "category")
            .agg((count("known_now") - count("known_then")).alias("late_count"),
                 spend("known_then").alias("spend_then"), spend("known_now").alias("spend_now"))
            .where((F.col("month") <= F.lit(published)) & (F.col("late_count") != 0))
            .withColumn("restated", F.col("spend_now") - F.col("spend_then")))


def card_exchange_cost(tx: DataFrame, fx_quotes: DataFrame) -> DataFrame:
    """What the bank's exchange rate cost on payments in other currencies, per month and currency.

    Such a payment's amount text goes on with the amount in the card's currency, as in
    '- 6 021,81 - 226,81 EUR'. Payments on a day without a market rate only count as ``no_rate``.
    """
    second = F.regexp_replace(F.regexp_extract("amount_orig", r"(?s)^[^,]*,[^ ]* (.*)$", 1), "[ \u00a0]", "")
    parts = tx.where("amount < 0").withColumn("_second", second).where(F.col("_second").rlike(r"^-?[0-9]+,[0-9]{2}[A-Z]{3}\z"))
    foreign = F.regexp_replace(F.regexp_extract("_second", r"^-?([0-9]+,[0-9]{2})", 1), ",", ".").cast(SUM_MONEY)
    rows = parts.select(month_start(F.col("date")).alias("month"), F.col("date").alias("day"), "amount",
                        F.right("_second", F.lit(3)).alias("currency"), foreign.alias("foreign"))
    rated = hryvnia_value(rows, fx_quotes, "currency")
    known = lambda value: F.when(F.col("rate").isNotNull(), value)
    total = lambda value: F.coalesce(F.sum(known(value)), F.lit(0))
    sums = rated.groupBy("month", "currency").agg(
        F.count("rate").alias("payments"), total(F.col("foreign")).cast(SUM_MONEY).alias("paid"),
        (-total(F.col("amount").cast(SUM_MONEY))).cast(SUM_MONEY).alias("charged"),
        total(F.col("foreign").cast("double") * F.col("rate").cast("double")).cast("double").alias("market"),
        F.count(F.when(F.col("rate").isNull(), 1)).alias("no_rate"))
    return sums.select("month", "currency", "payments", "paid", "charged", "market",
                       (F.col("charged").cast("double") - F.col("market")).alias("extra"), "no_rate")


def cash_gap(rows: DataFrame) -> DataFrame:
    """Cash drawn against cash spending noted, per month, with the sum of what is unexplained so far.

    ``rows`` have ``day``, ``eur_amount`` and ``noted`` (else the row draws cash or pays it in).
    """
    x = F.coalesce(F.col("eur_amount"), F.lit(0.0))
    total = lambda noted: (0.0 - F.sum(F.when(F.col("noted") == noted, x).otherwise(0.0)))
    months = rows.groupBy(month_start(F.col("day")).alias("month")).agg(
        total(False).alias("drawn"), total(True).alias("noted"), F.count(F.when(F.col("eur_amount").isNull(), 1)).alias("no_rate"))
    so_far = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, 0)  # one row a month
    return months.select("month", "drawn", "noted", F.sum(F.col("drawn") - F.col("noted")).over(so_far).alias("unexplained"), "no_rate")
