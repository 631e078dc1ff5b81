"""Rule suggestions, the category classifier and the spend forecast on built rows."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerline.operators import mining

MERCHANTS = {"Bistro": "Cafe", "Fuel": "Transport", "Pharm": "Health", "Market": "Food"}


def _pb_rows(spark, n=2400, seed=9, noise=0.05):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        kind = rng.choice(list(MERCHANTS))
        category = MERCHANTS[kind] if rng.random() > noise else rng.choice(list(MERCHANTS.values()))
        text = f"{rng.choice(['Lozen', 'Nedor', 'Galzen'])} {kind} {rng.choice(['Verin', 'Lesna'])}"
        label = None if i % 10 == 0 else category
        rows.append((f"f{i % 7}.csv", i, f"pb-{i}", text, Decimal(-rng.randint(1, 900)), label))
    return spark.createDataFrame(rows, "src_file string, line_no int, id string, operation string, "
                                       "amount decimal(18,2), raw_category string")


def test_suggested_words_predict_category(spark):
    got = {(r.word, r.raw_category): r for r in mining.suggest_contains_rules(_pb_rows(spark)).collect()}
    assert {w for w, _ in got} == {"bistro", "fuel", "pharm", "market"}
    for (word, category), r in got.items():
        assert MERCHANTS[word.capitalize()] == category and r.support >= 50 and r.precision >= 0.9


def test_classifier_beats_majority_on_held_out_rows(spark):
    df = _pb_rows(spark)
    row = mining.holdout_accuracy(df).first()
    assert row.test_rows > 200
    assert row.accuracy > 0.9 > row.majority_share + 0.5
    predicted = mining.bank_category_classifier(df)
    assert predicted.count() == df.where("raw_category is null").count()
    sample = predicted.collect()[0]
    assert sample.predicted_category == MERCHANTS[sample.operation.split(" ")[1]]


def test_forecast_and_backtest(spark):
    rows = []
    for k in range(36):
        month = dt.date(2022 + k // 12, k % 12 + 1, 1)
        rows.append((month, "FOOD", 100.0 + (50.0 if month.month == 12 else 0.0)))
        if k >= 30:
            rows.append((month, "NEW", 10.0))
    monthly = spark.createDataFrame(rows, "month date, category string, spend double")
    out = {r.category: r for r in mining.monthly_spend_forecast(monthly).collect()}
    assert out["FOOD"].forecast_month == dt.date(2025, 1, 1)
    assert out["FOOD"].forecast_spend == 0.5 * (100 + 100 + 150) / 3 + 0.5 * 100
    assert out["NEW"].seasonal_spend is None and out["NEW"].forecast_spend == 10.0
    back = mining.spend_forecast_backtest(monthly).where("category = 'FOOD'").collect()
    assert len(back) == 12
    assert sum(r.abs_error for r in back) < sum(r.naive_abs_error for r in back)


@pytest.mark.parametrize("job, reads", [(mining.holdout_accuracy, 1), (mining.bank_category_classifier, 2)])
def test_classifier_makes_its_rows_once_for_training(spark, job, reads):
    made = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            made.add(len(batch))
            yield batch

    rows = spark.range(200).select(
        F.lit("a.csv").alias("src_file"), F.col("id").alias("line_no"), F.col("id").cast("string"),
        F.concat(F.lit("shop "), F.col("id") % 3).alias("operation"), F.lit(-5).cast("decimal(18,2)").alias("amount"),
        F.concat(F.lit("c"), F.col("id") % 3).alias("raw_category"))
    job(rows.mapInArrow(counted, rows.schema)).collect()
    assert made.value == 200 * reads
