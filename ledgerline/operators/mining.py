"""Learning from the statements: rule suggestions, a category classifier and a spend forecast.

* Rule suggestions count (word, bank category) pairs with partial aggregation
  and keep words that predict one category reliably.
* The classifier is an MLlib pipeline (tokens of the description plus amount
  tokens, hashed term frequencies, multinomial naive Bayes): training is one
  distributed aggregation, and prediction is a per-row projection.
* The forecast works on the monthly spend series per category, a table of
  months times categories, with window functions only.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, RegexTokenizer, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.session import ensure_checkpoint_dir
from ledgerline.sinks.tables import staged

_WORD_SPLIT = r"[^\p{L}\p{N}]+"


def operation_words(operation: Column, min_chars: int = 3) -> Column:
    """Distinct lower-cased words of a text (split on anything not a letter or digit)."""
    words = F.split(F.lower(operation), _WORD_SPLIT)
    return F.array_distinct(F.filter(words, lambda w: F.length(w) >= min_chars))


def suggest_contains_rules(tx: DataFrame, min_support: int = 50, min_precision: float = 0.9) -> DataFrame:
    """(word, raw_category, support, precision) for words seen in at least ``min_support``
    rows of which at least ``min_precision`` carry that bank category."""
    labeled = tx.where(F.col("raw_category").isNotNull() & (F.col("raw_category") != ""))
    words = labeled.select("raw_category", F.explode(operation_words(F.col("operation"))).alias("word"))
    pair = words.groupBy("word", "raw_category").agg(F.count(F.lit(1)).alias("_hits"))
    support = words.groupBy("word").agg(F.count(F.lit(1)).alias("support")).where(F.col("support") >= min_support)
    scored = pair.join(support, on="word").withColumn("precision", F.col("_hits") / F.col("support"))
    return scored.where(F.col("precision") >= min_precision).select("word", "raw_category", "support", "precision")


def _features(tx: DataFrame) -> DataFrame:
    """Description text plus sign and order-of-magnitude tokens of the amount."""
    amount = F.col("amount").cast("double")
    magnitude = F.floor(F.log10(F.abs(amount) + F.lit(1.0))).cast("int")
    amount_tokens = F.concat_ws(" ", F.when(amount < 0, F.lit("zzamtneg")).otherwise(F.lit("zzamtpos")),
                                F.concat(F.lit("zzamtmag"), magnitude.cast("string")))
    return tx.withColumn("_text", F.concat_ws(" ", F.coalesce("operation", F.lit("")), amount_tokens))


def train_category_classifier(labeled: DataFrame, num_features: int = 1 << 18, smoothing: float = 0.5) -> PipelineModel:
    """Fit description+amount -> raw_category on rows that carry a bank category."""
    stages = [
        StringIndexer(inputCol="raw_category", outputCol="label", handleInvalid="skip"),
        RegexTokenizer(inputCol="_text", outputCol="_tokens", pattern=_WORD_SPLIT, toLowercase=True),
        HashingTF(inputCol="_tokens", outputCol="features", numFeatures=num_features),
        NaiveBayes(featuresCol="features", labelCol="label", smoothing=smoothing, modelType="multinomial"),
    ]
    return Pipeline(stages=stages).fit(_features(labeled))


def predict_category(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """``rows`` plus ``predicted_category`` and ``confidence`` (the class probability)."""
    labels = model.stages[0].labels
    scored = model.transform(_features(rows).withColumn("raw_category", F.lit(labels[0])))
    to_text = IndexToString(inputCol="prediction", outputCol="predicted_category", labels=labels)
    out = to_text.transform(scored)
    confidence = F.array_max(vector_to_array(F.col("probability")))
    return out.withColumn("confidence", confidence).drop("_text", "_tokens", "features", "rawPrediction",
                                                         "probability", "prediction", "label")


def bank_category_classifier(pb_rows: DataFrame) -> DataFrame:
    """Learn the bank's category of card lines from description and amount, and predict it
    for the lines without one: src_file, line_no, id, operation, amount,
    predicted_category, confidence."""
    labeled = staged(pb_rows.where(F.col("raw_category").isNotNull() & (F.col("raw_category") != ""))
                     .select("operation", "amount", "raw_category"), "labeled-lines")  # training reads it twice
    unlabeled = pb_rows.where(F.col("raw_category").isNull() | (F.col("raw_category") == ""))
    model = train_category_classifier(labeled)
    cols = ["src_file", "line_no", "id", "operation", "amount"]
    return predict_category(model, unlabeled.select(*cols)).select(*cols, "predicted_category", "confidence")


def holdout_accuracy(pb_rows: DataFrame, test_share: float = 0.2, seed: int = 7) -> DataFrame:
    """Accuracy on labeled lines held out by a hash of their id, next to the share of the
    most common category among them: test_rows, accuracy, majority_share."""
    bucket = F.pmod(F.xxhash64("id", F.lit(seed)), F.lit(1000))
    labeled = staged(pb_rows.where(F.col("raw_category").isNotNull() & (F.col("raw_category") != ""))
                     .select("operation", "amount", "raw_category", bucket.alias("_bucket")), "labeled-lines")  # read three times
    cut = int(test_share * 1000)
    train = labeled.where(F.col("_bucket") >= cut)
    test = labeled.where(F.col("_bucket") < cut).select("operation", "amount", F.col("raw_category").alias("_truth"))
    model = train_category_classifier(train)
    scored = predict_category(model, test)
    hit = (F.col("predicted_category") == F.col("_truth")).cast("long")
    per_class = scored.groupBy("_truth").agg(F.count(F.lit(1)).alias("_n"), F.sum(hit).alias("_hits"))
    return per_class.agg(F.sum("_n").alias("test_rows"),
                         (F.sum("_hits") / F.sum("_n")).alias("accuracy"),
                         (F.max("_n") / F.sum("_n")).alias("majority_share"))


def _monthly_series(monthly: DataFrame) -> DataFrame | None:
    """(category, month, spend) from each category's first month on, with zero-spend months filled in.

    ``monthly`` must be materialized (see ``_materialized``): its last month is read first.
    """
    end = monthly.agg(F.max("month").alias("m")).first().m
    if end is None:
        return None
    span = monthly.groupBy("category").agg(F.min("month").alias("_first"))
    months = span.select("category", F.explode(F.sequence("_first", F.lit(end).cast("date"),
                                                          F.expr("INTERVAL 1 MONTH"))).alias("month"))
    return months.join(monthly.select("category", "month", "spend"), on=["category", "month"], how="left").fillna(
        0.0, subset=["spend"])


def _blend(recent_mean, seasonal):
    return F.when(seasonal.isNotNull(), 0.5 * recent_mean + 0.5 * seasonal).otherwise(recent_mean)


def _materialized(monthly: DataFrame) -> DataFrame:
    """The (month, category, spend) table checkpointed: it is small, and both its last month
    and its rows are needed, so its upstream work runs once."""
    ensure_checkpoint_dir(monthly.sparkSession)
    return monthly.select("month", "category", "spend").checkpoint()


def spend_forecast_backtest(monthly: DataFrame, season: int = 12, months: int = 12) -> DataFrame:
    """The forecast rule replayed for each of the last ``months`` months from the months
    before it, against actual spend and the naive last-month forecast:
    category, month, actual, forecast, naive, abs_error, naive_abs_error."""
    monthly = _materialized(monthly)
    series = _monthly_series(monthly)
    if series is None:
        return monthly.sparkSession.createDataFrame(
            [], "category string, month date, actual double, forecast double, naive double, abs_error double, "
                "naive_abs_error double")
    w = Window.partitionBy("category").orderBy("month")
    recent = F.avg("spend").over(w.rowsBetween(-3, -1))
    seasonal = F.lag("spend", season).over(w)
    replay = series.select("category", "month", F.col("spend").alias("actual"),
                           _blend(recent, seasonal).alias("forecast"), F.lag("spend", 1).over(w).alias("naive"))
    last = monthly.agg(F.max("month").alias("m")).first().m
    replay = replay.where((F.col("month") > F.add_months(F.lit(last), -months)) & F.col("forecast").isNotNull())
    return replay.withColumns({"abs_error": F.abs(F.col("forecast") - F.col("actual")),
                               "naive_abs_error": F.abs(F.col("naive") - F.col("actual"))})


def monthly_spend_forecast(monthly: DataFrame, season: int = 12) -> DataFrame:
    """Next month's spend per category from its monthly spend series.

    ``monthly`` has (month, category, spend). Months without rows count as zero spend from
    a category's first month on.
    The forecast blends the mean of the last three months with the same month a year
    earlier (when the series reaches back that far): 0.5 * recent_mean + 0.5 * seasonal,
    else recent_mean. Returns category, forecast_month, forecast_spend, recent_mean,
    seasonal_spend, months.
    """
    series = _monthly_series(_materialized(monthly))
    if series is None:
        return monthly.sparkSession.createDataFrame(
            [], "category string, forecast_month date, forecast_spend double, recent_mean double, "
                "seasonal_spend double, months bigint")
    w = Window.partitionBy("category").orderBy("month")
    stats = series.select("category", "month", F.avg("spend").over(w.rowsBetween(-2, 0)).alias("recent_mean"),
                          F.lag("spend", season - 1).over(w).alias("seasonal_spend"),
                          F.count(F.lit(1)).over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("months"))
    last = stats.withColumn("_rn", F.row_number().over(Window.partitionBy("category").orderBy(F.desc("month"))))
    last = last.where(F.col("_rn") == 1)
    return last.select("category", F.add_months("month", 1).cast("date").alias("forecast_month"),
                       _blend(F.col("recent_mean"), F.col("seasonal_spend")).alias("forecast_spend"),
                       "recent_mean", "seasonal_spend", "months")
