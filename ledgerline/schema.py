"""The canonical transaction layout shared by every statement source."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DateType,
    DecimalType,
    IntegerType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

MONEY = DecimalType(18, 2)
RATE = DecimalType(18, 8)
SUM_MONEY = DecimalType(38, 2)

# Canonical transaction columns, in table order.
CANONICAL = StructType([
    StructField("src_file", StringType()),
    StructField("line_no", IntegerType()),
    StructField("id", StringType()),
    StructField("date_time", TimestampNTZType()),
    StructField("account", StringType()),
    StructField("amount", MONEY),
    StructField("operation", StringType()),
    StructField("currency", StringType()),
    StructField("source", StringType()),
    StructField("date", DateType()),
    StructField("time", StringType()),
    StructField("amount_orig", StringType()),
    StructField("amount_clean", MONEY),
    StructField("amount_currency", MONEY),
    StructField("account_orig", StringType()),
    StructField("raw_category", StringType()),
])
CANONICAL_COLUMNS = [f.name for f in CANONICAL.fields]

TAGGED = StructType(CANONICAL.fields + [
    StructField("tags", ArrayType(StringType())),
    StructField("category", StringType()),
])
TAGGED_COLUMNS = [f.name for f in TAGGED.fields]

REJECT_COLUMNS = ["src_file", "line_no", "source", "reason", "raw_date", "raw_amount"]

# Raw statement layouts: the string fields of each export, in export order.
PB_FIELDS = ["op_date", "op_time", "category_text", "card", "description", "amount_text", "currency_text"]
ALFA_FIELDS = ["op_date", "acc", "purpose", "amount_text"]
CS_FIELDS = [
    "own_account", "processing_date", "partner_name", "partner_iban", "bic_swift", "partner_account",
    "bank_code", "amount_text", "currency", "variable_symbol", "transaction_type", "message_for_me",
    "message_for_recipient", "note", "category", "card_location",
]
LINE_KEY = ["src_file", "line_no"]


def conform(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the schema's columns in order, cast to its types (names must exist)."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def to_canonical(df: DataFrame) -> DataFrame:
    return conform(df, CANONICAL)


def to_tagged(df: DataFrame) -> DataFrame:
    return conform(df, TAGGED)


def cols(names: list[str]) -> list[Column]:
    return [F.col(n) for n in names]
