"""Statement dialects and the normalizer that turns raw lines into canonical transactions.

A dialect is data: the source label, its raw fields and one column expression
per canonical field. One normalizer serves every dialect:

1. re-delivered copies of a (src_file, line_no) collapse to one line;
2. every distinct line gets its repeatable id;
3. each canonical field is computed by built-in expressions;
4. a line whose timestamp or amount cannot be obtained carries a reject reason.

The result keeps accepted and rejected lines together (``reason`` null when
accepted), so one pass over the input feeds both the ledger and the rejects
table; :func:`accepted` and :func:`rejected` split it.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.parsing import (
    card_suffix,
    cs_description,
    day_with_time,
    decimal_comma_to_point,
    dmy_date,
    first_amount_text,
    midnight,
    normalize_currency,
    strip_non_ascii,
    strip_thousands_comma,
    to_money,
    ymd_date,
)
from ledgerline.operators.identity import assign_transaction_ids, drop_repeated_lines
from ledgerline.schema import (
    ALFA_FIELDS,
    CANONICAL_COLUMNS,
    CS_FIELDS,
    MONEY,
    PB_FIELDS,
    REJECT_COLUMNS,
    to_canonical,
)



def _epoch() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


@dataclass(frozen=True)
class Dialect:
    """How one statement export maps onto the canonical transaction."""

    source: str
    fields: tuple[str, ...]
    raw_date: str
    raw_amount: str
    columns: Callable[[], dict[str, Column]]
    shared: Callable[[], dict[str, Column]] | None = None


def _pb_shared() -> dict[str, Column]:
    return {"_day": dmy_date("op_date"), "_amount_orig": strip_non_ascii("amount_text")}


def _pb_columns() -> dict[str, Column]:
    day = F.col("_day")
    amount = to_money(decimal_comma_to_point(F.col("_amount_orig")))
    return {
        "date_time": F.when(day.isNotNull(), day_with_time(day, "op_time")),
        "account": card_suffix("card"),
        "amount": amount,
        "operation": F.col("description"),
        "currency": normalize_currency("currency_text"),
        "time": F.col("op_time"),
        "amount_orig": F.col("_amount_orig"),
        "account_orig": F.col("card"),
        "raw_category": F.trim(F.col("category_text")),
    }


def _alfa_columns() -> dict[str, Column]:
    amount = F.when(F.col("amount_text").isNull(), F.lit(0).cast(MONEY)).otherwise(
        to_money(first_amount_text("amount_text")))
    return {
        "date_time": midnight(dmy_date("op_date")),
        "account": F.col("acc"),
        "amount": amount,
        "operation": F.col("purpose"),
        "currency": F.lit("UAH"),
        "time": F.lit("00:00:00"),
        "amount_orig": F.col("amount_text"),
        "account_orig": F.col("acc"),
        "raw_category": F.lit("none"),
    }


def _cs_columns() -> dict[str, Column]:
    date_time = F.when(F.col("processing_date").isNull(), _epoch()).otherwise(midnight(dmy_date("processing_date")))
    return {
        "date_time": date_time,
        "account": F.col("own_account"),
        "amount": to_money(strip_thousands_comma("amount_text")),
        "operation": cs_description(),
        "currency": F.col("currency"),
        "time": F.lit("00:00:00"),
        "amount_orig": F.col("amount_text"),
        "account_orig": F.col("own_account"),
        "raw_category": F.col("category"),
    }


def _sheet_columns() -> dict[str, Column]:
    return {
        "date_time": midnight(ymd_date("date")),
        "account": F.lit("spreadsheets"),
        "amount": F.col("amount"),
        "operation": F.col("operation"),
        "currency": F.lit("UAH"),
        "time": F.lit("00:00:00"),
        "amount_orig": F.col("amount").cast("string"),
        "account_orig": F.lit("spreadsheets"),
        "raw_category": F.col("category"),
    }


PB = Dialect("pb", tuple(PB_FIELDS), "op_date", "amount_text", _pb_columns, _pb_shared)
ALFA = Dialect("alfa", tuple(ALFA_FIELDS), "op_date", "amount_text", _alfa_columns)
CS = Dialect("cs", tuple(CS_FIELDS), "processing_date", "amount_text", _cs_columns)
SHEET = Dialect("spreadsheets", (), "date", "amount_text", _sheet_columns)
STATEMENT_DIALECTS = {d.source: d for d in (PB, ALFA, CS)}

# Extra columns a parsed frame keeps next to the canonical ones.
PARSED_EXTRA = ["loaded_at", "reason", "raw_date", "raw_amount"]


def parse_lines(lines: DataFrame, dialect: Dialect, keep: list[str] | None = None) -> DataFrame:
    """Canonical columns plus ``reason``, ``raw_date``, ``raw_amount`` (and ``keep``) for
    lines that already carry ``id``; no row is dropped."""
    exprs = dialect.columns()
    if dialect.shared is not None:
        lines = lines.withColumns(dialect.shared())
    base = lines.select(
        "src_file", "line_no", "id", *(keep or []),
        F.lit(dialect.source).alias("source"),
        *[e.alias(n) for n, e in exprs.items()],
        F.col(dialect.raw_date).cast("string").alias("raw_date"),
        F.col(dialect.raw_amount).cast("string").alias("raw_amount"),
    )
    reason = (F.when(F.col("date_time").isNull(), F.lit("bad_date"))
              .when(F.col("amount").isNull(), F.lit("bad_amount")))
    return base.withColumns({
        "date": F.col("date_time").cast("date"),
        "amount_clean": F.col("amount"),
        "amount_currency": F.col("amount"),
        "reason": reason,
    })


def normalize_statement(lines: DataFrame, dialect: Dialect, keep: list[str] | None = None,
                        ids: bool = True, repeats: bool = False) -> DataFrame:
    """Raw statement lines of one dialect to parsed lines: distinct lines, ids, fields, reasons.

    Without ``ids`` the column is null, which spares reports that don't use it the ranking
    of equal lines. With ``repeats``, for lines without ids, repeated deliveries stay.
    """
    if ids:
        with_ids = assign_transaction_ids(lines, dialect.source, list(dialect.fields))
    else:
        with_ids = (lines if repeats else drop_repeated_lines(lines)).withColumn("id", F.lit(None).cast("string"))
    return parse_lines(with_ids, dialect, ["loaded_at"] + (keep or []))


def normalize_sheet_records(records: DataFrame) -> DataFrame:
    """Prepared spreadsheet records (see ``sources.feeds``) to parsed lines."""
    lines = records.select(
        F.concat(F.lit("sheet_feed:"), F.col("fetch_id").cast("string")).alias("src_file"),
        F.col("position").alias("line_no"),
        "id", "fetched_at", "amount", "operation", "category", "date", "amount_text",
    )
    parsed = parse_lines(lines, SHEET, ["fetched_at"])
    return parsed.withColumnRenamed("fetched_at", "loaded_at")


def accepted(parsed: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """Accepted lines in canonical layout (plus ``extra`` columns)."""
    rows = parsed.where(F.col("reason").isNull())
    if extra:
        return rows.select(*CANONICAL_COLUMNS, *extra)
    return to_canonical(rows)


def rejected(parsed: DataFrame) -> DataFrame:
    """Rejected lines with their reason and raw date and amount texts."""
    return parsed.where(F.col("reason").isNotNull()).select(*REJECT_COLUMNS)
