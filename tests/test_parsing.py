"""Edge cases of the statement dialects, parsed from rows the tests build."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerline.functions import parsing as P
from ledgerline.operators import normalize as nz
from ledgerline.schema import ALFA_FIELDS, CS_FIELDS, PB_FIELDS

NBSP = " "
LOADED = dt.datetime(2021, 4, 1)


def _lines(spark, fields, rows):
    schema = "src_file string, line_no int, loaded_at timestamp_ntz, " + ", ".join(f"{f} string" for f in fields)
    data = [("f.csv", i + 1, LOADED, *r) for i, r in enumerate(rows)]
    return spark.createDataFrame(data, schema)


def _parsed(spark, dialect, fields, rows):
    out = nz.normalize_statement(_lines(spark, fields, rows), dialect).orderBy("line_no").collect()
    return {r.line_no: r for r in out}


def test_first_amount_of_account_statement(spark):
    rows = [("05.03.2021", "0042", "Hotel", v) for v in
            ["- 6 021,81 - 226,81 EUR", "- 36 741,03", None, "12.50", "−5,00", "100 - 5,00 EUR", "EUR", "—"]]
    got = _parsed(spark, nz.ALFA, ALFA_FIELDS, rows)
    assert got[1].amount == Decimal("-6021.81")
    assert got[2].amount == Decimal("-36741.03")
    assert got[3].amount == Decimal("0.00") and got[3].reason is None
    assert got[4].amount == Decimal("1250.00")
    assert got[5].amount == Decimal("5.00")
    for line in (6, 7, 8):
        assert got[line].reason == "bad_amount"
    assert got[1].amount_orig == "- 6 021,81 - 226,81 EUR"
    assert got[1].currency == "UAH" and got[1].raw_category == "none" and got[1].time == "00:00:00"


def test_card_statement_fields(spark):
    rows = [
        ("05.03.2021", "12:30", " Cafe ", "0000****0042", "Coffee", f"-1{NBSP}234,56", "грн"),
        ("05.03.2021", "12:30", " Cafe ", "0000****0042", "Coffee", f"-1{NBSP}234,56", "грн"),
        ("06.03.2021", "18:45:10", "Travel", "**** 0042", "Ticket", "-20.00", "долл"),
        ("31.02.2021", "9:05", None, None, "Bad day", "1,00", "євро"),
        ("07.03.2021", "25:00", None, None, "Late", "1 234,56", "PLN"),
        ("7.3.2021 extra", None, "x", "wallet", None, "", "евро"),
    ]
    got = _parsed(spark, nz.PB, PB_FIELDS, rows)
    assert got[1].date_time == dt.datetime(2021, 3, 5, 12, 30)
    assert got[1].amount == Decimal("-1234.56") and got[1].amount_orig == "-1234,56"
    assert got[1].account == "0042" and got[1].raw_category == "Cafe" and got[1].currency == "UAH"
    assert got[1].id != got[2].id, "identical purchases keep distinct ids"
    assert got[3].date_time == dt.datetime(2021, 3, 6, 18, 45) and got[3].account == "UNKNOWN"
    assert got[3].currency == "USD" and got[3].amount == Decimal("-20.00") and got[3].time == "18:45:10"
    assert got[4].reason == "bad_date" and got[4].raw_date == "31.02.2021"
    assert got[5].reason == "bad_amount", "an ASCII-space thousands separator is not a number"
    assert got[6].reason == "bad_amount" and got[6].date_time == dt.datetime(2021, 3, 7)
    assert got[6].currency == "EUR"


def test_unreadable_time_is_midnight(spark):
    got = _parsed(spark, nz.PB, PB_FIELDS, [("07.03.2021", "25:00", None, None, "x", "1,00", "грн")])
    assert got[1].date_time == dt.datetime(2021, 3, 7) and got[1].reason is None


def test_current_account_fields(spark):
    base = {f: None for f in CS_FIELDS}
    rows = []
    for date, amount in [("05.03.2021", "-1,234.50"), (None, "500.00"), ("05.03.2021", "12,50"),
                         ("05.03.2021", None), ("32.01.2021", "1.00")]:
        r = dict(base, own_account="111/0000", processing_date=date, amount_text=amount, currency="CZK",
                 partner_name="Corner Shop", transaction_type="Card payment")
        rows.append(tuple(r[f] for f in CS_FIELDS))
    got = _parsed(spark, nz.CS, CS_FIELDS, rows)
    assert got[1].amount == Decimal("-1234.50") and got[1].date_time == dt.datetime(2021, 3, 5)
    assert got[1].operation == ("Partner Name: Corner Shop; Partner Account Number: null!; "
                                "Transaction Type: Card payment; Message for me: null!; "
                                "Message for recipient: null!; Category: null!; Card Location: null!; Note: null!; ")
    assert got[2].date_time == dt.datetime(1970, 1, 1)
    assert got[3].amount == Decimal("1250.00")
    assert got[4].reason == "bad_amount"
    assert got[5].reason == "bad_date"


@pytest.mark.parametrize("text,code", [("дол", "USD"), ("долл", "USD"), ("євро", "EUR"), ("евро", "EUR"),
                                       ("грн", "UAH"), ("PLN", "PLN"), ("zł", "zł"), (" грн", " грн")])
def test_currency_words(spark, text, code):
    df = spark.createDataFrame([(text,)], "c string")
    assert df.select(P.normalize_currency("c")).first()[0] == code


def test_operation_key(spark):
    df = spark.createDataFrame([(f"{NBSP} Кафе   MIZEN  {NBSP}",), (None,)], "o string")
    assert [r[0] for r in df.select(P.op_key("o")).collect()] == ["кафе mizen", None]


def test_parsing_stays_in_generated_code(spark):
    lines = _lines(spark, PB_FIELDS, [("05.03.2021", "12:30", "c", "0000****0042", "d", "1,00", "грн")])
    plan = nz.parse_lines(lines.withColumn("id", F.lit("x")), nz.PB)._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
