"""Column expressions that turn raw statement text into typed values.

Every function takes and returns ``Column`` objects built from Spark's
built-in expressions, so parsing runs inside whole-stage code generation.
Parsers never fail: text that cannot be read gives null, and the
normalizers turn that null into a rejected line with a reason.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerline.schema import MONEY

# A day written day-first with dots, at the start of the text; trailing text is ignored.
_DMY_PREFIX = r"^\d{1,2}\.\d{1,2}\.\d{4}"
# A year-first day, unpadded parts allowed, at the start of the text.
_YMD_PREFIX = r"^\d{4}-\d{1,2}-\d{1,2}"
# Hours and minutes at the start of a time text; seconds, if any, are dropped.
_HM_PREFIX = r"^(\d{1,2}):(\d{2})"

# Card-statement currency words and the ISO codes they stand for; other texts pass unchanged.
CURRENCY_WORDS = {"дол": "USD", "долл": "USD", "євро": "EUR", "евро": "EUR", "грн": "UAH"}

# Labels of the current-account fields that make up a transaction description, in order.
CS_DESCRIPTION_FIELDS = [
    ("Partner Name", "partner_name"),
    ("Partner Account Number", "partner_account"),
    ("Transaction Type", "transaction_type"),
    ("Message for me", "message_for_me"),
    ("Message for recipient", "message_for_recipient"),
    ("Category", "category"),
    ("Card Location", "card_location"),
    ("Note", "note"),
]


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def dmy_date(text: Column | str) -> Column:
    """Leading ``d.M.yyyy`` day of a text as a DATE; impossible or missing days give null."""
    head = F.regexp_extract(_col(text), _DMY_PREFIX, 0)
    return F.try_to_date(F.nullif(head, F.lit("")), "d.M.yyyy")


def ymd_date(text: Column | str) -> Column:
    """Leading ``yyyy-M-d`` day of a text as a DATE; impossible or missing days give null."""
    head = F.regexp_extract(_col(text), _YMD_PREFIX, 0)
    return F.try_to_date(F.nullif(head, F.lit("")), "yyyy-M-d")


def midnight(day: Column) -> Column:
    """Midnight of a DATE as TIMESTAMP_NTZ (no time zone involved)."""
    return day.cast("timestamp_ntz")


def day_with_time(day: Column, time_text: Column | str) -> Column:
    """A DATE plus the leading ``H:mm`` of a time text; unreadable or missing time is 00:00."""
    t = _col(time_text)
    hours = F.regexp_extract(t, _HM_PREFIX, 1).try_cast("int")
    minutes = F.regexp_extract(t, _HM_PREFIX, 2).try_cast("int")
    valid = (hours < 24) & (minutes < 60)
    offset = F.make_dt_interval(F.lit(0), hours, minutes, F.lit(0))
    return F.when(F.coalesce(valid, F.lit(False)), midnight(day) + offset).otherwise(midnight(day))


def to_money(text: Column) -> Column:
    """Text read as a decimal with two places; unreadable text gives null."""
    return text.try_cast(MONEY)


def strip_non_ascii(text: Column | str) -> Column:
    """Trim blanks, then drop every non-ASCII character (U+00A0 thousands separators go too)."""
    return F.regexp_replace(F.trim(_col(text)), r"[^\x00-\x7F]", "")


def decimal_comma_to_point(text: Column) -> Column:
    return F.translate(text, ",", ".")


def first_amount_text(text: Column | str) -> Column:
    """Account-statement amount text: the part up to the first blank after the first comma,
    keeping only digits, '-' and ',' and reading ',' as the decimal point.

    '- 6 021,81 - 226,81 EUR' gives '-6021.81'; a point is dropped, so '12.50' gives '1250'.
    """
    head = F.regexp_extract(_col(text), r"^[^,]*(?:,[^ ]*)?", 0)
    kept = F.regexp_replace(head, r"[^0-9,\-]", "")
    return F.translate(kept, ",", ".")


def strip_thousands_comma(text: Column | str) -> Column:
    """Current-account amount text: every ',' removed, then trimmed."""
    return F.trim(F.translate(_col(text), ",", ""))


def card_suffix(card: Column | str) -> Column:
    """The four digits right after '****' in a masked card, else 'UNKNOWN' (null too)."""
    digits = F.regexp_extract(_col(card), r"\*{4}(\d{4})", 1)
    return F.coalesce(F.nullif(digits, F.lit("")), F.lit("UNKNOWN"))


def normalize_currency(text: Column | str) -> Column:
    """Currency words mapped to ISO codes by exact match; other values unchanged."""
    c = _col(text)
    expr = c
    for word, code in reversed(list(CURRENCY_WORDS.items())):
        expr = F.when(c == F.lit(word), F.lit(code)).otherwise(expr)
    return expr


def cs_description(prefix: str = "") -> Column:
    """'Label: value; ' for every current-account description field, null written 'null!'."""
    parts = []
    for label, name in CS_DESCRIPTION_FIELDS:
        parts += [F.lit(f"{label}: "), F.coalesce(F.col(prefix + name), F.lit("null!")), F.lit("; ")]
    return F.concat(*parts)


def op_key(text: Column | str) -> Column:
    """Operation text folded for grouping: trimmed of blanks and U+00A0, lower-cased,
    inner runs of blanks collapsed to one space."""
    trimmed = F.regexp_replace(_col(text), r"^[ \u00A0]+|[ \u00A0]+$", "")
    return F.regexp_replace(F.lower(trimmed), r" +", " ")


def month_start(day: Column) -> Column:
    return F.trunc(day, "month").cast("date")
