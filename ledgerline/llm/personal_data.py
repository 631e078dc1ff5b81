"""Find personal data in texts by anchor expansion.

One Aho-Corasick pass over a text finds its anchors: at-signs, ``://`` after a scheme, plus
signs, digits, and words that announce an account. At each anchor a small parser expands to
the boundaries of what may stand there and validates it. Parsers read every character of a
text a fixed number of times at most, so long texts take linear time.

Kinds: ``email``, ``ip`` (four parts up to 255), ``card`` (12 to 19 digits, Luhn checksum),
``phone`` (international, 9 to 15 digits), ``address`` (a web address with its scheme) and
``account`` (the number after a cue such as "IBAN" or "account no."; an IBAN ends where its
checksum holds, other numbers before the first word without a digit). Spans of one kind
never overlap; those of different kinds may.
"""

from __future__ import annotations

import re
from collections.abc import Callable

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KINDS = ["email", "ip", "card", "phone", "address", "account"]
CUES = ["iban", "account no", "account number", "acct", "passport", "ssn", "tax id"]

LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
SCHEME = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+.-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"[0-9]+(?:\.[0-9]+){3}")
DIGITS = re.compile(r"[0-9]+")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
ADDRESS = re.compile(r"""[^\s<>"']+""")
#: A cue as words of its own and what may stand between it and the number.
CUE = re.compile(rf"(?<![^\W_])(?:{'|'.join(CUES)})(?![^\W_])[ .:#]*(?:is[ :]+)?", re.IGNORECASE)
IBAN = re.compile(r"[A-Za-z]{2}[0-9]{2}(?:[ -]?[A-Za-z0-9]){11,30}")
ACCOUNT_PART, ACCOUNT_DIGITS, ACCOUNT_LENGTH = re.compile(r"[A-Za-z0-9]+"), 5, 34


def luhn(digits: str) -> bool:
    """Whether the digits carry the checksum of payment cards."""
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


#: A parser takes the text, the anchor's position and the end of what its kind has consumed
#: so far. It returns the start and end of what it read, and whether that is valid.
Parsed = tuple[int, int, bool]


def _run_start(text: str, at: int, floor: int, allowed: frozenset[str]) -> int:
    while at > floor and text[at - 1] in allowed:
        at -= 1
    return at


def parse_email(text: str, at: int, floor: int) -> Parsed:
    start, domain = _run_start(text, at, floor, LOCAL), DOMAIN.match(text, at + 1)
    found = start < at and domain is not None
    return start, domain.end() if found else at + 1, found


def parse_ip(text: str, at: int, floor: int) -> Parsed:
    found = IP.match(text, at)
    if not found:
        return at, DIGITS.match(text, at).end(), False
    return at, found.end(), all(len(p.lstrip("0")) <= 3 and int(p) <= 255 for p in found[0].split("."))


def parse_card(text: str, at: int, floor: int) -> Parsed:
    found = CARD.match(text, at)
    if not found:
        return at, at + 1, False
    digits = found[0].replace(" ", "").replace("-", "")
    return at, found.end(), 12 <= len(digits) <= 19 and luhn(digits)


def parse_phone(text: str, at: int, floor: int) -> Parsed:
    found = PHONE.match(text, at)
    if not found:
        return at, at + 1, False
    return at, found.end(), 9 <= sum(c.isdigit() for c in found[0]) <= 15


def parse_address(text: str, at: int, floor: int) -> Parsed:
    start, rest = _run_start(text, at, floor, SCHEME), ADDRESS.match(text, at + 3)
    while start < at and not text[start].isalpha():
        start += 1
    found = start < at and rest is not None
    return start, at + 3 + len(rest[0].rstrip(".,;:!?)")) if found else at + 3, found


def valid_iban(text: str) -> bool:
    """Whether the checksum of international bank account numbers holds."""
    plain = text.replace(" ", "").replace("-", "")
    return int("".join(str(int(c, 36)) for c in plain[4:] + plain[:4])) % 97 == 1


def _account_end(text: str, start: int) -> int:
    iban = IBAN.match(text, start)
    for end in range(iban.end(), start + 14, -1) if iban else ():
        if text[end - 1].isalnum() and not text[end:end + 1].isalnum() and valid_iban(text[start:end]):
            return end
    end, at, length = start, start, 0
    while part := ACCOUNT_PART.match(text, at):
        length += len(part[0])
        if length > ACCOUNT_LENGTH or not DIGITS.search(part[0]):
            break
        end = part.end()
        if text[end:end + 1] not in (" ", "-"):
            break
        at = end + 1
    return end


def parse_account(text: str, at: int, floor: int) -> Parsed:
    cue = CUE.match(text, at)
    if not cue:
        return at, at, False
    start = cue.end()
    end = _account_end(text, start)
    return start, end, sum(c.isdigit() for c in text[start:end]) >= ACCOUNT_DIGITS


PARSERS: dict[str, Callable[[str, int, int], Parsed]] = {
    "email": parse_email, "ip": parse_ip, "card": parse_card, "phone": parse_phone,
    "address": parse_address, "account": parse_account,
}


def _automaton() -> ahocorasick.Automaton:
    """Anchors with the kinds they may start and where, counted from the anchor's end."""
    anchors = ahocorasick.Automaton()
    for anchor, kinds in {"@": ("email",), "+": ("phone",), **{d: ("ip", "card") for d in "0123456789"}}.items():
        anchors.add_word(anchor, (kinds, 0))
    anchors.add_word("://", (("address",), -2))
    for cue in CUES:
        for form in {cue, cue.upper(), cue.capitalize()}:
            anchors.add_word(form, (("account",), 1 - len(form)))
    anchors.make_automaton()
    return anchors


ANCHORS = None


def find_spans(text: str | None) -> list[tuple[str, int, int]]:
    """Kind, start and end (exclusive, in code points) of all personal data, by start and kind."""
    global ANCHORS
    if not text:
        return []
    ANCHORS = ANCHORS or _automaton()
    spans, consumed = [], dict.fromkeys(KINDS, 0)
    for last, (kinds, shift) in ANCHORS.iter(text):
        at = last + shift
        for kind in kinds:
            if at >= consumed[kind]:
                start, end, valid = PARSERS[kind](text, at, consumed[kind])
                consumed[kind] = end
                if valid:
                    spans.append((start, KINDS.index(kind), end))
    return [(KINDS[kind], start, end) for start, kind, end in sorted(spans)]


def spans_of(texts: pa.Array) -> pa.Array:
    """Spans of each text; none for null and empty texts."""
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
    return pa.array([[dict(zip(("kind", "start", "end"), s)) for s in find_spans(t.as_py())] for t in texts], kind)


def mark_personal_data(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add ``spans`` to every row; a column of that name is replaced, repeated rows stay."""
    find = F.arrow_udf(spans_of, "array<struct<kind:string,start:int,end:int>>")
    return docs.withColumn("spans", find(text))


def spans_text(spans: Column) -> Column:
    """Spans written as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
