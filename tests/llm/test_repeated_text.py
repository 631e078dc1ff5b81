"""Repeated text against a search through all windows, on texts made up for the tests."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from ledgerline.llm import repeated_text
from ledgerline.llm.repeated_text import cut_repeated_text, repeated_starts

LENGTH = 130


def without_repeats(texts, length):
    """For each text: removed bytes, removed runs and the rest, by counting every window."""
    data = [(t or "").encode() for t in texts]
    count = Counter(d[i:i + length] for d in data for i in range(len(d) - length + 1))
    out = []
    for d in data:
        gone = bytearray(len(d))
        for i in range(len(d) - length + 1):
            if count[d[i:i + length]] > 1:
                gone[i:i + length] = b"\1" * length
        runs = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        out.append((sum(gone), runs, bytes(b for b, g in zip(d, gone) if not g)))
    return out


def made_up_texts(seed=3):
    draw = random.Random(seed)
    some = lambda n: "".join(draw.choices("abcdefgh ié", k=n))
    passage, page = some(150), some(900)
    edited = list(page)
    for place in range(100, 900, 170):
        edited[place] = "#"
    return [
        page, page, "".join(edited), some(300) + passage + some(200), passage + some(40), some(20) + passage,
        passage[:129], some(400) + page[200:340] + some(10) + page[500:640], "x" * 700, "xy" * 300, "ab" * 64 + "a" + some(200),
        some(10_000), None, "", "short", some(129) + "ü", page[300:],
    ]


def check(spark, texts, length=LENGTH):
    rows = spark.createDataFrame([(i, t, "other") for i, t in enumerate(texts)], "doc_id long, text string, start string").repartition(3)
    got = {r.doc_id: (r.n_removed, r.n_spans, bytes(r.kept)) for r in cut_repeated_text(rows, length).collect()}
    assert got == dict(enumerate(without_repeats(texts, length)))


def test_every_repeated_byte_goes_and_no_other(spark):
    check(spark, made_up_texts())


def test_large_groups_are_cut_into_longer_cores(spark, monkeypatch):
    monkeypatch.setattr(repeated_text, "GROUP", 2)
    check(spark, made_up_texts(4))


def test_equal_rows_are_copies(spark):
    text = made_up_texts()[0]
    rows = spark.createDataFrame([(1, text), (1, text), (None, "z" + text[:300]), (None, None)], "doc_id long, text string")
    got = cut_repeated_text(rows, LENGTH).select("doc_id", "n_removed", "kept").collect()
    size = len(text.encode())
    assert sorted((r.n_removed, bytes(r.kept)) for r in got) == [(0, b""), (len(text[:300].encode()), b"z"), (size, b""), (size, b"")]


def test_no_rows(spark):
    assert cut_repeated_text(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_length_has_a_minimum(spark):
    with pytest.raises(ValueError):
        cut_repeated_text(spark.createDataFrame([(1, "a")], "doc_id long, text string"), 100)


@pytest.mark.parametrize("seed", range(20))
def test_interval_expansion_finds_all_repeated_windows(seed):
    draw = random.Random(seed)
    base = bytes(draw.choices(b"abc", k=60))
    texts = [base[(a := draw.randrange(50)):a + draw.randrange(50)] + bytes(draw.choices(b"abc", k=draw.randrange(30)))
             for _ in range(draw.randint(1, 6))]
    length = draw.choice([3, 8, 20])
    count = Counter(t[i:i + length] for t in texts for i in range(len(t) - length + 1))
    want = [(n, i) for n, t in enumerate(texts) for i in range(len(t) - length + 1) if count[t[i:i + length]] > 1]
    numbers, starts = repeated_starts(texts, length)
    assert list(zip(numbers.tolist(), starts.tolist())) == want
