"""Corpus operators against brute-force versions on small texts made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from ledgerline.llm import decontamination, near_duplicates, packing
from ledgerline.llm.language_model import score_texts
from ledgerline.llm.line_templates import drop_recurring_lines
from ledgerline.llm.personal_data import find_spans
from ledgerline.llm.quality_rules import apply_quality_rules
from ledgerline.llm.sharding import assign_shards
from ledgerline.llm.toxicity import learn_toxicity
from ledgerline.llm.url_lists import judge_urls

DOCS = "doc_id long, text string, key string"


def words(n, seed, vocabulary=5000):
    draw = random.Random(seed)
    return [f"w{draw.randrange(vocabulary)}x" for _ in range(n)]


@pytest.fixture(scope="module")
def docs(spark):
    """Random texts, copies, near copies, null, empty and repeated rows, and a column with a clashing name."""
    rows = [(i, " ".join(words(120, i)), "k") for i in range(12)]
    near = words(120, 0)
    near[60] = "changed"
    rows += [(20, rows[1][1], None), (21, " ".join(near), "k"), (22, None, "k"), (23, "", "k"), (24, "short text", "k")]
    return spark.createDataFrame([*rows, rows[3]], DOCS)


def test_near_copies_share_a_class(docs):
    got = {r.doc_id: r.class_id for r in near_duplicates.near_duplicate_classes(docs).collect()}
    assert got == {**{i: i for i in range(12)}, 20: 1, 21: 0, 22: 22, 23: 22, 24: 24}
    kept = near_duplicates.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [*range(12), 22, 24]


def test_near_duplicates_of_an_empty_table(docs):
    assert near_duplicates.near_duplicate_classes(docs.limit(0)).count() == 0


def test_alignment_follows_order():
    a = near_duplicates.labelled_runs(np.arange(1, 101, dtype="uint64"))
    assert near_duplicates.similarity(a, a) == 1
    assert near_duplicates.similarity(a, np.concatenate([a[50:], a[:50]])) < 0.8


def test_small_groups_are_linked_like_all_pairs():
    draw = np.random.default_rng(3)
    texts = [draw.integers(1, 2**60, 100, dtype="uint64") for _ in range(4)]
    for i in range(16):  # copies of copies, each with a few words changed
        copy = texts[draw.integers(len(texts))].copy()
        copy[draw.integers(0, 100, 2)] = i
        texts.append(copy)
    runs = [near_duplicates.labelled_runs(t) for t in texts]
    group = pa.table({"node": list(range(len(runs))), "runs": [r.tobytes() for r in runs]})

    def parts(links):
        part = list(range(len(runs)))
        for a, b in links:
            part = [part[a] if p == part[b] else p for p in part]
        return [part.index(p) for p in part]

    similar = [(a, b) for a in range(len(runs)) for b in range(a)
               if near_duplicates.similarity(runs[a], runs[b]) >= near_duplicates.SIMILARITY]
    found = near_duplicates.links_within(group)
    links = list(zip(found["a"].to_pylist(), found["b"].to_pylist()))
    assert set(links) <= {(b, a) for a, b in similar}
    assert parts(links) == parts(similar) and len(set(parts(links))) < len(runs)


@pytest.mark.parametrize("most", [1, 256])
def test_rest_of_a_bucket_is_compared_in_tasks_or_split(spark, monkeypatch, most):
    monkeypatch.setattr(near_duplicates, "GROUP_TEXTS", most)
    shared, rows = words(150, 1), []
    for i in range(12):  # texts with a long passage in common, each with a near copy
        text = shared + words(100, 100 + i)
        rows += [(2 * i, " ".join(text), "k"), (2 * i + 1, " ".join(text[:-3]), "k")]
    got = near_duplicates.near_duplicate_classes(spark.createDataFrame(rows, DOCS)).collect()
    assert {r.doc_id: r.class_id for r in got} == {i: i // 2 * 2 for i in range(24)}


def linked_parts(spark, texts, samples):
    """Groups of texts (arrays of word numbers) that the links of near copies connect."""
    sketches = spark.createDataFrame([(i, 8 * len(t), s) for i, (t, s) in enumerate(zip(texts, samples))],
                                     "node long, bytes int, samples array<long>")
    runs = spark.createDataFrame([(i, bytearray(near_duplicates.labelled_runs(t).tobytes())) for i, t in enumerate(texts)],
                                 "node long, runs binary")
    part = list(range(len(texts)))
    for a, b in near_duplicates.links_between(sketches, runs).collect():
        part = [part[a] if p == part[b] else p for p in part]
    return [part.index(p) for p in part]


def test_copy_of_a_copy_is_linked_beside_a_leader(spark):
    leader = np.arange(1, 301, dtype="uint64")
    texts = [leader] + [np.concatenate([leader, [1000 + i]]).astype("uint64") for i in range(20)]
    for cut in (30, 60):  # the second is similar to the first, not to the leader
        texts.append(np.concatenate([leader[cut:], np.arange(2000, 2000 + cut)]).astype("uint64"))
    runs = [near_duplicates.labelled_runs(t) for t in texts]
    assert near_duplicates.similarity(runs[0], runs[-1]) < 0.8 <= near_duplicates.similarity(runs[-2], runs[-1])
    assert set(linked_parts(spark, texts, [[1]] * len(texts))) == {0}


def test_large_rest_is_linked_by_a_single_common_sample(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "GROUP_TEXTS", 2)
    texts = []
    for i in range(6):  # a common passage, then words of its own; each text has a near copy
        text = np.concatenate([np.arange(1, 151), np.arange(1000 * (i + 1), 1000 * (i + 1) + 100)]).astype("uint64")
        texts += [text, text[:-3]]
    samples = [[1, *(100 * i + k for k in range(1, 20))] for i in range(len(texts))]
    assert linked_parts(spark, texts, samples) == [i // 2 * 2 for i in range(len(texts))]


def test_leaks_are_found_word_by_word(spark, docs):
    item, short = words(120, 5)[40:55], "Short, text!"
    items = spark.createDataFrame([(1, " ".join(item)), (2, short), (3, None), (4, " ".join(words(30, 99)))],
                                  "item_id long, text string")
    got = {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in decontamination.judge_leaks(docs, items).collect()}
    assert got[5] == (120, 15, ["1"]) and got[24] == (2, 2, ["2"]) and got[22] == (0, 0, [])
    assert sum(n > 0 for _, n, _ in got.values()) == 2
    assert sorted({r.doc_id for r in docs.collect()} - {r.doc_id for r in decontamination.drop_leaks(docs, items).collect()}) == [5, 24]


def test_repeated_phrases_and_lines(spark):
    text = "a b c d a b c\nx\nx\n \n"
    row = apply_quality_rules(spark.createDataFrame([(1, text), (2, None)], "doc_id long, text string")).orderBy("doc_id").collect()
    assert (row[0].n_words, row[0].n_dup_lines, row[0].n_repeat_words, row[0].kept) == (9, 1, 6, False)
    assert (row[1].n_words, row[1].kept) == (0, False)


def test_shards_are_even_and_keep_groups(spark):
    rows = [(i, "hot" if i < 40 else f"g{i // 3}" if i < 70 else None) for i in range(101)]
    got = assign_shards(spark.createDataFrame(rows, "id long, link string"), 5, "link", ["id"]).collect()
    sizes = Counter(r.shard for r in got)
    assert len(got) == 101 and max(sizes.values()) - min(sizes.values()) <= 1
    assert {(r.shard, r.slot) for r in got} == {(s, i) for s, n in sizes.items() for i in range(n)}
    groups = {}
    for r in got:
        groups.setdefault(r.link, set()).add(r.shard)
    assert len(groups["hot"]) <= 3


def test_shards_of_rows_with_clashing_names(spark):
    names = ["ends", "shards", "link", "n", "_part", "slot"]
    table = spark.createDataFrame([(i, f"pair {i // 2}", *"abcdef") for i in range(20)], ["id", "pair", *names])
    got = assign_shards(table, 3, "pair", ["id"])
    assert got.columns == ["id", "pair", *names[:-1], "shard", "slot"]
    assert sorted(tuple(r)[2:7] for r in got.collect()) == [tuple("abcde")] * 20
    assert assign_shards(table.limit(0), 3, "pair", ["id"]).count() == 0


def test_full_shards_exchange_members(spark):
    rows = [(i, f"pair {i // 2}") for i in range(800)]  # no document without a partner, so no free places
    shards = {}
    for r in assign_shards(spark.createDataFrame(rows, "id long, link string"), 4, "link", ["id"]).collect():
        shards.setdefault(r.link, []).append(r.shard)
    assert Counter(s for pair in shards.values() for s in pair) == {s: 200 for s in range(4)}
    assert sum(a != b for a, b in shards.values()) <= 4


NAMES = ["Ann Lee", "Bob Ray", "Eve Fox", "Jan Orr", "Kim Day", "Leo May", "Mia Roe", "Ned Poe", "Pam Lux", "Sam Dee", "Una Bly", "Zoe Ash"]


def test_recurring_templates_stay_in_the_first_document(spark):
    line = "Posted by {} in the news section of our site with many more words to read here"
    rows = [(i, f"own line {'x' * i}\n" + line.format(name)) for i, name in enumerate(NAMES)]
    rows += [(20, "of.\nof."), (21, "of."), (None, line.format("Ann Lee")), (22, None), (23, "")]
    got = {r.doc_id: r.text for r in drop_recurring_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {**dict(rows), **{i: f"own line {'x' * i}" for i in range(1, len(NAMES))}}


def texts_without_recurring_lines(spark, texts):
    rows = drop_recurring_lines(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    return [r.text for r in sorted(rows, key=lambda r: r.doc_id)]


def test_lines_of_few_tokens_recur_by_their_text(spark):
    chinese = "本网站的所有内容均受版权保护未经许可不得转载"
    texts = [f"All rights reserved.\n{chinese}\nLes.\n\nown {i}" for i in range(3)]
    assert texts_without_recurring_lines(spark, texts) == [texts[0], "\nown 1", "\nown 2"]


def test_fields_are_learned_from_all_lines(spark):
    months = ["May", "June", "July"]
    posts = [f"Posted by {name} on {i} {months[i % 3]} in News" for i, name in enumerate(NAMES)]
    others = ["Posted by people who never saw the whole film", "Posted by"]
    assert texts_without_recurring_lines(spark, posts + others) == [posts[0], *[""] * (len(posts) - 1), *others]


def test_sentences_alike_but_for_words_stay(spark):
    # Made up for the test.
    births = ["She was born in Prague in 1880 and died in Vienna in 1950.", "She was born in Berlin in 1871 and died in Rome in 1960."]
    assert texts_without_recurring_lines(spark, births) == births


def test_texts_with_one_id_lose_their_own_lines_only(spark):
    shared = "This line is in the first document too"
    rows = [(1, shared), (2, f"{shared}\nkept a"), (2, f"found nowhere else\n{shared}"), (2, f"{shared}\nkept a")]
    table = spark.createDataFrame([(*r, "x", 7) for r in rows], "doc_id long, text string, template string, n_lines int")
    got = drop_recurring_lines(table, report=False)
    assert got.columns == table.columns and {r.n_lines for r in got.collect()} == {7}
    assert sorted(r.text for r in got.collect()) == sorted([shared, "found nowhere else", "kept a", "kept a"])
    assert {r.n_lines for r in drop_recurring_lines(table).collect()} == {1, 2}
    assert drop_recurring_lines(table.limit(0)).count() == 0


def test_exact_lines_are_dropped_as_by_hand(spark):
    draw = random.Random(8)
    lines = ["".join(draw.choices("abcdefgh", k=14)) for _ in range(60)] + ["", "  "]
    texts = ["\n".join(draw.choices(lines, k=6)) for _ in range(40)] + ["\n".join(lines * 50)]
    first = {}
    for i, text in enumerate(texts):
        for line in text.split("\n"):
            first.setdefault(line.strip(), i)
    want = ["\n".join(x for x in text.split("\n") if not x.strip() or first[x.strip()] == i) for i, text in enumerate(texts)]
    assert texts_without_recurring_lines(spark, texts) == want


def test_rows_of_different_numbers_stay(spark):
    long = " ".join(str(i) for i in range(20))
    texts = [f"12 14 15 16 17\n{long}", f"22 24 25 26 27\n{long} 7\n1{long}", f"12 14 15 16 17\nPage 3 of 10\n{long}", "Page 4 of 10"]
    assert texts_without_recurring_lines(spark, texts) == [*texts[:2], "Page 3 of 10", ""]


def test_personal_data_spans():
    # Addresses and numbers are made up for the test.
    text = "mail a.b@c.example.org@x or +420 601 234 567, 10.0.0.1 999.1.1.1 4111 1111 1111 1111"
    got = [(k, text[a:b]) for k, a, b in find_spans(text)]
    assert got == [("email", "a.b@c.example.org"), ("phone", "+420 601 234 567"), ("ip", "10.0.0.1")] or (
        ("email", "a.b@c.example.org") in got and ("ip", "10.0.0.1") in got and ("phone", "+420 601 234 567") in got)
    assert find_spans(None) == find_spans("") == []


def test_card_numbers_are_found():
    # Numbers are made up for the test; the second has a wrong checksum.
    text = "paid by 4111 1111 1111 1111, not by 4111 1111 1111 1112"
    assert [(k, text[a:b]) for k, a, b in find_spans(text)] == [("card", "4111 1111 1111 1111")]


@pytest.mark.parametrize("text, account", [  # made up for the test
    ("IBAN: DE89370400440532013000 for the payment", "DE89370400440532013000"),
    ("Iban is DE89 3704 0044 0532 0130 00 2024", "DE89 3704 0044 0532 0130 00"),
    ("iban GB82 WEST 1234 5698 7654 32.", "GB82 WEST 1234 5698 7654 32"),
    ("account no. 12-345678 is closed", "12-345678"),
    ("classname 12345678 is used", None), ("IBAN", None), ("passport of the year", None)])
def test_account_ends_with_its_number(text, account):
    assert [text[a:b] for k, a, b in find_spans(text) if k == "account"] == ([account] if account else [])


def test_base_spans_equal_plain_patterns():
    # Random characters made up for the test.
    def luhn(digits):
        return sum(int(d) if i % 2 == 0 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0

    patterns = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 12 <= len(re.sub("[ -]", "", m)) <= 19 and luhn(re.sub("[ -]", "", m))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(re.sub("[^0-9]", "", m)) <= 15)}
    draw = random.Random(4)
    for _ in range(3000):
        text = "".join(draw.choices("0123456789" * 2 + "a@.+- (é", k=draw.randrange(60)))
        want = sorted((m.start(), i, m.end()) for i, (pattern, valid) in enumerate(patterns.values())
                      for m in re.finditer(pattern, text) if valid(m[0]))
        got = [(a, list(patterns).index(k), b) for k, a, b in find_spans(text) if k in patterns]
        assert got == want, text


def test_other_scripts_need_no_stop_words(spark):
    texts = ["Сонце зійшло над тихим полем " * 3 + " ".join(f"слово{'а' * i}" for i in range(50)), " ".join(words(80, 1))]
    got = apply_quality_rules(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("doc_id").collect()
    assert ["stop_word_ratio" in r.broken_rules for r in got] == [False, True]


def test_other_spellings_of_a_listed_url_are_blocked(spark):
    rules = spark.createDataFrame([("a.com", "/en/", "block")], "host string, path string, verdict string")
    urls = ["http://a.com:80/en/x", "http://me@A.com./%65n/", "http://a.com//en/./x", "http://a.com/en/", "http://a.com:80/%zz", "a.com/en/"]
    rows = judge_urls(spark.createDataFrame([(u, "x") for u in urls], "url string, canonical_rule string"), rules).collect()
    got = {r.url: (r.rule, r.canonical_rule, r.verdict) for r in rows}
    listed = "a.com/en/"
    assert [got[u] for u in urls] == [*[(None, listed, "block")] * 3, (listed, None, "block"), *[(None, None, "allow")] * 2]


def test_packing_plan_matches_one_by_one_packing():
    lengths = sorted((random.Random(3).randrange(1, 101) for _ in range(400)), reverse=True)
    room = []
    for n in lengths:
        fits = [i for i, r in enumerate(room) if r >= n]
        best = min(fits, key=lambda i: room[i], default=None)
        if best is None:
            room.append(100 - n)
        else:
            room[best] -= n
    plan, counts = packing.plan_packing(Counter(lengths), 100), Counter(lengths)
    filled = {}
    for i, (length, start, first, offset, each) in enumerate(plan):
        end = plan[i + 1][1] if i + 1 < len(plan) and plan[i + 1][0] == length else counts[length]
        for turn in range(end - start):
            filled.setdefault(first + turn // each, []).append((offset + turn % each * length, length))
    for pieces in filled.values():
        at = 0
        for offset, length in sorted(pieces):
            assert offset == at
            at += length
        assert at <= 100
    assert len(filled) == len(room)


def test_longest_rule_decides(spark):
    rules = spark.createDataFrame([("com", "/", "allow"), ("a.com", "/x", "block"), (None, "/", "block")],
                                  "host string, path string, verdict string")
    urls = spark.createDataFrame([("http://B.A.com/xy?q",), ("http://a.com/y",), ("http://ba.com",), (None,)], "url string")
    got = [(r.host, r.rule, r.verdict) for r in judge_urls(urls, rules).orderBy("url").collect()]
    assert got == [("", None, "allow"), ("b.a.com", "a.com/x", "block"), ("a.com", "com/", "allow"), ("ba.com", None, "allow")]


def test_toxic_words_are_learned(spark):
    rows = [(i, " ".join(words(40, i, 200) + ["vile"] * (i % 4 == 0)), float(i % 4 == 0), float(i % 3 == 0)) for i in range(300)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic double, other double")
    chain = learn_toxicity(table.where("doc_id < 200").select("doc_id", "text"), table.select("doc_id", "toxic", "other"), ["other", "toxic"])
    held_out = chain.score(table.where("doc_id >= 200")).collect()
    assert all((r.p_toxic > 0.5) == (r.toxic == 1) for r in held_out)


def test_language_model_uses_context(spark):
    draw = random.Random(5)
    text = lambda end: " ".join(draw.choice("abcdefgh") * 3 + end for _ in range(80))
    rows = [(i, text("ung" if i % 2 else "ment")) for i in range(1500)] + [(1500, None)]
    table = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "doc_id % 5 = 1 AS held")
    got = score_texts(table, ~table.held).collect()
    assert sum(r.score for r in got if r.held) > sum(r.base_score for r in got if r.held)
    assert [r.n_tokens for r in got if r.doc_id == 1500] == [1]


def test_each_context_has_weights_of_its_own(spark):
    draw = random.Random(6)  # 6,000 words, each always before the same other word
    pairs = [f"k{i}q {'one' if draw.random() < 0.5 else 'two'}" for i in range(6000)]
    rows = [(i, " ".join(draw.choices(pairs, k=300))) for i in range(600)]
    got = score_texts(spark.createDataFrame(rows, "doc_id long, text string"), F.col("doc_id") % 5 != 1).collect()
    held = [r for r in got if r.doc_id % 5 == 1]
    gain = sum(r.score - r.base_score for r in held) / sum(r.n_tokens for r in held)
    assert gain > 0.3  # 0.22 if contexts share 4,096 weights


def test_language_model_without_training_texts(spark):
    table = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string")
    got = {r.doc_id: r for r in score_texts(table, F.lit(None).cast("boolean")).collect()}
    assert [(got[i].n_tokens, got[i].n_known, got[i].train_tokens) for i in (1, 2)] == [(3, 0, 0), (1, 0, 0)]
    assert got[1].score == pytest.approx(3 * got[2].score)
    assert score_texts(table.limit(0), F.lit(True)).count() == 0
