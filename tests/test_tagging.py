"""Tagging and category choice on built rules, for every branch, in both plan shapes."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from ledgerline.operators import rule_index, tagging

RULES = [
    (1, "pb", "EQ", "red widget", "GIFTS"), (1, "pb", "EQ", "red widget", "promo"),
    (2, "pb", "CONTAINS", "widget", "HOME"), (3, "pb", "REGEX", "^(red|blue) ", "TRANSFER"),
    (4, "pb", "CONTAINS", "bolt", "CASH"), (5, "alfa", "EQ", "small ring", "GIFTS"),
    (6, "alfa", "CONTAINS", "ring", "GIFTS"), (7, "cs", "REGEX", "gear$", "HOME"),
    (8, "cs", "CONTAINS", "hot", "rent, shared"), (9, "cs", "EQ", " padded ", "HOME"),
]
CATEGORIES = [(1, "TRANSFER", True), (2, "CASH", True), (3, "HOME", False), (4, "GIFTS", False)]
TX = [
    (1, "pb", "red widget"),        # GIFTS, HOME, TRANSFER, promo
    (2, "pb", "blue bolt"),         # CASH, TRANSFER: all exclusive -> first by priority
    (3, "pb", "nothing"),           # rules but no match
    (4, "pb", None),                # null operation matches nothing
    (5, "spreadsheets", "widget"),  # source without rules
    (6, "alfa", "small ring"),      # EQ and CONTAINS give the same tag once
    (7, "cs", "hot gear"),          # a tag with a comma
    (8, "cs", " padded "),          # blanks compared as given
    (9, "cs", "padded"),
    (10, "pb", "Red widget"),       # case-sensitive
]
WANT_TAGS = {
    1: ["GIFTS", "HOME", "TRANSFER", "promo"], 2: ["CASH", "TRANSFER"], 3: [], 4: [], 5: ["OTHER"],
    6: ["GIFTS"], 7: ["HOME", "rent, shared"], 8: ["HOME"], 9: [], 10: ["HOME"],
}
WANT_CATEGORY = {1: "HOME", 2: "TRANSFER", 3: "OTHER", 4: "OTHER", 5: "OTHER", 6: "GIFTS", 7: "HOME", 8: "HOME",
                 9: "OTHER", 10: "HOME"}


@pytest.fixture(params=["compiled", "joined"])
def plan_shape(request, monkeypatch):
    if request.param == "joined":
        monkeypatch.setattr(tagging, "COMPILED_RULE_LIMIT", 0)
    return request.param


def _frames(spark):
    rules = spark.createDataFrame(RULES, "rule_id long, provider string, func string, pattern string, tag string")
    cats = spark.createDataFrame(CATEGORIES, "priority int, tag string, exclusive boolean")
    tx = spark.createDataFrame(TX, "n int, source string, operation string")
    return rules, cats, tx


def test_tag_by_source(spark, plan_shape):
    rules, _, tx = _frames(spark)
    got = {r.n: r.tags for r in tagging.tag_by_source(tx, rules).collect()}
    assert got == WANT_TAGS


def test_tag_by_provider_has_no_fallback(spark, plan_shape):
    rules, _, tx = _frames(spark)
    got = {r.n: r.tags for r in tagging.tag_by_provider(tx, rules, "pb").collect()}
    assert got[5] == ["HOME"] and got[6] == [] and got[1] == WANT_TAGS[1]


def test_main_category(spark):
    rules, cats, tx = _frames(spark)
    tagged = tagging.pick_main_category(tagging.tag_by_source(tx, rules), cats)
    assert {r.n: r.category for r in tagged.collect()} == WANT_CATEGORY
    hits = {r.n: r.hits for r in tagging.with_category_hits(tagged, cats).collect()}
    assert hits[1] == ["TRANSFER", "HOME", "GIFTS"] and hits[2] == ["TRANSFER", "CASH"]


def test_unknown_rule_function_fails(spark):
    rules = spark.createDataFrame([(1, "pb", "FUZZY", "x", "T")], "rule_id long, provider string, func string, "
                                                                  "pattern string, tag string")
    tx = spark.createDataFrame([(1, "pb", "x")], "n int, source string, operation string")
    with pytest.raises(ValueError):
        tagging.tag_by_source(tx, rules)


def test_tags_text_and_filters(spark):
    rules, cats, tx = _frames(spark)
    tagged = tagging.pick_main_category(tagging.tag_by_source(tx, rules), cats)
    text = tagged.select("n", tagging.tags_to_text(F.col("tags")).alias("t")).withColumn(
        "back", tagging.text_to_tags(F.col("t")))
    rows = {r.n: r for r in text.collect()}
    assert rows[3].t == "" and rows[3].back == []
    assert rows[1].back == WANT_TAGS[1]
    assert rows[7].back == ["HOME", "rent", " shared"], "a tag holding a comma splits"
    anys = {r.n for r in tagging.filter_by_tags(tagged, ["HOME", "promo"], "any").collect()}
    alls = {r.n for r in tagging.filter_by_tags(tagged, ["HOME", "promo"], "all").collect()}
    assert anys == {1, 7, 8, 10} and alls == {1}
    assert tagging.filter_by_tags(tagged, [], "all").count() == len(TX)
    bridge = sorted((r.transaction_id, r.value) for r in tagging.explode_tags(
        tagged.withColumn("id", F.col("n").cast("string"))).collect())
    assert ("3", None) not in bridge and len(bridge) == sum(len(v) for v in WANT_TAGS.values())


def test_rule_hits(spark, plan_shape):
    from ledgerline.sources.rules import load_matchers
    matchers = spark.createDataFrame([(r[0], r[1], r[2], r[3], True) for r in RULES] + [(99, "mono", None, "x", None)],
                                     "id long, provider string, func string, pattern string, is_category boolean")
    _, _, tx = _frames(spark)
    hits = {r.rule_id: r.hits for r in tagging.rule_hits(tx, load_matchers(matchers).distinct()).collect()}
    assert hits[1] == 1 and hits[2] == 2 and hits[4] == 1 and hits[99] == 0 and hits[9] == 1


@pytest.mark.parametrize("pattern,text", [
    ("Coffee", "Coffee"), ("^Coffee? shops$", " shops"), ("Cof(fee)? bar", " bar"), (r"a\.bc", "bc"), ("x[abc]yz", "yz"), ("abc|def", ""),
    ("(?i)abc", ""), (r"\d+ nights", " nights"), (r"\u0041bcd", ""), ("ab{0,2}cd", "cd"), ("a+?bc", "bc"), ("((a|b)c)d", ""), ("(((x)y)z)end", "end"),
])
def test_required_text_of_a_regular_expression(spark, pattern, text):
    row = spark.createDataFrame([(pattern,)], "p string").select(rule_index.required_text(F.col("p")).alias("t")).first()
    assert row.t == text


def test_large_rule_sets_give_the_tags_of_small_ones(spark, monkeypatch):
    draw = random.Random(8)
    word = lambda: "".join(draw.choices("abcde", k=draw.randint(1, 4)))
    shapes = [lambda: word() + " " + word(), lambda: word(), lambda: f"^{word()}.*{word()}$", lambda: f"{word()}({word()})?{word()}",
              lambda: f"{word()}|{word()}", lambda: f"[{word()}]{word()}+ {word()}"]
    rules = [(i, draw.choice(["pb", "cs"]), draw.choice(["EQ", "CONTAINS"]) if k < 2 else "REGEX", shapes[k](), f"t{i % 40}")
             for i in range(600) for k in [draw.randrange(6)]]
    rules = spark.createDataFrame(rules, "rule_id long, provider string, func string, pattern string, tag string")
    tx = spark.createDataFrame([(i, draw.choice(["pb", "cs", "alfa"]), " ".join(word() for _ in range(draw.randint(1, 4)))) for i in range(400)]
                               + [(999, "pb", None), (998, None, "abc")], "n int, source string, operation string")
    tags = lambda: {r.n: r.tags for r in tagging.tag_by_source(tx, rules).collect()}
    small = tags()
    monkeypatch.setattr(tagging, "COMPILED_RULE_LIMIT", 0)
    assert tags() == small and sum(map(len, small.values())) > 400
