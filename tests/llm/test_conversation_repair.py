"""Conversation repair against a search through all edits; the chat turns are made up for the tests."""

from __future__ import annotations

import hashlib
import heapq
import random
import re
from itertools import groupby

import pytest

from ledgerline.llm.conversation_repair import audit_conversations, cheapest_edits, digest_conversations, repair_conversations

SOUND = re.compile(r"(s?(ua)+)?")
SOUND_STARTS = re.compile(r"s?(ua)*u?")


def search_edits(rows):
    """Cheapest edits, the least audit in a tie, and the repaired rows, trying every edit in order of cost.

    ``rows`` are (role, text, has to go, breaks off).
    """
    heap, done = [(0, "", 0, "", ())], set()
    while heap:
        cost, audit, at, roles, out = heapq.heappop(heap)
        if at == len(rows) and SOUND.fullmatch(roles):
            return cost, audit, list(out)
        if (at, roles[-1:]) in done or not SOUND_STARTS.fullmatch(roles):
            continue
        done.add((at, roles[-1:]))
        for role in ("user", "assistant"):
            heapq.heappush(heap, (cost + 3, audit + "I", at, roles + role[0], (*out, (role, ""))))
        if at < len(rows):
            old, text, must_go, broken = rows[at]
            heapq.heappush(heap, (cost + 4, audit + "D", at + 1, roles, out))
            if not must_go:
                if old[:1] in ("s", "u", "a"):
                    heapq.heappush(heap, (cost + 3 * broken, audit + "K", at + 1, roles + old[0], (*out, (old, text))))
                for role in ("user", "assistant"):
                    heapq.heappush(heap, (cost + 3 + 3 * broken, audit + "R", at + 1, roles + role[0], (*out, (role, text))))


def examine(rows):
    """Counts, cost, audit and digest of one conversation of (turn, role, text) in order."""
    seen, marked, count = set(), [], {"blank": 0, "duplicate": 0, "truncated": 0}
    for _, role, text in rows:
        bare = text.strip(" \t\n\v\f\r")
        fault = "blank" if not bare else "duplicate" if (role, text) in seen else "truncated" if bare[-1] not in ".!?" else None
        seen.add((role, text))
        if fault:
            count[fault] += 1
        marked.append((role, text, fault in ("blank", "duplicate"), fault == "truncated"))
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
    turns = {t for t, *_ in rows if t is not None}
    gaps = max(turns) - min(turns) + 1 - len(turns) if turns else 0
    cost, audit, repaired = search_edits(marked)
    digest = hashlib.sha256("\n".join(f"{r}:{t}" for r, t in repaired).encode()).hexdigest()
    return gaps, *count.values(), illegal, cost, audit, digest


def made_up_conversations(n=60):
    draw = random.Random(5)
    texts = ["How are you?", "Fine.", "And then", "", " \n", "Tell me more!", "x" * 5000 + "."]
    for key in range(n):
        turn = draw.choice([None, 0, 3])
        for _ in range(draw.randrange(1, 9)):
            yield key, turn, draw.choice(["user", "assistant", "user", "assistant", "system", "tool", ""]), draw.choice(texts)
            turn = draw.randrange(3) if turn is None else turn + draw.choice([1, 1, 1, 2])


def test_audits_and_repaired_rows(spark):
    rows = list(made_up_conversations()) + [(None, 0, None, None), (None, 1, "user", "Hello."), (None, 2, "assistant", "Hi!")]
    wanted = {}
    for key, group in groupby(rows, lambda r: r[0]):
        # Rows of one turn come by role, then by a hash of the content; only equal turns of different rows need it.
        clean = [(t, r if r is not None else " ", x if x is not None else " ") for _, t, r, x in group]
        order = lambda r: (r[0] is not None, r[0] or 0, r[1], hashlib.md5(f"{r[1]}:{r[2]}".encode()).digest())
        wanted[key] = examine(sorted(clean, key=order))
    table = spark.createDataFrame([(*r, "clash") for r in rows], "conv_id long, turn long, role string, text string, key string")
    audits = audit_conversations(table.repartition(3))
    digests = {r.conv_id: r.repaired_sha256 for r in digest_conversations(repair_conversations(table, audits)).collect()}
    nothing = hashlib.sha256(b"").hexdigest()
    got = {r.conv_id: (r.gaps, r.blank, r.duplicate, r.truncated, r.illegal, r.cost, r.audit, digests.get(r.conv_id, nothing))
           for r in audits.collect()}
    assert got == wanted


@pytest.mark.parametrize("seed", range(10))
def test_long_runs_are_repaired_like_single_rows(seed):
    draw = random.Random(seed)
    for _ in range(100):
        kinds = [("", True, False)] + [(r, False, b) for r in "suat" for b in (True, False)]
        runs = [(draw.choice(kinds), draw.choice([1, 1, 2, 3, 7])) for _ in range(draw.randint(0, 4))]
        runs = [(kind, sum(n for _, n in group)) for kind, group in groupby(runs, lambda run: run[0])]
        rows = [(kind[0], "", *kind[1:]) for kind, n in runs for _ in range(n)]
        assert cheapest_edits(runs) == search_edits(rows)[:2]


def test_a_million_equal_rows():
    cost, audit = cheapest_edits([(("u", False, False), 1_000_000)])
    assert cost == 3 * 500_000 and len(audit) == 1_000_000 and set(audit) == {"K", "R"}


def test_no_rows(spark):
    table = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert audit_conversations(table).count() == 0
