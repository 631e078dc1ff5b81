"""Token alignment against a plain version that looks every token end up, on texts made up for the tests."""

from __future__ import annotations

import os
import random
from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
import pytest
from tokenizers import Tokenizer

from ledgerline.llm.token_alignment import align_tokens, byte_vocabulary, common_ends, piece_vocabulary, rate_links

TEXTS = [
    "The committee met on 3 May.", "  two  blanks  ", "naïve café – 日本語 🎉", "<|endoftext|> is plain text", "</s> too, and <0x41>",
    "a▁b can't be given back", "\n\tindented\r\n", "x" * 3000, "word " * 2000, "The committee met on 3 May.", "", None, " ", "é",
]


def path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def plainly_aligned(texts):
    tokenizer = Tokenizer.from_file(path("byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    a_pieces, b = byte_vocabulary(path("byte_bpe_50k.tiktoken")).pieces, piece_vocabulary(path("piece_bpe_32k.model"))
    rows, links = [], []
    for text in texts:
        a_ids = tokenizer.encode(" " + (text or ""), add_special_tokens=False).ids
        b_ids = b.encode([text or ""])[0]
        data = b" " + (text or "").encode()
        if not text or b"".join(a_pieces[i] for i in a_ids) != data or b"".join(b.pieces[i] for i in b_ids) != data:
            a_ids = b_ids = []
        a_ends = {end: i for i, end in enumerate(accumulate(len(a_pieces[i]) for i in a_ids), 1)}
        b_ends = {end: i for i, end in enumerate(accumulate(len(b.pieces[i]) for i in b_ids), 1)}
        groups, linked, at_a, at_b = [], [], 0, 0
        for end in sorted(a_ends.keys() & b_ends.keys()):
            to_a, to_b = a_ends[end], b_ends[end]
            groups.append(",".join(map(str, a_ids[at_a:to_a])) + "|" + ",".join(map(str, b_ids[at_b:to_b])))
            linked.append((a_ids[to_a - 1], b_ids[to_b - 1]))
            at_a, at_b = to_a, to_b
        rows.append((len(a_ids), len(b_ids), len(groups), ";".join(groups)))
        links.append(linked)
    count = Counter(pair for linked in links for pair in linked)
    highest = defaultdict(int)
    for (_, last), n in count.items():
        highest[last] = max(highest[last], n)
    return [(*row, len(linked), sum(count[p] == highest[p[1]] for p in linked), sum(count[p] for p in linked))
            for row, linked in zip(rows, links)]


def test_groups_and_links(spark):
    docs = spark.createDataFrame([(i, t, "mine") for i, t in enumerate(TEXTS)], "doc_id long, text string, groups string").repartition(3)
    aligned = rate_links(align_tokens(docs, path("byte_bpe_50k.tiktoken"), path("piece_bpe_32k.model")))
    got = {r.doc_id: (r.n_a, r.n_b, r.n_groups, r.groups, r.n_links, r.n_best, r.count_sum) for r in aligned.collect()}
    want = plainly_aligned(TEXTS)
    assert got == dict(enumerate(want))
    assert want[5][0] == 0 and want[3][0] > 0


def test_no_rows(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert rate_links(align_tokens(docs, path("byte_bpe_50k.tiktoken"), path("piece_bpe_32k.model"))).count() == 0


@pytest.mark.parametrize("piece", [1, 2, 3, 8, 100])
def test_pieces_of_the_merge_find_all_common_ends(piece):
    draw = random.Random(piece)
    for _ in range(50):
        a, b = (sorted(draw.sample(range(60), draw.randrange(40))) for _ in range(2))
        both = sorted(set(a) & set(b))
        got = common_ends(np.array(a, np.int64), np.array(b, np.int64), piece)
        assert [x.tolist() for x in got] == [[a.index(v) + 1 for v in both], [b.index(v) + 1 for v in both]]
