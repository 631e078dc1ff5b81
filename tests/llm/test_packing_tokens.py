"""Word-by-word token ids against the tokenizer's own, on texts made up for the test."""

from __future__ import annotations

import os
import random

import numpy as np
from tokenizers import Tokenizer

from ledgerline.llm.packing import WordEncoder

TEXTS = [
    "", " ", "The committee met, on 3 May. It's over...", "ÉTÉ à Žilina, Straße und Ärger; İstanbul ŉ ª º ǅ", "été naïf",
    "日本語 текст κείμενο", "tab\tand blank\r\nline\n\nend.", "zero\0byte \0", "<|endoftext|> x", "a" * 500 + " " + "ab" * 300, "don't can't I'LL we'Ve", ".,.,", "x.,", "№5 ½ a1b2",
]


def test_ids_are_the_tokenizers_own():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer, encoder, draw = Tokenizer.from_file(path), WordEncoder(path, 1), random.Random(2)
    letters = [chr(c) for c in range(0x260) if chr(c).isalpha()]
    words = ["a" + c + "b " + c for c in letters] + ["".join(draw.choices(letters[:52] * 5 + letters, k=draw.randint(1, 12))) for _ in range(20_000)]
    for text in [*TEXTS, *words, " ".join(words)]:
        got = np.frombuffer(encoder.encode(text), "<u4").tolist()
        assert got == tokenizer.encode(text, add_special_tokens=False).ids + [1], text[:80]
