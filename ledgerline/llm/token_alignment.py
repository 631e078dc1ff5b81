"""Align the tokens that two tokenizers make of the same texts, by the bytes they cover.

Wherever a token of each tokenizer ends at the same byte, the text is cut: what lies between
two cuts is a group of tokens that say the same. Finding the cuts is a merge of two sorted
lists of ends. Binary searches along the diagonals of the merge divide it into pieces of
equal work, however unevenly the two tokenizers cut a text; the pieces are merged side by
side as the rows of one array, and a pair of ends that falls on the border of two pieces is
found when the rows are joined again.

The last tokens of a group are linked. One of them is an ending of the other, so the pairs
that can ever be linked follow from the vocabularies, not from the corpus. Their counts
over the whole corpus are therefore small enough to send to every task.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

#: How a byte-level tokenizer of this kind splits a text before it merges bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Ends merged in one piece, and characters of text aligned at once.
PIECE, CHUNK = 1024, 1 << 20


def as_digits(n: int) -> np.ndarray:
    """The decimal digits of 0 to ``n`` - 1, one row each, filled up with zero bytes."""
    width = len(str(n))
    return np.frombuffer(b"".join(str(i).encode().ljust(width, b"\0") for i in range(n)), np.uint8).reshape(n, width)


@dataclass
class Vocabulary:
    """A tokenizer's encoder, the bytes of each of its ids, their lengths and the ids as digits."""

    encode: object
    pieces: list[bytes]

    def __post_init__(self):
        self.lengths, self.digits = np.array([len(p) for p in self.pieces]), as_digits(len(self.pieces))

    def covers(self, ids: list[int], data: bytes) -> bool:
        return b"".join([self.pieces[i] for i in ids]) == data


@lru_cache(maxsize=2)
def byte_vocabulary(path: str) -> Vocabulary:
    """A byte-level tokenizer from its file of ranks."""
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, lines)}
    encoding = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
    pieces = [b""] * (max(ranks.values()) + 1)
    for piece, rank in ranks.items():
        pieces[rank] = piece
    return Vocabulary(lambda texts: [encoding.encode_ordinary(" " + t) for t in texts], pieces)


@lru_cache(maxsize=2)
def piece_vocabulary(path: str) -> Vocabulary:
    """A tokenizer of word pieces that falls back to bytes; it puts the leading blank itself."""
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    names = [model.id_to_piece(i) for i in range(model.get_piece_size())]
    pieces = [bytes([int(name[3:5], 16)]) if model.is_byte(i) else name.replace("▁", " ").encode() for i, name in enumerate(names)]
    return Vocabulary(lambda texts: model.encode(texts, num_threads=1), pieces)


def split_merge(a: np.ndarray, b: np.ndarray, diagonals: np.ndarray) -> np.ndarray:
    """How many of the first ``diagonals`` values of the merged lists come from ``a``, which goes first in a tie."""
    low, high = np.maximum(0, diagonals - len(b)), np.minimum(diagonals, len(a))
    while (searching := low < high).any():
        middle = (low + high) // 2
        taken = a[np.minimum(middle, len(a) - 1)] <= b[np.clip(diagonals - 1 - middle, 0, len(b) - 1)]
        low, high = np.where(searching & taken, middle + 1, low), np.where(searching & ~taken, middle, high)
    return low


def common_ends(a: np.ndarray, b: np.ndarray, piece: int = PIECE) -> tuple[np.ndarray, np.ndarray]:
    """For each value in both of two strictly increasing lists, how many values of each list reach up to it."""
    if not len(a) or not len(b):
        return np.empty(0, np.int64), np.empty(0, np.int64)
    total = len(a) + len(b)
    diagonals = np.minimum(np.arange(0, total + piece, piece), total)
    from_a = split_merge(a, b, diagonals)
    from_b = diagonals - from_a
    merged = np.full((len(diagonals) - 1) * piece, np.iinfo(np.int64).max)
    merged[np.arange(len(a)) + np.repeat(from_b[:-1], np.diff(from_a))] = 2 * a
    merged[np.arange(len(b)) + np.repeat(from_a[1:], np.diff(from_b))] = 2 * b + 1
    merged = np.sort(merged.reshape(-1, piece), axis=1).ravel()[:total]  # each piece on its own, then joined
    both = np.flatnonzero((merged[:-1] + 1 == merged[1:]) & (merged[:-1] % 2 == 0))
    up_to_a = np.cumsum(merged % 2 == 0)[both]
    return up_to_a, both + 2 - up_to_a


def groups_text(a: np.ndarray, b: np.ndarray, cuts_a: np.ndarray, cuts_b: np.ndarray, last: np.ndarray,
                digits_a: np.ndarray, digits_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Groups written as ``a1,a2|b1;a3|b2,b3``, all texts in one buffer, and where each group ends there.

    ``last`` marks groups that end a text, after which no semicolon follows.
    """
    width = max(digits_a.shape[1], digits_b.shape[1]) + 1
    signs = np.zeros((len(a) + len(b), width), np.uint8)
    at_a = np.arange(len(a)) + np.repeat(np.append(0, cuts_b[:-1]), np.diff(cuts_a, prepend=0))
    at_b = np.arange(len(b)) + np.repeat(cuts_a, np.diff(cuts_b, prepend=0))
    signs[at_a, :digits_a.shape[1]], signs[at_b, :digits_b.shape[1]] = digits_a[a], digits_b[b]
    signs[:, -1] = ord(",")
    signs[at_a[cuts_a - 1], -1] = ord("|")
    signs[at_b[cuts_b - 1], -1] = np.where(last, 0, ord(";"))
    used = signs != 0
    return signs[used], np.cumsum(used.sum(axis=1))[at_b[cuts_b - 1]]


def lists(values: np.ndarray, ends: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(np.append(0, ends), pa.int32()), pa.array(values, pa.int32()))


def align(texts: list[str], first: Vocabulary, second: Vocabulary) -> dict[str, pa.Array]:
    """The columns that ``align_tokens`` adds, for some texts."""
    a_ids, b_ids = first.encode(texts), second.encode(texts)
    for i, text in enumerate(texts):
        data = b" " + text.encode()
        if not text or not first.covers(a_ids[i], data) or not second.covers(b_ids[i], data):
            a_ids[i], b_ids[i] = [], []
    n_a, n_b = np.array([len(x) for x in a_ids]), np.array([len(x) for x in b_ids])
    a, b = (np.fromiter((i for ids in x for i in ids), np.int64, n.sum()) for x, n in ((a_ids, n_a), (b_ids, n_b)))
    cuts_a, cuts_b = common_ends(np.cumsum(first.lengths[a]), np.cumsum(second.lengths[b]))
    ends = np.searchsorted(cuts_a, np.cumsum(n_a), "right")  # of each text's groups
    last = np.zeros(len(cuts_a), bool)
    last[ends[ends > 0] - 1] = True
    signs, sign_ends = groups_text(a, b, cuts_a, cuts_b, last, first.digits, second.digits)
    offsets = np.append(0, np.append(0, sign_ends)[ends]).astype(np.int32)
    return {
        "n_a": pa.array(n_a), "n_b": pa.array(n_b), "n_groups": pa.array(np.diff(ends, prepend=0)),
        "groups": pa.StringArray.from_buffers(len(texts), pa.py_buffer(offsets), pa.py_buffer(signs)),
        "linked_a": lists(a[cuts_a - 1], ends), "linked_b": lists(b[cuts_b - 1], ends),
    }


def chunks(texts: list[str]) -> Iterator[tuple[int, int]]:
    """Ranges of texts with about ``CHUNK`` characters, or one longer text."""
    start = size = 0
    for i, text in enumerate(texts):
        if size and size + len(text) > CHUNK:
            yield start, i
            start, size = i, 0
        size += len(text)
    if texts:
        yield start, len(texts)


def align_tokens(docs: DataFrame, byte_ranks: str, piece_model: str, text: str = "text") -> DataFrame:
    """``docs`` with its texts' tokens by a byte-level (a) and a word-piece tokenizer (b) in place of ``text``.

    Adds ``n_a`` and ``n_b``, the numbers of tokens; ``n_groups``; ``groups``, the ids of each
    group, as in ``a1,a2|b1;a3|b2,b3``; and the linked last ids, ``linked_a`` and ``linked_b``.
    A null or empty text, and one that the tokens don't give back byte by byte, has no tokens.
    Columns of ``docs`` with one of these names are replaced; rows may repeat.
    """
    added = StructType.fromDDL("n_a long, n_b long, n_groups long, groups string, linked_a array<int>, linked_b array<int>")
    kept = [f for f in docs.schema.fields if f.name != text and f.name not in added.names]
    names = [f.name for f in kept]

    def align_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabularies = byte_vocabulary(byte_ranks), piece_vocabulary(piece_model)
        for batch in batches:
            texts = [t or "" for t in batch.column(len(names)).to_pylist()]
            for start, end in chunks(texts):
                others = [batch.column(i).slice(start, end - start) for i in range(len(names))]
                found = align(texts[start:end], *vocabularies)
                yield pa.RecordBatch.from_arrays([*others, *found.values()], names=[*names, *found])

    return docs.select(*[F.col(f"`{n}`") for n in names], F.col(text)).mapInArrow(
        align_batches, StructType([StructField(f.name, f.dataType) for f in kept] + added.fields))


def pair_keys(a: pa.Array, b: pa.Array) -> np.ndarray:
    return (a.flatten().to_numpy().astype(np.int64) << 32) | b.flatten().to_numpy()


def count_links(aligned: DataFrame) -> DataFrame:
    """How often each pair of ids is linked in the corpus: ``pair`` (both ids in one number) and ``n``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, counts = np.empty(0, np.int64), np.empty(0, np.int64)
        for batch in batches:  # never more than the pairs that the vocabularies allow
            more, n = np.unique(pair_keys(batch.column(0), batch.column(1)), return_counts=True)
            pairs, at = np.unique(np.append(pairs, more), return_inverse=True)
            counts = np.bincount(at, np.append(counts, n), len(pairs)).astype(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(counts)], names=["pair", "n"])

    return aligned.select("linked_a", "linked_b").mapInArrow(count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))


def rate_links(aligned: DataFrame) -> DataFrame:
    """Add ``n_links``, ``n_best`` (links that are the most frequent ones of their b id) and ``count_sum`` (of all links' counts).

    Takes what ``align_tokens`` returns, which is read twice and should be stored.
    """
    counted = count_links(aligned).toArrow().sort_by("pair")
    pairs, n = counted["pair"].to_numpy(), counted["n"].to_numpy()
    highest = np.zeros((pairs & 0xFFFFFFFF).max(initial=0) + 1, np.int64)
    np.maximum.at(highest, pairs & 0xFFFFFFFF, n)
    known = aligned.sparkSession.sparkContext.broadcast((pairs, n, n == highest[pairs & 0xFFFFFFFF]))

    @F.arrow_udf("struct<n_links:long,n_best:long,count_sum:long>")
    def rate(a: pa.Array, b: pa.Array) -> pa.Array:
        pairs, n, best = known.value
        at = np.searchsorted(pairs, pair_keys(a, b))
        ends = np.cumsum(a.value_lengths().to_numpy())
        of_text = lambda values: np.diff(np.append(0, np.cumsum(values))[ends], prepend=0)
        fields = [of_text(np.ones(len(at), np.int64)), of_text(best[at].astype(np.int64)), of_text(n[at])]
        return pa.StructArray.from_arrays([pa.array(f) for f in fields], ["n_links", "n_best", "count_sum"])

    return aligned.withColumn("_rated", rate("linked_a", "linked_b")).select(*aligned.columns, "_rated.*")
