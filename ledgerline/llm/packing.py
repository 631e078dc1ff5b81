"""Pack tokenized documents into training sequences by best-fit decreasing.

Longest pieces come first, and each goes into the fullest sequence that still holds it.
That choice depends only on lengths, of which there are as many as a sequence has tokens.
So the plan is made once, over the count of pieces of each length, for any number of
documents: a segment tree over remaining capacities finds the tightest open sequences in
logarithmic time, and a whole run of equal pieces is placed at once. Tasks then look up
where the n-th piece of a length goes.
"""

from __future__ import annotations

import json
import os
from array import array
from collections import defaultdict

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ledgerline.llm.storage import materialize, numbered

#: Texts are encoded word by word, and a worker remembers this many words at most.
REMEMBERED = 1_000_000
#: Letters before this one have a single form, so that lower case is all a tokenizer's normalization does to them.
LATIN_END = "\u0250"


class LetterEncoder:
    """Ids of words of Latin letters, by the tokenizer's own merges in a faster encoder.

    That encoder merges the neighbours whose joined bytes come first in a list of ranks. Each
    merge makes a string of its own, so the order of the merges is such a list. The end of a
    word, which the tokenizer marks at the last letter, is a zero byte here, joined first.
    """

    def __init__(self, tokenizer: Tokenizer):
        model = json.loads(tokenizer.to_str())["model"]
        end, ids = model["end_of_word_suffix"], model["vocab"]
        merged = ["".join(pair) for pair in model["merges"]]
        single = sorted(ids.keys() - set(merged), key=lambda piece: (not piece.endswith(end), ids[piece]))
        shown = printable_bytes()
        pieces = [p for p in [*(s for s in single if s.endswith(end)), *merged, *(s for s in single if not s.endswith(end))]
                  if all(c in shown for c in p.removesuffix(end))]
        ranks = {bytes(shown[c] for c in p.removesuffix(end)) + b"\0" * p.endswith(end): rank for rank, p in enumerate(pieces)}
        self.ids = [ids[p] for p in pieces]
        self.encoding = tiktoken.Encoding("letters", pat_str="(?s).+", mergeable_ranks=ranks, special_tokens={})

    def encode(self, word: str) -> bytes:
        return array("I", map(self.ids.__getitem__, self.encoding.encode_ordinary(word + "\0"))).tobytes()


def printable_bytes() -> dict[str, int]:
    """The character that byte-level vocabularies write for each byte: itself if it shows, else one from U+0100 on."""
    shows = [b for b in range(256) if 33 <= b <= 126 or 161 <= b != 173]
    hidden = [b for b in range(256) if b not in shows]
    return {chr(b): b for b in shows} | {chr(256 + i): b for i, b in enumerate(hidden)}


class CodedWords(dict):
    """Token ids of blank-separated chunks as bytes; a chunk is tokenized when first asked for."""

    def __init__(self, tokenizer: Tokenizer):
        super().__init__()
        self.tokenizer = tokenizer
        self.letters = LetterEncoder(tokenizer)

    def __missing__(self, chunk: str) -> bytes:
        if len(self) >= REMEMBERED:
            self.clear()
        word = chunk.rstrip(".,")
        lower = word.lower()
        if not (word.isalpha() and lower.isalpha() and max(word) < LATIN_END):
            coded = np.array(self.tokenizer.encode(chunk, add_special_tokens=False).ids, "<u4").tobytes()
        elif word != chunk:  # letters are one unit to these tokenizers, and the marks after them another
            coded = self[word] + self._unit(chunk[len(word):])
        else:
            coded = self.letters.encode(lower)
        self[chunk] = coded
        return coded

    def _unit(self, unit: str) -> bytes:
        tokens = self.tokenizer.model.tokenize(self.tokenizer.normalizer.normalize_str(unit))
        return array("I", [t.id for t in tokens]).tobytes()


class WordEncoder:
    """Token ids of texts as little-endian unsigned 32-bit integers, one closing id after each.

    For lower-casing byte-level tokenizers that mark the ends of words and never join characters
    across blanks, so that each blank-separated chunk has the ids it has in the text.
    """

    def __init__(self, path: str, end_id: int):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a Spark task has one core
        self.end, self.known = np.uint32(end_id).tobytes(), CodedWords(Tokenizer.from_file(path))

    def encode(self, text: str) -> bytes:
        return b"".join(map(self.known.__getitem__, text.replace("\n", " ").split(" "))) + self.end


ENCODERS: dict[tuple[str, int], WordEncoder] = {}


def token_ids(tokenizer_path: str, end_id: int):
    """A function of a text column that gives its token ids as bytes; a null text is an empty one."""

    @F.arrow_udf("binary")
    def encode(texts: pa.Array) -> pa.Array:
        key = (tokenizer_path, end_id)
        if key not in ENCODERS:  # a worker process keeps its encoder between tasks
            ENCODERS[key] = WordEncoder(*key)
        return pa.array((ENCODERS[key].encode(t.as_py() or "") for t in texts), pa.binary())

    return encode


def cut_pieces(docs: DataFrame, ids: str, capacity: int) -> DataFrame:
    """One row for each ``capacity`` tokens of a document: ``piece``, ``start``, ``length`` and its ``ids``."""
    total = (F.octet_length(ids) / 4).cast("long")
    pieces = docs.withColumns({"_total": total, "piece": F.explode(F.sequence(
        F.lit(0), F.greatest(F.ceil(total / capacity).cast("int") - 1, F.lit(0))))})
    start = F.col("piece").cast("long") * capacity
    return (pieces.withColumns({"start": start, "length": F.least(F.lit(capacity), F.col("_total") - start)})
            .withColumn(ids, F.substring(ids, (F.col("start") * 4 + 1).cast("int"), F.lit(4 * capacity)))
            .drop("_total"))


class OpenBins:
    """Open sequences by remaining capacity, with a segment tree that finds the tightest fit."""

    def __init__(self, capacity: int):
        self.size = 1 << capacity.bit_length()
        self.tree = [0] * (2 * self.size)  # how many ranges of sequences lie below each node
        self.ranges: dict[int, list[tuple[int, int]]] = defaultdict(list)

    def _count(self, room: int, change: int) -> None:
        node = room + self.size
        while node:
            self.tree[node] += change
            node >>= 1

    def put(self, room: int, first: int, n: int) -> None:
        if n and room:
            self.ranges[room].append((first, n))
            self._count(room, 1)

    def take(self, least: int) -> tuple[int, int, int] | None:
        """A range of the sequences with the least room that is ``least`` or more."""
        node = least + self.size
        if not self.tree[node]:
            while node > 1 and (node & 1 or not self.tree[node + 1]):
                node >>= 1
            if node <= 1:
                return None
            node += 1
            while node < self.size:
                node *= 2
                node += not self.tree[node]
        room = node - self.size
        self._count(room, -1)
        return room, *self.ranges[room].pop()


def plan_packing(counts: dict[int, int], capacity: int) -> np.ndarray:
    """Best-fit decreasing over ``counts`` pieces of each length.

    Each row places a run of equal pieces: length, number of its first piece, first
    sequence, offset there, and how many pieces a sequence takes next to each other.
    """
    bins, opened, plan = OpenBins(capacity), 0, []
    for length in sorted(counts, reverse=True):
        done, left = 0, counts[length]
        while left:
            taken = bins.take(length)
            if taken is None:  # open as many new sequences as the rest needs
                room, first, n = capacity, opened, -(-left // (capacity // length))
                opened += n
            else:
                room, first, n = taken
            each = room // length
            placed = min(left, n * each)
            plan.append((length, done, first, capacity - room, each))
            full, rest = divmod(placed, each)
            bins.put(room, first + full + (rest > 0), n - full - (rest > 0))
            bins.put(room - each * length, first, full)
            if rest:
                bins.put(room - rest * length, first + full, 1)
            done, left = done + placed, left - placed
    return np.array(plan, "int64").reshape(-1, 5)


def pack(pieces: DataFrame, order: list[str], capacity: int, length: str = "length") -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces of 1 to ``capacity`` tokens.

    Sequences are filled from offset 0 without gaps. ``order`` tells pieces of one length
    apart; equal ones are interchangeable. ``pieces`` is read twice and should be stored.
    """
    counts = {r.length: r.n for r in pieces.groupBy(F.col(length).alias("length")).agg(F.count("*").alias("n")).collect()}
    plan = pieces.sparkSession.sparkContext.broadcast(plan_packing(counts, capacity))  # its size follows from capacity

    @F.arrow_udf("struct<sequence_id:long,offset:long>")
    def place(lengths: pa.Array, numbers: pa.Array) -> pa.Array:
        length, number = (np.asarray(x, "int64") for x in (lengths, numbers))
        runs = plan.value
        at = np.empty(len(length), "int64")
        for value in np.unique(length):
            first, end = np.searchsorted(-runs[:, 0], [-value, -value + 1])
            here = length == value
            at[here] = first + np.searchsorted(runs[first:end, 1], number[here], "right") - 1
        _, start, sequence, offset, each = runs[at].T
        turn = number - start
        return pa.StructArray.from_arrays([pa.array(sequence + turn // each), pa.array(offset + turn % each * length)],
                                          ["sequence_id", "offset"])

    return (numbered(pieces, [length], order, "_number").withColumn("_place", place(length, "_number"))
            .withColumns({"sequence_id": F.col("_place.sequence_id"), "offset": F.col("_place.offset")})
            .drop("_number", "_place"))


def pack_documents(docs: DataFrame, tokenizer_path: str, end_id: int = 1, capacity: int = 4096,
                   key: str = "doc_id", text: str = "text") -> DataFrame:
    """Tokenize documents and place them in sequences of ``capacity`` tokens.

    Returns a row for each piece: ``key``, ``piece``, ``start``, ``length``, ``ids_crc32``,
    ``sequence_id`` and ``offset``. Only documents longer than a sequence are cut. A null
    or empty text is the closing token alone; repeated rows are packed as often as they
    come; other columns are left out.
    """
    ids = token_ids(tokenizer_path, end_id)
    pieces = cut_pieces(docs.select(F.col(key), ids(F.col(text)).alias("ids")), "ids", capacity)
    stored = materialize(pieces.select(key, "piece", "start", "length", F.crc32("ids").alias("ids_crc32")), "pieces")
    return pack(stored, [key, "piece", "ids_crc32"], capacity)
