"""Remove text that occurs more than once anywhere in a corpus, to the byte.

A string of ``length`` bytes counts as repeated if it also starts at another place, in the
same document or in another one. Every such string is found, whatever surrounds it:

1. Each window of ``length`` bytes has an anchor, the place of its smallest gram hash, which
   depends on the window's bytes alone. Neighbouring windows mostly share one, so a row for
   each anchor stands for all windows of the corpus.
2. Anchors are counted by gram and surroundings. Where the surroundings recur as a whole, all
   windows do. Where only the gram recurs, a copied passage begins, ends or was edited.
3. Those few surroundings go to blocks of bounded size by their common core. A block gets a
   Burrows-Wheeler transform, whose intervals are extended backwards, breadth first: strings
   of one byte, then two, and so on, which yields the common prefixes of neighbouring
   suffixes in increasing order. The expansion ends at ``length``; suffixes that it has not
   parted until then start with the same window.

A core with more surroundings than a block takes is cut into longer cores, at last into whole
windows, which need only be counted. So no task ever holds a group that grows with the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.storage import materialize, materialize_by

#: Bytes hashed at each place; a power of two, well below the shortest window.
GRAM = 64
#: Windows that share a core, from the first cut to single windows.
CELLS = (64, 8, 1)
#: Surroundings of one core that a block takes, and the bytes of a usual block.
GROUP, BLOCK_BYTES = 1024, 3 << 19
#: Places hashed at once, so that a very long text needs little memory.
STRETCH = 1 << 22
_PLACE = np.uint64((1 << 24) - 1)
_MIX = np.uint64(0x9E3779B97F4A7C15)


def gram_hashes(data: np.ndarray, size: int = GRAM) -> np.ndarray:
    """A hash of the ``size`` bytes at each place, doubling the hashed length at each step."""
    hashes, base, done = (data.astype(np.uint64) + np.uint64(1)) * _MIX, 0xD6E8FEB86659FD93, 1
    while done < size:
        hashes = hashes[:-done] * np.uint64(base) + hashes[done:]
        base, done = base * base % (1 << 64), done * 2
    return (hashes ^ (hashes >> np.uint64(31))) * _MIX


def smallest_within(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each ``width`` neighbouring values."""
    done = 1
    while done * 2 <= width:
        values, done = np.minimum(values[:-done], values[done:]), done * 2
    return np.minimum(values[:len(values) - (width - done)], values[width - done:])


def anchored_windows(text: bytes, length: int) -> Iterator[tuple[int, int, int, int, int]]:
    """Runs of windows that share an anchor: first and last start, the anchor, its hash, and a hash of all their bytes."""
    data, starts = np.frombuffer(text, np.uint8), len(text) - length + 1
    for low in range(0, starts, STRETCH):
        hashes = gram_hashes(data[low:low + STRETCH + length - 1])
        placed = (hashes & ~_PLACE) | np.arange(len(hashes), dtype=np.uint64)
        anchors = (smallest_within(placed, length - GRAM + 1) & _PLACE).astype(np.int64)
        firsts = np.flatnonzero(np.diff(anchors, prepend=-1))
        lasts = np.append(firsts[1:], len(anchors)) - 1
        keys = hashes[anchors[firsts]].view(np.int64)
        for first, last, anchor, key in zip((firsts + low).tolist(), (lasts + low).tolist(), (anchors[firsts] + low).tolist(), keys.tolist()):
            yield first, last, anchor, key, short_hash(text[first:last + length])


def short_hash(data: bytes) -> int:
    return int.from_bytes(blake2b(data, digest_size=8).digest(), "little", signed=True)


def _find_anchors(length: int):
    @F.arrow_udf("array<struct<first:int,last:int,anchor:int,gram:long,around:long>>")
    def find(texts: pa.Array) -> pa.Array:
        names, ends, rows = ("first", "last", "anchor", "gram", "around"), [0], []
        for text in texts:
            rows += anchored_windows(text.as_py() or b"", length)
            ends.append(len(rows))
        columns = np.array(rows, np.int64).reshape(-1, 5).T
        fields = [pa.array(c, pa.int32() if i < 3 else pa.int64()) for i, c in enumerate(columns)]
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.StructArray.from_arrays(fields, names))

    return find


def _cells(width: int, length: int):
    """Cut surroundings into cells of ``width`` windows, counted from the anchor, with a hash of what a cell's windows share."""

    def cells(text: bytes, offset: int, places: list[dict]) -> Iterator[tuple[int, int, int, bytes]]:
        for p in places:
            first, last, anchor = p["first"] - offset, p["last"] - offset, p["anchor"] - offset
            for cell in range((anchor - last) // width, (anchor - first) // width + 1):
                end = anchor - cell * width  # where the cell's last window starts
                begin = max(first, end - width + 1)
                yield (begin + offset, p["anchor"], short_hash(text[end:end - width + 1 + length]),
                       text[begin:min(last, end) + length])

    @F.arrow_udf("array<struct<first:int,anchor:int,core:long,data:binary>>")
    def cut(texts: pa.Array, offsets: pa.Array, places: pa.Array) -> pa.Array:
        types, ends, rows = (pa.int32(), pa.int32(), pa.int64(), pa.binary()), [0], []
        for text, offset, at in zip(texts, offsets, places):
            rows += cells(text.as_py(), offset.as_py(), at.as_py())
            ends.append(len(rows))
        fields = [pa.array([r[i] for r in rows], t) for i, t in enumerate(types)]
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.StructArray.from_arrays(fields, ("first", "anchor", "core", "data")))

    return cut


def sorted_places(keys: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Places by key, and whether each has another key than the one before; sorts keys of few bits with their places attached."""
    width = len(keys).bit_length()
    if bits + width < 64:
        both = np.sort((keys << width) | np.arange(len(keys)))
        return both & ((1 << width) - 1), np.diff(both >> width, prepend=-1) != 0
    order = np.argsort(keys)
    return order, np.diff(keys[order], prepend=-1) != 0


def suffix_order(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places sorted by what follows them, and each place's rank; every suffix must end in a code of its own."""
    n, done, rank, top = len(codes), 1, codes, int(codes.max()) + 1
    while True:
        bits = top.bit_length()
        behind = np.zeros(n, np.int64)
        behind[:n - done] = rank[done:] + 1
        order, changes = sorted_places((rank << bits) | behind, 2 * bits)
        rank, top = np.empty(n, np.int64), n
        rank[order] = np.cumsum(changes) - 1
        done *= 2
        if changes.all():
            return order, rank


def expand_intervals(order: np.ndarray, rank: np.ndarray, codes: np.ndarray, length: int) -> np.ndarray:
    """Where neighbouring suffixes share less than ``length`` codes: True at the later one's place, and at both ends of the order.

    Works on the transform alone: an interval of suffixes that start with a string is extended
    by each code before it. A border that no shorter string has set is as long as that string.
    """
    n = len(order)
    before = codes[order - 1]  # the Burrows-Wheeler transform
    back = rank[order - 1]  # where the suffix one code longer lies
    by_code = np.empty(n, np.int64)
    by_code[back] = np.arange(n)
    same = before[by_code[1:]] == before[by_code[:-1]]
    later, earlier = np.full(n, n), np.full(n, -1)  # the next places of the same code
    later[by_code[:-1][same]], earlier[by_code[1:][same]] = by_code[1:][same], by_code[:-1][same]
    borders = np.zeros(n + 1, bool)
    borders[[0, n]] = True
    lows, highs = np.array([0]), np.array([n])
    for _ in range(length):
        sizes = highs - lows
        if not len(sizes):
            break
        at = np.arange(sizes.sum()) + np.repeat(lows - np.cumsum(sizes) + sizes, sizes)
        # Each code's first and last place in an interval bound the longer string's interval.
        firsts = np.sort(back[at[earlier[at] < np.repeat(lows, sizes)]])
        lasts = np.sort(back[at[later[at] >= np.repeat(highs, sizes)]]) + 1
        new = ~borders[lasts]
        lows, highs = firsts[new], lasts[new]
        borders[highs] = True
    return borders


def repeated_starts(texts: list[bytes], length: int) -> tuple[np.ndarray, np.ndarray]:
    """Windows of ``length`` bytes that start at two or more places of ``texts``: number of the text and start in it, in order."""
    numbers = {text: i for i, text in enumerate(dict.fromkeys(texts))}
    each = np.array([numbers[t] for t in texts])  # equal texts are searched once
    copied = np.bincount(each) > 1
    sizes = np.array([len(t) + 1 for t in numbers])
    codes = np.frombuffer(b"\0".join(numbers) + b"\0", np.uint8).astype(np.int64) + len(numbers)
    begins = np.cumsum(sizes) - sizes
    codes[begins + sizes - 1] = np.arange(len(numbers))  # an end of its own for each text
    order, rank = suffix_order(codes)
    alone = expand_intervals(order, rank, codes, length)
    found = np.zeros(len(codes), bool)
    found[order] = ~(alone[:-1] & alone[1:])
    found |= np.repeat(copied, sizes) & (np.arange(len(codes)) + length < np.repeat(begins + sizes, sizes))
    starts = np.split(np.flatnonzero(found), np.cumsum(np.add.reduceat(found, begins, dtype=np.int64))[:-1])
    starts = [s - b for s, b in zip(starts, begins.tolist())]
    return np.repeat(np.arange(len(texts)), [len(starts[i]) for i in each.tolist()]), np.concatenate([starts[i] for i in each.tolist()])


def _search_block(length: int):
    def search(block: pa.Table) -> pa.Table:
        _, core, n = np.unique(block["core"].to_numpy(), return_inverse=True, return_counts=True)
        block = block.filter(pa.array(n[core] > 1))  # a core of its own has no copy
        if not block.num_rows:
            return block.select([*KEYS, "core", "core"]).rename_columns([*KEYS, "start", "end"])
        text, start = repeated_starts(block["data"].to_pylist(), length)
        runs = np.flatnonzero((np.diff(text, prepend=-1) != 0) | (np.diff(start, prepend=-1) != 1))
        lasts = np.append(runs[1:], len(text))[:len(runs)] - 1
        first = block["first"].to_numpy()[text[runs]].astype(np.int64)
        return block.select(KEYS).take(pa.array(text[runs])).append_column("start", pa.array(first + start[runs])).append_column(
            "end", pa.array(first + start[lasts] + length))

    return search


KEYS = ["_row", "_text"]


def repeated_spans(docs: DataFrame, length: int) -> DataFrame:
    """Spans that repeated windows of ``_data`` cover, as rows of ``_row``, ``_text``, ``start`` and ``end``; spans may overlap."""
    span = lambda end: [*KEYS, F.col("first").cast("long").alias("start"), end.cast("long").alias("end")]
    anchors = materialize(docs.select(*KEYS, F.explode(_find_anchors(length)("_data")).alias("a")).select(*KEYS, "a.*"), "anchors")
    grams = materialize(anchors.groupBy("gram").agg(
        F.count("*").alias("n"), (F.min("around") != F.max("around")).alias("mixed")).where("n > 1").drop("n"), "grams")
    # Both sides grow with the corpus, so they are merged at every size.
    anchors = materialize(anchors.join(grams.hint("merge"), "gram"), "shared-anchors")
    kinds = materialize(anchors.groupBy("gram", "around", "mixed").agg(
        F.count("*").alias("n"), F.min(F.struct(*KEYS, "first", "last", "anchor")).alias("at")), "surroundings")
    copied = kinds.where("n > 1").select("gram", "around")
    spans = anchors.join(copied.hint("merge"), ["gram", "around"], "left_semi").select(span(F.col("last") + length))

    places = kinds.where("mixed").select("at.*").groupBy(*KEYS).agg(
        F.collect_list(F.struct("first", "last", "anchor")).alias("places"))  # no more than the text has anchors
    rest = docs.join(materialize(places, "places"), KEYS).withColumnsRenamed({"_data": "data"}).withColumn("offset", F.lit(0))
    for width in CELLS:
        cells = materialize(rest.select(*KEYS, F.explode(_cells(width, length)("data", "offset", "places")).alias("c")).select(
            *KEYS, "c.*"), "cells")
        groups = materialize(cells.groupBy("core").agg(F.count("*").alias("n")).where(F.col("n") > (1 if width == 1 else GROUP)), "cores")
        if width == 1:  # each cell is one window, so its count says all
            return spans.unionByName(cells.join(groups, "core", "left_semi").select(span(F.col("first") + length)))
        large = not groups.isEmpty()
        blocks = (cells.agg(F.sum(F.octet_length("data"))).first()[0] or 0) // BLOCK_BYTES + 1
        searched = (cells.join(groups, "core", "left_anti") if large else cells).withColumn("block", F.pmod("core", F.lit(blocks)))
        spans = spans.unionByName(searched.groupBy("block").applyInArrow(_search_block(length), "_row long, _text long, start long, end long"))
        if not large:
            return spans
        last = F.col("first") + F.octet_length("data") - length
        rest = cells.join(groups, "core", "left_semi").select(
            *KEYS, "data", F.col("first").alias("offset"), F.array(F.struct("first", last.alias("last"), "anchor")).alias("places"))


def _cut_out():
    """A function of a text and its spans, sorted by start, that gives the text without them."""

    def cut(data: bytes, spans: list[dict]) -> dict:
        kept, done, n = [], 0, 0
        for s in spans:
            if s["start"] > done or not n:
                kept.append(data[done:s["start"]])
                n += 1
            done = max(done, s["end"])
        kept = b"".join([*kept, data[done:]])
        return {"removed": len(data) - len(kept), "spans": n, "kept": kept}

    @F.arrow_udf("struct<removed:long,spans:long,kept:binary>")
    def cut_all(texts: pa.Array, spans: pa.Array) -> pa.Array:
        return pa.array([cut(t.as_py(), s.as_py() or []) for t, s in zip(texts, spans)],
                        pa.struct([("removed", pa.int64()), ("spans", pa.int64()), ("kept", pa.binary())]))

    return cut_all


def cut_repeated_text(docs: DataFrame, length: int = 400, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Every row of ``docs`` as ``key``, ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept``, its UTF-8 bytes without repeated ones.

    A byte goes if a string of ``length`` bytes that covers it also starts elsewhere in the
    table as given, so no copy stays. A cut may fall inside a character, hence binary ``kept``.
    A null text is an empty one; repeated rows are copies of each other; other columns are left out.
    """
    if length < 2 * GRAM:
        raise ValueError(f"length must be {2 * GRAM} or more")
    data = F.coalesce(F.col(text), F.lit("")).cast("binary")
    docs = materialize_by(docs.select(F.col(key), data.alias("_data"), F.xxhash64(key).alias("_row"), F.xxhash64(data).alias("_text")),
                          KEYS, "texts")
    spans = repeated_spans(docs.select(*KEYS, "_data"), length).distinct().groupBy(*KEYS).agg(
        F.array_sort(F.collect_list(F.struct("start", "end"))).alias("_spans"))  # no more than the text has windows
    joined = docs.join(materialize(spans, "spans"), KEYS, "left").withColumn("_cut", _cut_out()("_data", "_spans"))
    return joined.select(key, F.octet_length("_data").cast("long").alias("n_bytes"), F.col("_cut.removed").alias("n_removed"),
                         F.col("_cut.spans").alias("n_spans"), F.col("_cut.kept").alias("kept"))
