"""Score texts with a hashed maximum-entropy language model.

The probability of a word is factored: that of its class given the words before it, times
that of the word within its class. Classes are word endings, which carry language and
grammar; the end of a text is a class of its own. The class is predicted by a softmax over
features of the context (the last word, the last two, and the second and third last alone),
which starts from the frequencies of the classes. Within a class a word's share comes from its
count in the training texts, with half a count for words never seen.

Every distinct context has weights of its own, for the classes that follow it in training, so
what the model knows of contexts grows with the corpus. The weights are a table in parts by
the contexts' hashes. Texts are cut into chunks; a chunk asks the parts for the weights of its
contexts, learns from its texts by gradient steps, and sends the weights back, where those of
all chunks are averaged by how often each met the context. Each chunk is used in one round.
Word counts are exact and cover all training texts. Frequent words are known to every task;
counts of all others are joined.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructType

from ledgerline.llm.hashed_words import Words, hashed_words, mix
from ledgerline.llm.storage import materialize

#: Classes (the last one is the end of a text), and learning rounds.
CLASSES, ROUNDS = 32, 3
#: Tokens in a gradient step, the size of a step, and training tokens for each part of the weights.
STEP_TOKENS, RATE, PART_TOKENS = 4_096, 0.15, 1 << 18
#: A word is frequent if it makes up this share of all tokens, so there are 200,000 at most.
FREQUENT = 1 / 200_000
#: Words counted in memory before counts are passed on.
COUNTED_WORDS = 4_000_000

END = np.uint64(0x5E0F7E87)
CONTEXTS = [(1,), (1, 2), (2,), (3,)]
WEIGHTS = "part long, contexts binary, weights binary"


@dataclass
class Tokens:
    """Words of several texts, an end after each: hashes, classes, and each text's first token."""

    hashes: np.ndarray
    classes: np.ndarray
    starts: np.ndarray

    @classmethod
    def of(cls, words: Words) -> Tokens:
        ends = words.starts[1:]
        classes = (words.endings.astype("uint32") * np.uint32(2654435761) >> np.uint32(16)) % np.uint32(CLASSES - 1)
        return cls(np.insert(words.hashes, ends, END), np.insert(classes.astype("uint8"), ends, CLASSES - 1),
                   words.starts + np.arange(len(words.starts)))

    @classmethod
    def stored(cls, chunk: dict) -> Tokens:
        return cls(*(np.frombuffer(chunk[name], kind) for name, kind in
                     (("hashes", "uint64"), ("classes", "uint8"), ("starts", "int64"))))

    def contexts(self) -> tuple[np.ndarray, np.ndarray]:
        """The distinct contexts in order, and for each kind the places of the tokens' contexts
        among them; contexts end where the text begins."""
        age = np.arange(len(self.hashes)) - np.repeat(self.starts[:-1], np.diff(self.starts))
        found = []
        for salt, distances in enumerate(CONTEXTS, 1):
            total = np.full(len(age), salt, "uint64")
            for d in distances:
                before = np.zeros(len(age), "uint64")
                before[d:] = self.hashes[:-d]
                total = mix(total * END + np.where(age >= d, before, np.uint64(0)))
            found.append(total)
        distinct, places = np.unique(np.concatenate(found), return_inverse=True)
        return distinct, places.reshape(len(CONTEXTS), -1)


def class_log_odds(weights: np.ndarray, features: np.ndarray, prior: np.ndarray) -> np.ndarray:
    """Natural logarithms of the class probabilities, one row for each token."""
    scores = weights[features[0]] + prior
    for f in features[1:]:
        scores += weights[f]
    scores -= scores.max(axis=1, keepdims=True)
    return scores - np.log(np.exp(scores).sum(axis=1, keepdims=True))


def learn(weights: np.ndarray, features: np.ndarray, classes: np.ndarray, prior: np.ndarray) -> None:
    """Gradient steps on the log loss; each weight's step shrinks with its past gradients.

    A context has weights for the classes that were seen after it.
    """
    squares, follows = np.ones_like(weights), weights != 0
    for f in features:
        follows[f, classes] = True
    for a in range(0, len(classes), STEP_TOKENS):
        now = features[:, a:a + STEP_TOKENS]
        error = np.exp(class_log_odds(weights, now, prior))
        error[np.arange(len(error)), classes[a:a + STEP_TOKENS]] -= 1
        for f in now:
            order = np.argsort(f, kind="stable")
            ids, first = np.unique(f[order], return_index=True)
            gradient = np.add.reduceat(error[order], first, axis=0) * follows[ids]
            squares[ids] += gradient**2
            weights[ids] -= RATE * gradient / np.sqrt(squares[ids])


def by_part(contexts: np.ndarray, parts: int) -> Iterator[tuple[int, slice]]:
    """The parts that hold the given contexts, which are in order, and where each one's are."""
    part = (contexts >> np.uint64(40)) * np.uint64(parts) >> np.uint64(24)
    found, first = np.unique(part, return_index=True)
    for p, a, b in zip(found, first, [*first[1:], len(part)]):
        yield int(p), slice(a, b)


def _joined(column: pa.ChunkedArray, kind: str) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), kind)


def packed(weights: np.ndarray) -> bytes:
    """Weights of some contexts, most of which are 0: which are not, then those."""
    weights = weights.astype("float16")
    return np.packbits(weights != 0, axis=1).tobytes() + weights[weights != 0].tobytes()


def unpacked(rows: pa.ChunkedArray, sizes: list[int]) -> np.ndarray:
    """The weights in ``rows``, each of which has those of so many contexts."""
    found, at = np.zeros((sum(sizes), CLASSES), "float16"), 0
    for row, n in zip(rows.to_pylist(), sizes, strict=True):
        bits = n * CLASSES // 8
        there = np.unpackbits(np.frombuffer(row, "uint8", bits)).astype(bool).reshape(n, CLASSES)
        found[at:at + n][there] = np.frombuffer(row[bits:], "float16")
        at += n
    return found


def _sizes(contexts: pa.ChunkedArray) -> list[int]:
    return [len(c) // 8 for c in contexts.to_pylist()]


def _answer(asked: pa.Table, known: pa.Table) -> pa.Table:
    """The weights that chunks ask a part for; those of contexts not learned yet are 0."""
    contexts = np.append(_joined(known["contexts"], "uint64"), np.uint64(2**64 - 1))
    weights = np.concatenate([unpacked(known["weights"], _sizes(known["contexts"])), np.zeros((1, CLASSES), "float16")])
    found = []
    for wanted in asked["contexts"].to_pylist():
        wanted = np.frombuffer(wanted, "uint64")
        at = np.searchsorted(contexts, wanted)
        found.append(packed(weights[np.where(contexts[at] == wanted, at, len(weights) - 1)]))
    return pa.table({"chunk": asked["chunk"], "part": asked["part"], "weights": pa.array(found, pa.binary())})


def _answers(chunks: DataFrame, weights: DataFrame, parts: int) -> DataFrame:
    """Rows (chunk, part, weights) with the weights of each chunk's contexts, in order."""

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in batch.to_pylist():
                contexts, _ = Tokens.stored(chunk).contexts()
                rows = [{"part": p, "chunk": chunk["chunk"], "contexts": contexts[at].tobytes()}
                        for p, at in by_part(contexts, parts)]
                yield pa.RecordBatch.from_pylist(rows, pa.schema(
                    {"part": pa.int64(), "chunk": pa.int64(), "contexts": pa.binary()}))

    asked = chunks.select("chunk", "hashes", "classes", "starts").mapInArrow(ask, "part long, chunk long, contexts binary")
    return (asked.groupBy("part").cogroup(weights.groupBy("part"))
            .applyInArrow(_answer, "chunk long, part long, weights binary"))


def _weights_of(contexts: np.ndarray, answers: pa.Table, parts: int) -> np.ndarray:
    """A chunk's weights for its ``contexts``; all are 0 before the first round."""
    if not len(answers):
        return np.zeros((len(contexts), CLASSES), "float32")
    sizes = [at.stop - at.start for _, at in by_part(contexts, parts)]
    return unpacked(answers.sort_by("part")["weights"], sizes).astype("float32")


def _train(chunks: DataFrame, weights: DataFrame, parts: int, prior: np.ndarray, first: bool) -> DataFrame:
    """The table of weights after learning from ``chunks`` in parallel."""

    def learned(chunk: pa.Table, answers: pa.Table) -> pa.Table:
        rows = []
        for row in chunk.to_pylist():
            tokens = Tokens.stored(row)
            contexts, features = tokens.contexts()
            own = _weights_of(contexts, answers, parts)
            learn(own, features, tokens.classes, prior)
            met = np.bincount(features.ravel(), minlength=len(contexts)).astype("uint32")
            rows += [{"part": p, "contexts": contexts[at].tobytes(), "met": met[at].tobytes(),
                      "weights": packed(own[at])} for p, at in by_part(contexts, parts)]
        return pa.Table.from_pylist(rows, pa.schema({"part": pa.int64(), "contexts": pa.binary(), "met": pa.binary(),
                                                     "weights": pa.binary()}))

    def average(new: pa.Table, old: pa.Table) -> pa.Table:
        part = (new if len(new) else old)["part"][0]
        contexts, place = np.unique(_joined(new["contexts"], "uint64"), return_inverse=True)
        met, total = _joined(new["met"], "uint32").astype("float32"), np.zeros((len(contexts), CLASSES), "float32")
        at = 0
        for i, n in enumerate(_sizes(new["contexts"])):  # a chunk has each context once
            total[place[at:at + n]] += unpacked(new["weights"].slice(i, 1), [n]) * met[at:at + n, None]
            at += n
        total /= np.bincount(place, met, len(contexts))[:, None]
        kept = _joined(old["contexts"], "uint64")
        stays = ~np.isin(kept, contexts)
        contexts = np.concatenate([contexts, kept[stays]])
        total = np.concatenate([total.astype("float16"), unpacked(old["weights"], _sizes(old["contexts"]))[stays]])
        order = np.argsort(contexts)
        return pa.table({"part": pa.array([part.as_py()], pa.int64()), "contexts": [contexts[order].tobytes()],
                         "weights": [packed(total[order])]})

    answers = _answers(chunks, weights, parts) if not first else chunks.sparkSession.createDataFrame(
        [], "chunk long, part long, weights binary")
    sent = (chunks.select("chunk", "hashes", "classes", "starts").groupBy("chunk").cogroup(answers.groupBy("chunk"))
            .applyInArrow(learned, "part long, contexts binary, met binary, weights binary"))
    return materialize(sent.groupBy("part").cogroup(weights.groupBy("part")).applyInArrow(average, WEIGHTS), "model-weights")


def _chunks(docs: DataFrame, training: Column, text: str, kept: list[str]) -> DataFrame:
    """The texts' tokens, many texts to a row, with the ``kept`` columns of each text in ``docs``."""
    docs = docs.select(F.struct(*kept, F.lit(0).cast("long").alias("_tokens")).alias("doc"),
                       F.coalesce(training, F.lit(False)).alias("training"), F.col(text).alias("text"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk = TaskContext.get().partitionId() << 32
        for batch in batches:
            for training in (True, False):
                rows, at = batch.filter(pc.equal(batch["training"], training)), 0
                for words in hashed_words(rows["text"]):
                    tokens, n = Tokens.of(words), len(words.starts) - 1
                    doc = rows["doc"].slice(at, n)
                    fields = [*doc.flatten()[:-1], pa.array(np.diff(tokens.starts))]
                    doc = pa.StructArray.from_arrays(fields, fields=list(doc.type))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([chunk]), pa.array([training]), *(pa.array([a.tobytes()], pa.binary()) for a in (
                            tokens.hashes, tokens.classes, tokens.starts.astype("int64"))),
                         pa.ListArray.from_arrays(pa.array([0, n], pa.int32()), doc)],
                        ["chunk", "training", "hashes", "classes", "starts", "docs"])
                    chunk, at = chunk + 1, at + n

    schema = (StructType().add("chunk", "long").add("training", "boolean").add("hashes", "binary").add("classes", "binary")
              .add("starts", "binary").add("docs", ArrayType(docs.schema["doc"].dataType)))
    return materialize(docs.mapInArrow(cut, schema), "text-chunks")


def count_words(chunks: DataFrame) -> DataFrame:
    """Rows (word, class, n): hash, class and number of each distinct word of the texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, held = [], 0

        def counted() -> pa.RecordBatch:
            words, first, n = np.unique(np.concatenate([p.hashes for p in parts]), return_index=True, return_counts=True)
            return pa.RecordBatch.from_pydict({"word": words.view("int64"), "class": np.concatenate(
                [p.classes for p in parts])[first].astype("int64"), "n": n})

        for batch in batches:
            for chunk in batch.to_pylist():
                parts.append(Tokens.stored(chunk))
                held += len(parts[-1].hashes)
                if held >= COUNTED_WORDS:
                    yield counted()
                    parts, held = [], 0
        if parts:
            yield counted()

    return (chunks.select("hashes", "classes", "starts").mapInArrow(count, "word long, class long, n long")
            .groupBy("word").agg(F.min("class").alias("class"), F.sum("n").alias("n")))


def score_texts(docs: DataFrame, training: Column, text: str = "text") -> DataFrame:
    """Learn from the rows where ``training`` holds and score all rows.

    Adds ``n_tokens`` (words and the end), ``n_known`` (tokens found in training),
    ``train_tokens``, ``base_score`` (log10 probability by word counts alone) and ``score``
    (by the model). A null text is an empty one, which is its end alone. Repeated rows are
    scored alike, and each counts in training. Without training rows every word is unseen
    and all classes are equally likely. The text itself is left out, and columns with these names
    are replaced.
    """
    added = ("n_tokens", "n_known", "train_tokens", "base_score", "score")
    kept = [c for c in docs.columns if c not in (*added, text, "_row", "_tokens")]
    chunks = _chunks(docs, training, text, kept)
    learning = chunks.where("training")
    counts = materialize(count_words(learning), "word-counts")
    total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    masses = np.full(CLASSES, 0.5)  # half a count for the unseen words of each class
    for row in counts.groupBy("class").agg(F.sum(F.col("n") + 0.5).alias("mass")).collect():
        masses[row["class"]] += row.mass
    prior = np.log(masses / masses.sum()).astype("float32")
    top = counts.where(F.col("n") >= total * FREQUENT).select("word", "n").toArrow()  # see FREQUENT for its bound
    words = np.asarray(top["word"]).view("uint64") if len(top) else np.zeros(1, "uint64")
    order = np.argsort(words)
    frequent = words[order], (np.asarray(top["n"]) if len(top) else np.zeros(1))[order]

    parts = 1 + total // PART_TOKENS
    weights = docs.sparkSession.createDataFrame([], WEIGHTS)
    for i in range(ROUNDS):
        own = F.pmod(F.xxhash64("chunk"), F.lit(ROUNDS)) == i
        weights = _train(learning.where(own), weights, parts, prior, first=i == 0)

    known = docs.sparkSession.sparkContext.broadcast(frequent)

    def score(chunk: pa.Table, answers: pa.Table) -> pa.Table:
        """Scores of texts as far as a task knows them, and the words whose counts it lacks."""
        words, counts = known.value
        tokens = Tokens.stored(chunk.select(["hashes", "classes", "starts"]).to_pylist()[0])
        contexts, features = tokens.contexts()
        own, context = _weights_of(contexts, answers, parts), np.empty(len(tokens.hashes))
        for a in range(0, len(context), STEP_TOKENS):
            classes = tokens.classes[a:a + STEP_TOKENS]
            context[a:a + STEP_TOKENS] = class_log_odds(own, features[:, a:a + STEP_TOKENS], prior)[np.arange(len(classes)), classes]
        context = context / np.log(10) - np.log10(masses)[tokens.classes]
        at = np.minimum(np.searchsorted(words, tokens.hashes), len(words) - 1)
        seen = words[at] == tokens.hashes
        logs = np.where(seen, np.log10(counts[at] + 0.5), 0.0)
        first = tokens.starts[:-1]
        rare = np.concatenate([[0], np.cumsum(~seen)])[tokens.starts]
        return pa.table({
            "doc": chunk["docs"].combine_chunks().flatten(), "context": np.add.reduceat(context, first),
            "logs": np.add.reduceat(logs, first),
            "rare": pa.ListArray.from_arrays(rare.astype("int32"), tokens.hashes[~seen].view("int64"))})

    schema = (StructType().add("doc", chunks.schema["docs"].dataType.elementType).add("context", "double")
              .add("logs", "double").add("rare", ArrayType(LongType())))
    partly = (chunks.drop("training").groupBy("chunk").cogroup(_answers(chunks, weights, parts).groupBy("chunk"))
              .applyInArrow(score, schema))
    scored = materialize(partly.withColumn("_row", F.monotonically_increasing_id()), "text-scores")
    rare = (scored.select("_row", F.explode("rare").alias("word")).join(counts.select("word", "n"), "word", "left")
            .groupBy("_row").agg(F.sum(F.log10(F.coalesce("n", F.lit(0)) + 0.5)).alias("_logs"),
                                 F.count(F.when(F.col("n").isNull(), 1)).alias("_unseen")))
    logs = F.col("logs") + F.coalesce("_logs", F.lit(0.0))
    n = F.col("doc._tokens")
    return scored.join(rare, "_row", "left").select(
        *(F.col("doc").getField(c).alias(c) for c in kept), n.alias("n_tokens"),
        (n - F.coalesce("_unseen", F.lit(0))).alias("n_known"), F.lit(total).cast("long").alias("train_tokens"),
        (logs - n * F.log10(F.lit(total + 0.5 * (distinct + 1)))).alias("base_score"),
        (logs + F.col("context")).alias("score"))
