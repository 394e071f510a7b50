"""Scoring the quality of documents from the company that their words keep.

Every word has a fixed random index vector, a few ones and minus ones. A word's own vector
is the sum of the index vectors found around it in the whole corpus, which tasks add up
side by side and Spark merges. A document is the mean of its words' vectors. On these, a
network with one hidden layer is trained with a bounded sample of labelled documents, and
documents that training has not seen set the temperature that turns its output into a
probability.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from acctstrata.llm.storage import materialize

#: Words are hashed into so many rows of a table of vectors; row 0 is any word that repeats the one before it.
WORDS, DIMENSIONS = 1 << 14, 32
#: Ones and minus ones of an index vector, and how far apart words still count as neighbours.
ONES, WINDOW = 4, 2
#: About so many labelled documents train the network.
SAMPLE = 20_000
HIDDEN, EPOCHS, BATCH, RATE = 32, 30, 32, 0.05
#: Characters of a text that are read at once, and words whose row a task remembers.
PIECE, REMEMBERED = 1 << 20, 400_000

WORD = re.compile(r"\w+|[^\w\s]+")


def word_reader():
    """A function from a text to the table rows of its words and runs of signs, in order."""
    known: dict[str, int] = {}

    def row(word: str) -> int:
        found = 1 + zlib.crc32(word.encode("utf-8", "surrogatepass")) % (WORDS - 1)
        if len(known) < REMEMBERED and len(word) < 40:
            known[word] = found
        return found

    def read(text: str | None) -> np.ndarray:
        parts = [np.empty(0, np.int32)]
        for at in range(0, len(text or ""), PIECE):
            words = WORD.findall(text, at, at + PIECE)
            parts.append(np.fromiter((known.get(w) or row(w) for w in words), np.int32, len(words)))
        rows = np.concatenate(parts)
        rows[1:][rows[1:] == rows[:-1]] = 0
        return rows

    return read


def _neighbour_sums(rows: np.ndarray) -> np.ndarray:
    """For words in a row, with -1 between texts: the sums of their neighbours' index vectors."""
    places = np.random.default_rng(0).integers(0, DIMENSIONS, (WORDS, ONES))
    total = np.zeros(WORDS * DIMENSIONS, np.int64)
    for apart in range(1, WINDOW + 1):
        left, right = rows[:-apart].astype(np.int64), rows[apart:].astype(np.int64)
        inside = (left >= 0) & (right >= 0)
        left, right = left[inside], right[inside]
        for one in range(ONES):
            for word, neighbour in ((left, right), (right, left)):
                found = np.bincount(word * DIMENSIONS + places[neighbour, one], minlength=len(total))
                total += found if one % 2 else -found
    return total


def word_vectors(docs: DataFrame, text: str = "text") -> np.ndarray:
    """One vector of length 1 for every row of the word table, from all texts; 0 for rows without words."""
    names = [f"d{i}" for i in range(DIMENSIONS)]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        read, total, waiting, size = word_reader(), np.zeros(WORDS * DIMENSIONS, np.int64), [], 0
        gap = np.full(WINDOW, -1, np.int32)
        for content in (t for batch in batches for t in batch[0].to_pylist()):
            waiting += read(content), gap
            size += len(waiting[-2])
            if size > 1 << 20:
                total += _neighbour_sums(np.concatenate(waiting))
                waiting, size = [], 0
        total += _neighbour_sums(np.concatenate([gap, *waiting]))
        table = total.reshape(WORDS, DIMENSIONS)
        used = np.flatnonzero(table.any(axis=1))
        yield pa.RecordBatch.from_arrays([pa.array(used), *map(pa.array, table[used].T.copy())], ["word", *names])

    sums = docs.select(text).mapInArrow(count, "word long, " + ", ".join(f"{n} long" for n in names))
    found = sums.groupBy("word").agg(*[F.sum(n).cast("double").alias(n) for n in names]).toArrow()
    table = np.zeros((WORDS, DIMENSIONS), np.float32)
    if found.num_rows:
        vectors = np.column_stack([found[n].to_numpy() for n in names])
        table[found["word"].to_numpy()] = vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)
    return table


def pooled_documents(docs: DataFrame, table: np.ndarray, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id`` and ``vector``, the mean of its words' vectors, for every row; 0 without words."""
    def pool(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        read = word_reader()
        for batch in batches:
            means = np.zeros((batch.num_rows, DIMENSIONS), np.float32)
            for at, content in enumerate(batch["text"].to_pylist()):
                counts = np.bincount(read(content), minlength=1)
                used = np.flatnonzero(counts)
                if len(used):
                    means[at] = counts[used] @ table[used] / counts.sum()
            ends = pa.array(np.arange(0, means.size + 1, DIMENSIONS), pa.int32())
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.ListArray.from_arrays(ends, pa.array(means.ravel()))], ["doc_id", "vector"])

    chosen = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    return chosen.mapInArrow(pool, "doc_id long, vector array<float>")


def _chance(logits: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(logits, -500, 500)))


class QualityModel:
    """A network with one hidden layer over standardised document vectors, and a temperature."""

    def __init__(self, vectors: np.ndarray, labels: np.ndarray, seed: int = 42):
        """Train on four fifths of the documents and calibrate on the others."""
        random = np.random.default_rng(seed)
        self.mean, self.spread = vectors.mean(axis=0), vectors.std(axis=0) + 1e-6
        self.inner = random.normal(0, DIMENSIONS**-0.5, (DIMENSIONS, HIDDEN))
        self.outer, self.inner_bias, self.outer_bias = random.normal(0, HIDDEN**-0.5, HIDDEN), np.zeros(HIDDEN), 0.0
        self.temperature = 1.0
        held, used = np.split(random.permutation(len(labels)), [len(labels) // 5])
        inputs = (vectors - self.mean) / self.spread
        for _ in range(EPOCHS):
            for batch in np.array_split(random.permutation(used), max(1, len(used) // BATCH)):
                hidden = np.maximum(0, inputs[batch] @ self.inner + self.inner_bias)
                error = (_chance(hidden @ self.outer + self.outer_bias) - labels[batch]) / len(batch)
                back = np.outer(error, self.outer) * (hidden > 0)
                self.outer -= RATE * hidden.T @ error
                self.outer_bias -= RATE * error.sum()
                self.inner -= RATE * inputs[batch].T @ back
                self.inner_bias -= RATE * back.sum(axis=0)
        if len(held):
            logits = self.logits(vectors[held])

            def loss(temperature: float) -> float:
                right = np.where(labels[held] == 1, logits, -logits) / temperature
                return np.logaddexp(0, -right).mean()

            self.temperature = float(min(np.geomspace(0.2, 20, 80), key=loss))

    def logits(self, vectors: np.ndarray) -> np.ndarray:
        hidden = np.maximum(0, (vectors - self.mean) / self.spread @ self.inner + self.inner_bias)
        return hidden @ self.outer + self.outer_bias

    def chances(self, vectors: np.ndarray) -> np.ndarray:
        """The probability of label 1."""
        return _chance(self.logits(vectors) / self.temperature)


def score_quality(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text",
                  label: str = "quality", sample: int = SAMPLE) -> DataFrame:
    """``doc_id`` and ``score`` for every row of ``docs``: how likely a reader would label it 1.

    Word vectors come from all texts, the network from about ``sample`` of the documents
    that ``labels`` marks 0 or 1 (other labels are ignored). Only the text is judged, so
    repeated rows score alike; null and empty texts score as documents without words do.
    Without any labelled document every score is 0.5. Other columns are ignored, and an
    empty table gives no row.
    """
    pooled = materialize(pooled_documents(docs, word_vectors(docs, text), doc_id, text))
    marked = labels.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(label).cast("int").alias("label")).where("label in (0, 1)")
    known = pooled.join(marked, "doc_id")
    chosen = F.pmod(F.xxhash64("doc_id", F.lit("sample")), F.lit(1_000_000)) * (known.count() / 1e6) < sample
    rows = known.where(chosen).orderBy("doc_id", "label", "vector").toArrow()
    if not rows.num_rows:
        return pooled.select("doc_id", F.lit(0.5).alias("score"))
    vectors = rows["vector"].combine_chunks().flatten().to_numpy().reshape(-1, DIMENSIONS)
    model = QualityModel(vectors.astype(float), rows["label"].to_numpy())

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = batch["vector"].flatten().to_numpy().reshape(-1, DIMENSIONS)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(model.chances(vectors.astype(float)))], ["doc_id", "score"])

    return pooled.mapInArrow(score, "doc_id long, score double")
