"""Language identification from hashed subwords.

A text is the average of the embeddings of its letter bigrams and trigrams, which are
hashed into a fixed table; a linear softmax names the language. Both are trained by
stochastic gradient descent on a bounded sample of labelled passages. Labelled passages
that training has not seen then set the temperature that turns scores into
probabilities, and the probability below which a text is rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from acctstrata.llm.storage import materialize

UNKNOWN = "und"
BUCKETS, DIMENSIONS, EPOCHS, RATE = 1 << 15, 16, 5, 0.5
#: The sample: so many passages of each language, or fewer where all together would exceed the second
#: number (but never under 20), and letters of a passage.
PASSAGES, ALL_PASSAGES, PASSAGE = 1000, 200_000, 1000
#: The numbers of documents of so many languages are sent to every task.
FEW_LANGUAGES = 10_000


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """For every code point, its lower case if it is a letter, else 0."""
    lowered = np.zeros(0x110000, np.uint32)
    for point in range(0x110000):
        character = chr(point)
        if character.isalpha():
            lowered[point] = ord(character.lower()[0])
    return lowered


def subwords(text: str) -> np.ndarray:
    """Buckets of the letter bigrams and trigrams of a text; a word's ends count as letters."""
    letters = _letters()[np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)]
    if not letters.any():
        return np.empty(0, np.uint32)
    letters = np.concatenate(([0], letters, [0])).astype(np.uint32)
    a, b, c = letters[:-2], letters[1:-1], letters[2:]
    two = (a * np.uint32(0x9E3779B1) ^ b * np.uint32(0x85EBCA6B)) * np.uint32(0xC2B2AE35)
    three = (two ^ c * np.uint32(0x27D4EB2F)) * np.uint32(0x165667B1)
    inner = b != 0
    return np.concatenate((two[inner], three[inner])) >> np.uint32(32 - 15)


class LanguageModel:
    """Scores of every bucket for every language, a temperature and a rejection threshold."""

    def __init__(self, languages: list[str], table: np.ndarray, bias: np.ndarray):
        self.languages, self.table, self.bias = languages, table, bias
        self.temperature, self.threshold = 1.0, 0.0

    def logits(self, text: str | None) -> np.ndarray | None:
        """Unscaled scores of each language; None for a text without letters."""
        total, count = np.zeros(len(self.languages)), 0
        for at in range(0, len(text or ""), 1 << 20):
            buckets = subwords(text[at:at + (1 << 20)])
            total += self.table[buckets].sum(axis=0, dtype=float)
            count += len(buckets)
        return total / count + self.bias if count else None

    def predict(self, text: str | None) -> tuple[str, float, bool]:
        """The language, its probability, and whether it is sure enough to accept."""
        logits = self.logits(text)
        if logits is None or not self.languages:
            return UNKNOWN, 0.0, logits is not None
        chances = _softmax(logits / self.temperature)
        best = int(chances.argmax())
        return self.languages[best], float(chances[best]), bool(chances[best] >= self.threshold)


def _softmax(logits: np.ndarray) -> np.ndarray:
    powers = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return powers / powers.sum(axis=-1, keepdims=True)


def train(passages: list[tuple[str, str]], seed: int = 42) -> LanguageModel:
    """Fit a model to (text, language) pairs, a fifth of which calibrate it."""
    random = np.random.default_rng(seed)
    languages = sorted({language for _, language in passages})
    order = random.permutation(len(passages))
    held, used = np.split(order, [len(order) // 5])
    embeddings = random.normal(0, 0.1, (BUCKETS, DIMENSIONS)).astype(np.float32)
    weights, bias = np.zeros((DIMENSIONS, len(languages)), np.float32), np.zeros(len(languages), np.float32)
    samples = []
    for i in used:
        buckets, counts = np.unique(subwords(passages[i][0]), return_counts=True)
        if len(buckets):
            samples.append((buckets, (counts / counts.sum()).astype(np.float32), languages.index(passages[i][1])))
    steps = max(1, EPOCHS * len(samples))
    for epoch in range(EPOCHS):
        for number, i in enumerate(random.permutation(len(samples))):
            buckets, share, label = samples[i]
            rate = RATE * (1 - (epoch * len(samples) + number) / steps)
            mean = share @ embeddings[buckets]
            error = _softmax(mean @ weights + bias)
            error[label] -= 1
            pull = weights @ error
            weights -= rate * np.outer(mean, error)
            bias -= rate * 0.1 * error
            embeddings[buckets] -= rate * len(buckets) ** 0.5 * share[:, None] * pull
    model = LanguageModel(languages, embeddings @ weights, bias)
    _calibrate(model, [passages[i] for i in held])
    return model


def _calibrate(model: LanguageModel, passages: list[tuple[str, str]]) -> None:
    """Choose the likeliest temperature, and a threshold that hardly any right answer falls below."""
    scored = [(logits, model.languages.index(language)) for text, language in passages
              if (logits := model.logits(text)) is not None]
    if not scored:
        return
    logits, labels = np.array([s[0] for s in scored]), np.array([s[1] for s in scored])
    rows = np.arange(len(labels))

    def loss(temperature: float) -> float:
        return -np.log(_softmax(logits / temperature)[rows, labels] + 1e-12).mean()

    model.temperature = float(min(np.geomspace(0.05, 5, 60), key=loss))
    chances = _softmax(logits / model.temperature)
    right = chances.max(axis=1)[chances.argmax(axis=1) == labels]
    model.threshold = 0.6 * float(np.quantile(right, 0.001)) if len(right) else 0.0


def labelled_sample(docs: DataFrame, text: str, language: str, doc_id: str, passages: int = PASSAGES,
                    length: int = PASSAGE) -> list[tuple[str, str]]:
    """About ``passages`` passages of each language, from anywhere in its texts.

    Passages are cut out and chosen where their texts are read; only with more than
    ``FEW_LANGUAGES`` are they shuffled before the choice.
    """
    known = F.col(text).isNotNull() & F.col(language).isNotNull()
    chance = F.pmod(F.xxhash64(doc_id, F.lit("sample")), F.lit(1_000_000)) / 1e6
    at = F.pmod(F.xxhash64(doc_id, F.lit("place")), F.greatest(F.lit(1), F.length(text) - length)) + 1
    rows = docs.where(known).select(
        F.substring(F.col(text), at.cast("int"), F.lit(length)).alias("text"), F.col(language).alias("language"), chance.alias("chance"))
    counts = materialize(rows.groupBy("language").agg(F.count("*").alias("documents")))
    languages = counts.count()
    share = min(passages, max(20, ALL_PASSAGES // max(1, languages)))
    counts = F.broadcast(counts) if languages <= FEW_LANGUAGES else counts
    picked = rows.join(counts, "language").where(F.col("chance") * F.col("documents") <= 2 * share)
    rank = F.row_number().over(Window.partitionBy("language").orderBy("chance", "text"))
    kept = picked.withColumn("rank", rank).where(F.col("rank") <= share).orderBy("language", "rank")
    return [(r["text"], r["language"]) for r in kept.select("text", "language").collect()]


def identify_languages(docs: DataFrame, learn_from: DataFrame, doc_id: str = "doc_id", text: str = "text",
                       language: str = "lang") -> DataFrame:
    """``docs`` with ``_language``, ``_score`` (0 to 1) and ``_accepted`` added to every row.

    Only the text is judged. Null texts and texts without a letter are ``und`` with
    score 0 and are not accepted. If ``learn_from`` has no labelled text, nothing can be
    told apart: every text is ``und``, and those with a letter are accepted. Repeated rows are judged alike.
    """
    model = train(labelled_sample(learn_from, text, language, doc_id))
    names = docs.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [model.predict(t) for t in batch[names.index(text)].to_pylist()]
            added = [pa.array(c, t) for c, t in zip(list(zip(*found)) or [[], [], []], (pa.string(), pa.float64(), pa.bool_()))]
            yield pa.RecordBatch.from_arrays([*batch.columns, *added], [*names, "_language", "_score", "_accepted"])

    schema = StructType(list(docs.schema)).add("_language", "string").add("_score", "double").add("_accepted", "boolean")
    return docs.mapInArrow(run, schema)
