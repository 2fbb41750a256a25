"""Language identification from character n-grams.

A sparse multinomial logistic regression on TF-IDF weighted character pairs
and triples, hashed to a fixed number of slots. Document frequencies come from
all labelled training rows; the weights are learned from a bounded sample of
them, with follow-the-regularised-leader steps under an elastic-net penalty.
A temperature fitted on sampled rows that were not trained on turns scores
into calibrated probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spark_tabular.llm.tables import read_corpus

SLOTS = 1 << 16
SAMPLE_DOCS = 4_000
EPOCHS = 3
UNDETERMINED = "und"

_FACTORS = np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D], np.uint32)


def ngram_counts(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Slots of a whole text's character pairs and triples, and how often each occurs."""
    points = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "surrogatepass"), np.uint32)
    pairs = points[:-1] * _FACTORS[0] ^ points[1:] * _FACTORS[1]
    triples = (pairs[:-1] ^ (pairs[:-1] >> np.uint32(15))) * _FACTORS[2] ^ points[2:] * _FACTORS[0]
    grams = np.concatenate([pairs, triples])
    grams = (grams ^ (grams >> np.uint32(16))) * _FACTORS[1]
    counts = np.bincount(grams >> np.uint32(16), minlength=SLOTS)
    slots = np.flatnonzero(counts)
    return slots.astype(np.int32), counts[slots].astype(np.int32)


@dataclass
class LanguageModel:
    """Fitted weights: ``weights`` has a row per slot and a column per language."""

    languages: list[str]
    idf: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0

    def features(self, slots: np.ndarray, counts: np.ndarray) -> np.ndarray:
        values = (1 + np.log(counts)) * self.idf[slots]
        return values / max(np.sqrt(values @ values), 1e-12)

    def probabilities(self, slots: np.ndarray, counts: np.ndarray) -> np.ndarray:
        return softmax(self.features(slots, counts) @ self.weights[slots] / self.temperature)

    def predict(self, text: str | None) -> tuple[str, float]:
        if not self.languages or not text or not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0
        likely = self.probabilities(*ngram_counts(text))
        best = int(likely.argmax())
        return self.languages[best], float(likely[best])


def softmax(scores: np.ndarray) -> np.ndarray:
    e = np.exp(scores - scores.max())
    return e / e.sum()


def fit_ftrl(model: LanguageModel, rows: list[tuple[np.ndarray, np.ndarray, int]], rate=0.5, smoothing=1.0, l1=0.02, l2=0.01) -> None:
    """Set the model's weights by follow-the-regularised-leader passes over (slots, counts, language) rows."""
    z, n = np.zeros_like(model.weights), np.zeros_like(model.weights)

    def weights(slots: np.ndarray) -> np.ndarray:
        shrunk = np.sign(z[slots]) * np.maximum(np.abs(z[slots]) - l1, 0)
        return -shrunk / ((smoothing + np.sqrt(n[slots])) / rate + l2)

    prepared = [(slots, model.features(slots, counts), target) for slots, counts, target in rows]
    order = np.random.default_rng(7)
    for _ in range(EPOCHS):
        for i in order.permutation(len(prepared)):
            slots, values, target = prepared[i]
            w = weights(slots)
            error = softmax(values @ w)
            error[target] -= 1
            gradient = np.outer(values, error)
            squares = n[slots] + gradient**2
            z[slots] += gradient - (np.sqrt(squares) - np.sqrt(n[slots])) / rate * w
            n[slots] = squares
    model.weights = weights(np.arange(SLOTS))


def fit_temperature(model: LanguageModel, rows: list[tuple[np.ndarray, np.ndarray, int]]) -> float:
    """The divisor of the scores under which unseen rows are most likely."""
    if not rows:
        return 1.0
    scores = np.array([model.features(s, c) @ model.weights[s] for s, c, _ in rows])
    targets = np.array([t for _, _, t in rows])

    def loss(temperature: float) -> float:
        x = scores / temperature
        x = x - x.max(1, keepdims=True)
        return float((np.log(np.exp(x).sum(1)) - x[np.arange(len(x)), targets]).mean())

    return min(np.geomspace(0.05, 5, 60), key=loss)


def _document_frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    found = np.zeros(SLOTS, np.int64)
    for batch in batches:
        for text in batch.column(0):
            found[ngram_counts(text.as_py() or "")[0]] += 1
    slots = np.flatnonzero(found)
    yield pa.record_batch({"slot": pa.array(slots, pa.int32()), "n": pa.array(found[slots], pa.int64())})


def _sparse_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = [ngram_counts(text.as_py() or "") for text in batch.column(0)]
        yield pa.record_batch({
            "slots": pa.array([r[0] for r in rows], pa.list_(pa.int32())),
            "counts": pa.array([r[1] for r in rows], pa.list_(pa.int32())),
            "lang": batch.column(1), "spare": batch.column(2),
        })


def _arrays(lists: pa.ChunkedArray) -> Iterator[np.ndarray]:
    """Each list of numbers as a view of the column's memory."""
    for chunk in lists.chunks:
        values, ends = chunk.values.to_numpy(), chunk.offsets.to_numpy()
        yield from (values[i:j] for i, j in zip(ends[:-1], ends[1:], strict=True))


def fit_language_model(docs: DataFrame, train: Column, sample_docs: int = SAMPLE_DOCS) -> LanguageModel:
    """Learn from the rows of ``docs`` (doc_id, text, lang) that ``train`` selects and that have a language.

    Document frequencies cover all of those rows. The weights see about
    ``sample_docs`` of them, spread evenly over the languages; a fifth of the
    sample is spared for the temperature. Without labelled rows the model
    leaves every text undetermined.
    """
    labelled = docs.where(train & F.col("lang").isNotNull() & F.col("text").isNotNull())
    sizes = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    languages = sorted(sizes)
    total = sum(sizes.values())
    model = LanguageModel(languages, np.ones(SLOTS), np.zeros((SLOTS, len(languages))))
    if not languages:
        return model
    found = labelled.select("text").mapInArrow(_document_frequencies, "slot int, n long").groupBy("slot").agg(F.sum("n").alias("n")).toArrow()
    documents = np.zeros(SLOTS)
    documents[found["slot"].to_numpy()] = found["n"].to_numpy()
    model.idf = np.log((1 + total) / (1 + documents)) + 1

    draw = F.pmod(F.xxhash64("doc_id", F.lit(11)), F.lit(1_000_000)) / 1_000_000
    share = F.create_map(*[F.lit(x) for lang in languages for x in (lang, min(1.0, sample_docs / len(languages) / sizes[lang]))])
    sample = labelled.where(draw < share[F.col("lang")]).select("text", "lang", (F.pmod(F.xxhash64("doc_id", F.lit(12)), F.lit(5)) == 0).alias("spare"))
    # Arrow keeps the millions of slots and counts as plain numbers, not as an object each.
    drawn = sample.mapInArrow(_sparse_rows, "slots array<int>, counts array<int>, lang string, spare boolean").toArrow()
    lists = zip(_arrays(drawn["slots"]), _arrays(drawn["counts"]), drawn["lang"].to_pylist(), strict=True)
    rows = [(slots, counts, languages.index(lang)) for slots, counts, lang in lists]
    spare = drawn["spare"].to_pylist()
    fit_ftrl(model, [r for r, s in zip(rows, spare, strict=True) if not s] or rows)
    model.temperature = fit_temperature(model, [r for r, s in zip(rows, spare, strict=True) if s])
    return model


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and ``score`` (the probability of that language) to every row.

    Only the whole ``text`` is looked at. A text that is null or has no letter is
    ``und`` with score 0. Columns that already have these names are replaced.
    """
    docs = docs.drop("lang_pred", "score")
    at, shared = docs.columns.index("text"), docs.sparkSession.sparkContext.broadcast(model)
    names = [*docs.columns, "lang_pred", "score"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [shared.value.predict(text.as_py()) for text in batch.column(at)]
            added = [pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())]
            yield pa.record_batch([*batch.columns, *added], names=names)

    schema = docs.select("*", F.lit("").alias("lang_pred"), F.lit(0.0).alias("score")).schema
    for field in schema:
        field.nullable = True
    return docs.mapInArrow(run, schema)


def held_out(doc_id: str = "doc_id") -> Column:
    """A fixed fifth of the documents, told by their id, that is never learned from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 5 == 0, F.lit(False))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document, by a model fitted on the documents that are not held out."""
    docs = read_corpus(spark, folder, "documents")
    model = fit_language_model(docs, ~held_out())
    found = identify_languages(docs.select("doc_id", "text"), model)
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
