"""Removing passages that an earlier document already has.

Equal windows of words must meet in one index shard without every window being
shipped. Each window is therefore named by the smallest hash among its shorter
word runs, which depends on the window's words alone, and consecutive windows
with one name form a segment. Only names that several different segments share need a
search: those segments are cut from the texts, equal ones once. Every shard builds a
compressed full-text index of its segments and streams them against it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spark_tabular.llm.fm_index import FMIndex
from spark_tabular.llm.tables import read_corpus, stored
from spark_tabular.llm.words import _RUN_BASE, _RUN_INVERSE, chunks, hash_runs, hash_words, mix, powers

WINDOW_WORDS = 50
NAME_WORDS = 24
MOST_WINDOWS = 32
SHARD_SEGMENTS = 8_000


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every ``width`` consecutive values."""
    span = 1
    while 2 * span <= width:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    rest = width - span
    return np.minimum(values[: len(values) - rest], values[rest:]) if rest else values


def segments(texts: list[bytes], window: int) -> dict[str, np.ndarray]:
    """Runs of windows with one name: text number, name, digest of the words, first window, window count."""
    words = hash_words(texts)
    empty = {k: np.zeros(0, np.int64) for k in ("text", "name", "digest", "start", "windows")}
    if len(words.hashes) < window:
        return empty
    names = sliding_minimum(hash_runs(words.hashes, min(NAME_WORDS, window)), window - min(NAME_WORDS, window) + 1)
    text = np.repeat(np.arange(len(texts)), np.diff(words.offsets))[: len(names)]
    whole = np.arange(len(names)) + window <= words.offsets[text + 1]
    at = np.flatnonzero(whole)
    if not len(at):
        return empty
    change = (np.diff(at) != 1) | (np.diff(names[at]) != 0) | (np.diff(text[at]) != 0)
    first = np.concatenate([[0], np.flatnonzero(change) + 1])
    # Long runs come from repetitive text; cut evenly, most of their parts are equal.
    runs = np.diff(np.concatenate([first, [len(at)]]))
    parts = -(-runs // MOST_WINDOWS)
    nth = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
    first = np.repeat(first, parts) + nth * MOST_WINDOWS
    count = np.diff(np.concatenate([first, [len(at)]]))
    begin = at[first]
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(words.hashes * powers(_RUN_BASE, len(words.hashes)), dtype=np.uint64)])
    digest = mix((total[begin + count + window - 1] - total[begin]) * powers(_RUN_INVERSE, len(words.hashes))[begin] + count.astype(np.uint64))
    return {"text": text[begin], "name": names[begin].view(np.int64), "digest": digest.view(np.int64),
            "start": begin - words.offsets[text[begin]], "windows": count}


def _segments(window: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            for first, texts in chunks(x.as_py() for x in batch.column(1)):
                found = segments(texts, window)
                yield pa.record_batch({
                    "doc_id": pa.array(ids[first + found["text"]], pa.int64()), "name": pa.array(found["name"]), "digest": pa.array(found["digest"]),
                    "start": pa.array(found["start"], pa.int32()), "windows": pa.array(found["windows"], pa.int32()),
                })
    return run


def _cut(window: int):
    """Words of the wanted segments of each document."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            wanted = batch.column(2)
            for first, texts in chunks(x.as_py() for x in batch.column(1)):
                words = hash_words(texts)
                rows = [
                    (batch.column(0)[first + i].as_py(), w["name"], w["digest"], words.hashes[a + w["start"] : a + w["start"] + w["windows"] + window - 1].view(np.int64))
                    for i, a in enumerate(words.offsets[:-1]) for w in wanted[first + i].as_py()
                ]
                yield pa.record_batch([pa.array([r[k] for r in rows], kind) for k, kind in enumerate((pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int64())))],
                                      names=["doc_id", "name", "digest", "words"])
    return run


def _search(window: int):
    def run(rows: pd.DataFrame) -> pd.DataFrame:
        indexed = rows[rows.indexed]
        if not len(indexed):
            return pd.DataFrame({"digest": [], "first": [], "last": []}, dtype="int64")
        index = FMIndex(list(indexed.words), indexed.doc_id.to_numpy(), int(rows.words.map(len).max()))
        found = index.repeated_windows(list(rows.words), rows.doc_id.to_numpy(), window)
        which, first, last = np.array(found, np.int64).reshape(-1, 3).T
        return pd.DataFrame({"digest": rows.digest.to_numpy()[which], "first": first, "last": last})
    return run


def repeated_spans(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Word spans that a smaller doc_id also has, for every document that has any.

    Returns doc_id and ``spans``, an array of (first word, word after the last).
    """
    found = stored(docs.mapInArrow(_segments(window), "doc_id long, name long, digest long, start int, windows int"), "segments")
    shared = found.groupBy("name").agg(F.min("doc_id").alias("a"), F.max("doc_id").alias("b")).where("a < b").select("name")
    found = stored(found.join(shared, "name", "left_semi"), "shared-segments")
    # Of equal segments only the first document's is searched: all later ones repeat it whole.
    earliest = found.groupBy("name", "digest").agg(F.min(F.struct("doc_id", "start", "windows")).alias("at"))
    earliest = stored(earliest, "distinct-segments")
    several = earliest.groupBy("name").agg(F.count("*").alias("n")).where("n > 1").select("name")
    wanted = earliest.join(several, "name", "left_semi").groupBy(F.col("at.doc_id").alias("doc_id")).agg(F.collect_list(F.struct("name", "digest", "at.start", "at.windows")).alias("wanted"))
    cut = stored(docs.join(wanted, "doc_id").select("doc_id", "text", "wanted").mapInArrow(_cut(window), "doc_id long, name long, digest long, words array<long>"), "cut-segments")

    # A name with more segments than a shard holds gets several shards, and its segments are streamed against each.
    sizes = cut.groupBy("name").agg(F.ceil(F.count("*") / SHARD_SEGMENTS).alias("parts"))
    shards = max(1, -(-cut.count() // SHARD_SEGMENTS))
    spread = cut.join(sizes, "name").select(
        "doc_id", "digest", "words", "parts", F.when(F.col("parts") > 1, F.col("name")).otherwise(F.pmod(F.xxhash64("name"), F.lit(shards))).alias("shard"),
        F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"),
    ).withColumn("indexed", F.pmod(F.xxhash64("digest"), "parts") == F.col("part"))
    runs = stored(spread.groupBy("shard", "part").applyInPandas(_search(window), "digest long, first int, last int"), "repeated-windows")
    runs = runs.groupBy("digest").agg(F.collect_list(F.struct("first", "last")).alias("runs"))

    firsts = earliest.select("digest", F.col("at.doc_id").alias("first_doc")).join(runs, "digest", "left")
    whole = F.array(F.struct(F.lit(0).alias("first"), (F.col("windows") - 1).alias("last")))
    spans = found.join(firsts, "digest").select("doc_id", "start", F.explode(F.when(F.col("doc_id") > F.col("first_doc"), whole).otherwise(F.col("runs"))).alias("run"))
    return spans.groupBy("doc_id").agg(F.collect_list(F.struct(
        (F.col("start") + F.col("run.first")).alias("a"), (F.col("start") + F.col("run.last") + window).alias("b"))).alias("spans"))


def keep_words(text: bytes, spans: list[tuple[int, int]]) -> tuple[int, int, bytes]:
    """Drop spans of words: word count, dropped words, and the text left, its stretches joined by one space."""
    words = hash_words([text])
    edges = np.zeros(len(words.starts) + 1, np.int64)
    for a, b in spans:
        edges[a] += 1
        edges[b] -= 1
    kept = np.cumsum(edges)[:-1] == 0
    turns = np.flatnonzero(np.diff(kept, prepend=False, append=False))
    stretches = [text[words.starts[a] : words.ends[b - 1]] for a, b in zip(turns[::2], turns[1::2], strict=True)]
    return len(kept), int((~kept).sum()), b" ".join(stretches)


def remove_repeated_passages(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Drop every word that lies in a window of ``window`` words which also starts in a document with a smaller doc_id.

    Windows are judged on the input, whatever else is dropped. Returns the
    input's columns, with ``text`` as it is left, and n_words, n_removed and
    kept_sha256 (of the words left, joined by single spaces). A text without
    repeated passages stays as it is; a null text stays null and has no words.
    Rows with a null doc_id are left alone; rows that share a doc_id are one
    document's and never repeat each other.
    """
    docs = docs.drop("n_words", "n_removed", "kept_sha256")
    spans = repeated_spans(docs.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), "text"), window)
    joined = docs.join(spans.withColumnRenamed("doc_id", "_doc"), F.col("doc_id") == F.col("_doc"), "left").drop("_doc")
    at, names = docs.columns.index("text"), [*docs.columns, "n_words", "n_removed", "kept_sha256"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, rows = [], []
            for text, spans in zip(batch.column(at), batch.column(batch.num_columns - 1), strict=True):
                text = text.as_py()
                data = (text or "").encode("utf-8", "surrogatepass")
                cut = spans.as_py()
                if cut:
                    n, removed, data = keep_words(data, [(s["a"], s["b"]) for s in cut])
                    text = data.decode("utf-8", "surrogatepass")
                words = data.split()
                rows.append((n if cut else len(words), removed if cut else 0, hashlib.sha256(b" ".join(words)).hexdigest()))
                texts.append(text)
            columns = list(batch.columns[:-1])
            columns[at] = pa.array(texts, columns[at].type)
            added = [pa.array([r[k] for r in rows], kind) for k, kind in enumerate((pa.int64(), pa.int64(), pa.string()))]
            yield pa.record_batch([*columns, *added], names=names)

    schema = docs.select("*", F.lit(0).cast("long").alias("n_words"), F.lit(0).cast("long").alias("n_removed"), F.lit("").alias("kept_sha256")).schema
    for field in schema:
        field.nullable = True
    return joined.mapInArrow(run, schema)


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document once passages of 50 words that an earlier one has are gone."""
    docs = read_corpus(spark, folder, "documents").select("doc_id", "text")
    return remove_repeated_passages(docs).select("doc_id", "n_words", "n_removed", "kept_sha256")
