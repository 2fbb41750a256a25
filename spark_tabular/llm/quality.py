"""Quality rules for documents: fixed limits, and robust outliers among text statistics.

Every document gets a vector of transformed statistics. Within each language
and source, a minimum-covariance-determinant estimate finds the centre and
spread of the most concentrated half of the documents, by repeated
concentration steps that Spark runs as grouped sums over all rows. The fewer
documents a source has, the more its estimate leans on that of its language, and
a small language's spread on a likely one; no other language has a say.
Documents far from their centre by Mahalanobis distance are rejected.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spark_tabular.llm.tables import read_corpus, stored
from spark_tabular.llm.words import chunks, hash_runs, hash_words

LEAST_WORDS = 20
MOST_REPEATED_PERCENT = 30
REPEAT_WINDOW = 8
# Inner documents at which a group's own estimate weighs as much as what it leans on.
PRIOR_DOCS = 100
STEPS = 6
# Squared distance that one normal document in about ten million exceeds with five statistics.
CUT = 41.0
# Spread below which differences in a statistic are not held against a document.
LEAST_SPREAD = {"length": 1.0, "word_length": 0.06, "symbols": 0.02, "lines": 0.05, "repeats": 0.07}
# Spread that a language is likely to have, as long as few of its documents are known.
LIKELY_SPREAD = {"length": 1.5, "word_length": 0.3, "symbols": 0.05, "lines": 0.15, "repeats": 0.1}
STATISTICS = list(LEAST_SPREAD)
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

_SYMBOL = np.zeros(256, bool)
_SYMBOL[list(b"#*$%&|<>")] = True


def text_statistics(texts: list[bytes]) -> np.ndarray:
    """Columns of COUNTS for each text."""
    words = hash_words(texts)
    out = np.zeros((len(texts), len(COUNTS)), np.int64)
    out[:, 0] = np.diff(words.offsets)
    runs = hash_runs(words.hashes, REPEAT_WINDOW)
    for i, text in enumerate(texts):
        data = np.frombuffer(text, np.uint8)
        out[i, 1] = np.count_nonzero((data & 0xC0) != 0x80) - sum(text.count(c) for c in (b" ", b"\t", b"\n", b"\v", b"\f", b"\r"))
        out[i, 2] = np.count_nonzero(_SYMBOL[data])
        lines = [line for line in text.split(b"\n") if line and not line.isspace()]
        out[i, 3] = len(lines) - len(set(lines))
        a, b = words.offsets[i], words.offsets[i + 1]
        if b - a > REPEAT_WINDOW:
            _, which, times = np.unique(runs[a : b - REPEAT_WINDOW + 1], return_inverse=True, return_counts=True)
            at = np.flatnonzero(times[which] > 1)
            edges = np.zeros(b - a + 1, np.int64)
            edges[at] += 1
            edges[at + REPEAT_WINDOW] -= 1
            out[i, 4] = np.count_nonzero(np.cumsum(edges))
    return out


def _statistics(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, texts in chunks(x.as_py() for x in batch.column(3)):
            found = text_statistics(texts)
            yield pa.record_batch([*(batch.column(i)[first : first + len(texts)] for i in range(3)), *(pa.array(found[:, i]) for i in range(len(COUNTS)))],
                                  names=["doc_id", "lang", "source", *COUNTS])


def _vector() -> list[Column]:
    words = F.greatest("n_words", F.lit(1))
    return [x.alias(name) for name, x in zip(STATISTICS, (
        F.log1p("n_words"), F.log(F.greatest("word_chars", F.lit(1)) / words), F.sqrt(F.col("n_symbols") / F.greatest("word_chars", F.lit(1))),
        F.log1p("n_dup_lines") / 4, F.col("n_repeat_words") / words), strict=True)]


# Makes the spread of the inner half of normal data agree with that of all of it (five dimensions).
SCATTER = 1.9


def _moments(sums: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
    """Number, centre and covariance from a number, sums and products."""
    d = len(STATISTICS)
    centre = sums[1 : d + 1] / sums[0]
    return sums[0], centre, sums[d + 1 :].reshape(d, d) / sums[0] - np.outer(centre, centre)


def _leaning(own: np.ndarray, language: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Centre and inverse spread of a group, drawn towards its language's."""
    least, likely = (np.diag(np.square(list(s.values()))) for s in (LEAST_SPREAD, LIKELY_SPREAD))
    (n, centre, cov), (all_n, all_centre, all_cov) = _moments(own), _moments(language)
    known, all_known = n / (n + PRIOR_DOCS), all_n / (all_n + PRIOR_DOCS)
    all_cov = all_known * SCATTER * all_cov + (1 - all_known) * likely
    return known * centre + (1 - known) * all_centre, np.linalg.inv(known * SCATTER * cov + (1 - known) * all_cov + least)


def _parameters(df: DataFrame) -> DataFrame:
    """Centre and inverse spread of each group, one row per group."""
    totals = [F.count("*").cast("double"), *map(F.sum, STATISTICS), *[F.sum(F.col(a) * F.col(b)) for a in STATISTICS for b in STATISTICS]]
    names = [f"t{i}" for i in range(len(totals))]

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for groups in frames:
            found = [_leaning(np.array(own), np.array(language)) for own, language in zip(groups.own, groups.whole, strict=True)]
            yield pd.DataFrame({"g": groups.group, "centre": [c for c, _ in found], "inverse": [i.ravel() for _, i in found]})

    grouped = df.groupBy("group", "language").agg(*[t.alias(name) for t, name in zip(totals, names, strict=True)])
    languages = grouped.groupBy(F.col("language").alias("l")).agg(F.array(*map(F.sum, names)).alias("whole"))
    both = grouped.join(languages, F.col("language") == F.col("l")).select("group", F.array(*names).alias("own"), "whole")
    return both.mapInPandas(run, "g long, centre array<double>, inverse array<double>")


def _distance() -> Column:
    d = len(STATISTICS)
    gaps = [F.col(s) - F.col("centre")[i] for i, s in enumerate(STATISTICS)]
    return sum((gaps[i] * gaps[j] * F.col("inverse")[i * d + j] for i in range(d) for j in range(d)), F.lit(0.0))


def judge_quality(docs: DataFrame) -> DataFrame:
    """Statistics and verdict for every document.

    Reads doc_id, text, lang and source. ``base_failed`` marks texts of under 20
    words or with over 30% of their words in repeated 8-word runs; the others
    are kept unless they are outliers of their language and source, by one rule
    for groups of any size. A null lang or source is one of its own. A null text
    has no words.
    """
    counted = stored(docs.select("doc_id", "lang", "source", "text").mapInArrow(
        _statistics, docs.select("doc_id", "lang", "source").schema.simpleString()[7:-1].replace(":", " ").replace(",", ", ") + ", " + ", ".join(f"{c} long" for c in COUNTS)), "text-statistics")
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words"))
    counted = counted.withColumn("base_failed", failed)

    group, language = F.xxhash64(F.to_json(F.struct("lang", "source"))), F.xxhash64(F.to_json(F.struct("lang")))
    rows = stored(counted.select("doc_id", *COUNTS, "base_failed", group.alias("group"), language.alias("language"), *_vector()), "vectors")

    fit = rows.where(~F.col("base_failed"))
    # Start from the documents nearest to the medians, each statistic on its own.
    medians = fit.groupBy(F.col("group").alias("g")).agg(F.array(*[F.percentile_approx(s, 0.5, 1000) for s in STATISTICS]).alias("centre"))
    flat = [1 / s**2 if i == j else 0.0 for i, s in enumerate(LEAST_SPREAD.values()) for j in range(len(LEAST_SPREAD))]
    parameters = medians.withColumn("inverse", F.array(*map(F.lit, flat)))
    for _ in range(STEPS):
        far = fit.join(parameters, F.col("group") == F.col("g")).withColumn("d", _distance())
        inner = far.groupBy(F.col("group").alias("h")).agg(F.percentile_approx("d", 0.5, 1000).alias("half"))
        parameters = stored(_parameters(far.join(inner, F.col("group") == F.col("h")).where("d <= half")), "spreads")
    judged = rows.join(parameters, F.col("group") == F.col("g"), "left").withColumn("distance", F.when(~F.col("base_failed"), _distance()))
    return judged.select("doc_id", *COUNTS, "base_failed", F.coalesce(~F.col("base_failed") & (F.col("distance") <= CUT), F.lit(False)).alias("kept"), "distance")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality statistics and verdict for all documents."""
    return judge_quality(read_corpus(spark, folder, "documents"))
