"""Packing tokenized documents into fixed-length training sequences.

Documents are cut into pieces of at most one sequence, and the pieces are
packed by hierarchical best fit: each group of pieces is packed on its own,
nearly full bins are final, and the underfull ones go on as items of fewer,
merged groups until one group is left or merging no longer saves a bin. Only
lengths travel; token ids stay in the task that made them.
"""

from __future__ import annotations

import os
import unicodedata
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer, normalizers

from spark_tabular.llm.tables import read_corpus, stored

SEQUENCE_TOKENS = 4096
END_OF_TEXT = 1
GROUP_ITEMS = 50_000
FULL_SHARE = 0.995
CACHED_WORDS = 500_000

PIECES = "doc_id long, copy long, piece int, start long, length long, ids_crc32 long"


class WordTokenizer:
    """Token ids of whole texts for a tokenizer that never joins words.

    White space always ends a token here, so a text's ids are its words' ids in
    a row. Each word is encoded once and then looked up, which is many times
    faster than encoding running text. Ids are kept as little-endian bytes.
    """

    loaded: dict[str, WordTokenizer] = {}

    def __init__(self, path: str):
        self.bare = Tokenizer.from_file(path)
        self.bare.normalizer = normalizers.Sequence([])
        vocabulary = self.bare.get_vocab()
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends_word[[i for t, i in vocabulary.items() if t.endswith("</w>")]] = True
        self.known: dict[str, bytes] = {}

    @classmethod
    def load(cls, path: str) -> WordTokenizer:
        if path not in cls.loaded:
            cls.loaded[path] = cls(path)
        return cls.loaded[path]

    def encode(self, text: str) -> bytes:
        # Lower case turns a capital sigma into another letter at a word's end; the tokenizer does not.
        words = unicodedata.normalize("NFC", text).replace("Σ", "σ").lower().encode("utf-8", "replace").split()
        if len(self.known) > CACHED_WORDS:
            self.known.clear()
        try:
            return b"".join(map(self.known.__getitem__, words))
        except KeyError:
            self._learn(set(words).difference(self.known))
            return b"".join(map(self.known.__getitem__, words))

    def _learn(self, new: set[bytes]) -> None:
        stems: dict[bytes, list[bytes]] = {}
        for word in new:
            stem = word[:-1] if word[-1:] in b".,;:!?" and len(word) > 1 else word
            if stem.decode().isalpha():
                stems.setdefault(stem, []).append(word)
            else:
                self.known[word] = self._ids(word.decode())
        missing = [s for s in stems if s not in self.known]
        if missing:
            # Words of letters only are one unit each, whose last token says that it ends a word.
            ids = np.array(self.bare.encode(b" ".join(missing).decode(), add_special_tokens=False).ids, "<u4")
            ends = np.flatnonzero(self.ends_word[ids]) + 1
            if len(ends) == len(missing):
                self.known.update(zip(missing, (x.tobytes() for x in np.split(ids, ends[:-1])), strict=True))
            else:
                self.known.update((s, self._ids(s.decode())) for s in missing)
        for stem, words in stems.items():
            for word in words:
                if word != stem:
                    mark = word[-1:]
                    if mark not in self.known:
                        self.known[mark] = self._ids(mark.decode())
                    self.known[word] = self.known[stem] + self.known[mark]

    def _ids(self, word: str) -> bytes:
        return np.array(self.bare.encode(word, add_special_tokens=False).ids, "<u4").tobytes()


def _pieces(path: str, most: int, end: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, last = WordTokenizer.load(path), np.array([end], "<u4").tobytes()
        for batch in batches:
            rows = []
            for doc_id, copy, text in zip(*(batch.column(i) for i in range(3)), strict=True):
                ids = tokenizer.encode(text.as_py() or "") + last
                for i, at in enumerate(range(0, len(ids), 4 * most)):
                    part = ids[at : at + 4 * most]
                    rows.append((doc_id.as_py(), copy.as_py(), i, at // 4, len(part) // 4, zlib.crc32(part)))
            names = [x.split()[0] for x in PIECES.split(", ")]
            kinds = [pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
            columns = list(zip(*rows, strict=True)) or [[]] * 6
            yield pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=names)
    return run


def best_fit(sizes: np.ndarray, capacity: int) -> np.ndarray:
    """Bin number of each item: largest items first, each into the fullest bin that still holds it."""
    bins = np.empty(len(sizes), np.int64)
    room: list[list[int]] = [[] for _ in range(capacity + 1)]
    open_rooms, n = 0, 0  # bit r is set while some bin has r tokens left
    for item in np.argsort(-sizes, kind="stable"):
        size = int(sizes[item])
        fitting = open_rooms >> size
        if fitting:
            left = size + (fitting & -fitting).bit_length() - 1
            at = room[left].pop()
            if not room[left]:
                open_rooms ^= 1 << left
        else:
            left, at, n = capacity, n, n + 1
        bins[item] = at
        if left > size:
            room[left - size].append(at)
            open_rooms |= 1 << (left - size)
    return bins


def _pack_group(capacity: int):
    def run(items: pd.DataFrame) -> pd.DataFrame:
        items = items.sort_values(["size", "item"], ascending=[False, True], ignore_index=True)
        items["bin"] = best_fit(items["size"].to_numpy(), capacity)
        items = items.sort_values("bin", kind="stable", ignore_index=True)
        bins = items.groupby("bin", sort=False)
        # A bin takes the smallest item's name, so reruns name bins alike.
        return pd.DataFrame({
            "item": items["item"], "size": items["size"], "bin": bins["item"].transform("min"),
            "at": bins["size"].cumsum() - items["size"], "total": bins["size"].transform("sum"),
        })
    return run


def pack_items(items: DataFrame, capacity: int, group_items: int = GROUP_ITEMS) -> DataFrame:
    """Place items (``item`` long, unique; ``size`` up to ``capacity``) in bins.

    Returns item, bin and offset. Groups hold about ``group_items`` items, so no
    task grows with the table.
    """
    placed, left, before = None, items.select("item", F.col("size").cast("long").alias("size")), None
    while True:
        left = stored(left, "underfull")
        n = left.count()
        groups = max(1, -(-n // group_items))
        packed = stored(
            left.groupBy(F.pmod(F.xxhash64("item", F.lit(before or 0)), F.lit(groups)).alias("part"))
            .applyInPandas(_pack_group(capacity), "item long, size long, bin long, at long, total long"), "packed",
        )
        step = packed.select("item", F.col("bin").alias("next"), "at")
        if placed is None:
            placed = step.select("item", F.col("next").alias("bin"), F.col("at").alias("offset"))
        else:
            moved = step.withColumnRenamed("item", "bin")
            placed = stored(placed.join(moved, "bin", "left").select(
                "item", F.coalesce("next", "bin").alias("bin"), (F.col("offset") + F.coalesce("at", F.lit(0))).alias("offset")), "placed")
        left = packed.where(F.col("total") < int(capacity * FULL_SHARE)).groupBy("bin").agg(F.first("total").alias("size")).withColumnRenamed("bin", "item")
        if groups == 1 or before is not None and n > 0.99 * before:
            return placed
        before = n


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Pack whole documents, each ended by one closing id, into sequences of ``capacity`` tokens.

    Reads ``doc_id`` and ``text``; other columns are ignored. ``tokenizer`` is
    the path of a word-level BPE file that every executor can read. Only
    documents longer than a sequence are cut. Returns a row per piece: doc_id,
    piece, start, length, ids_crc32, sequence_id, offset and ``copy``, which
    tells repeated rows of one doc_id apart. A null or empty text is its closing
    id alone.
    """
    copies = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.monotonically_increasing_id().alias("copy"), F.col("text").cast("string").alias("text"))
    pieces = stored(copies.mapInArrow(_pieces(tokenizer, capacity, END_OF_TEXT), PIECES).withColumn("item", F.monotonically_increasing_id()), "pieces")
    placed = pack_items(pieces.select("item", F.col("length").alias("size")), capacity)
    return pieces.join(placed, "item").select(
        "doc_id", "piece", "start", "length", "ids_crc32", F.col("bin").alias("sequence_id"), "offset", "copy")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 4096 tokens of the word-level BPE in TOKENIZER_DIR."""
    return pack_documents(read_corpus(spark, folder, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
