"""SimHash fingerprints of documents, and finding fingerprints within a radius.

Every pair of neighbouring words votes on each of 128 bits by its hash, as
often as it occurs. Votes are counted two bits to a long, which no text can
overflow. Everything is built-in Spark SQL.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spark_tabular.llm.tables import read_corpus, stored

BITS = 128
# Near copies share this part of their votes; the radius is the distance that such texts have on average.
NEAR_LIKENESS = 0.95
RADIUS = round(math.acos(NEAR_LIKENESS) / math.pi * BITS)
DOCS_PER_RANGE = 2_000
MOST_RANGES = 4_096
FIELDS = 0x0000000100000001
SPACES = " \t\n\x0b\f\r"
SPACE_CLASS = r"\x20\x09-\x0D"


def simhash(texts: DataFrame, keys: list[str], text: str) -> DataFrame:
    """Fingerprint of every row's whole ``text``, as 32 hexadecimal digits.

    ``keys`` tell the rows apart. Equal texts have equal fingerprints. A text of
    one word votes with that word alone; one without words (or null) gets zeros.
    """
    words = texts.select(*keys, F.split(F.trim(F.coalesce(F.col(text), F.lit("")), F.lit(SPACES)), f"[{SPACE_CLASS}]+").alias("word"))
    # The last word of several has no partner and no vote.
    pairs = words.select(*keys, F.size("word").alias("n"), F.explode(F.arrays_zip("word", F.slice("word", 2, 1 << 30).alias("next"))).alias("pair"))
    voting = (F.col("pair.next").isNotNull() | (F.col("n") == 1)) & (F.col("pair.word") != "")
    hashed = pairs.select(*keys, voting.alias("votes"), F.xxhash64("pair.word", "pair.next").alias("h0")).withColumn("h1", F.xxhash64("h0"))
    hashed = hashed.select(*keys, F.col("votes").cast("long").alias("votes"), *[F.when(F.col("votes"), F.col(h)).otherwise(0).alias(h) for h in ("h0", "h1")])
    fields = [F.sum(F.shiftrightunsigned(h, i).bitwiseAND(F.lit(FIELDS))).alias(f"{h}_{i}") for h in ("h0", "h1") for i in range(32)]
    counted = hashed.groupBy(*keys).agg(F.sum("votes").alias("votes"), *fields)
    ones = [F.shiftrightunsigned(f"{h}_{i}", 32 * k).bitwiseAND(F.lit(0xFFFFFFFF)) for h in ("h0", "h1") for k in range(2) for i in range(32)]
    bits = F.array_join(F.transform(F.array(*ones), lambda n: F.when(2 * n > F.col("votes"), "1").otherwise("0")), "")
    digits = F.concat(*[F.lpad(F.conv(F.substring("bits", 1 + 32 * i, 32), 2, 16), 8, "0") for i in range(BITS // 32)])
    return counted.select(*keys, bits.alias("bits")).select(*keys, F.lower(digits).alias("fingerprint"))


def _long(fingerprint: str | Column, part: int) -> Column:
    return F.conv(F.substring(fingerprint, 1 + 8 * part, 8), 16, 10).cast("long")


def distance(a: str, b: str) -> Column:
    """Number of bits in which two fingerprints differ."""
    return sum((F.bit_count(_long(a, i).bitwiseXOR(_long(b, i))) for i in range(BITS // 32)), F.lit(0))


def likeness(a: str, b: str) -> Column:
    """Share of the votes that two texts have in common, as their fingerprints tell it: the cosine, from 0 to 1."""
    return F.greatest(F.lit(0.0), F.cos(distance(a, b) * (3.141592653589793 / BITS)))


def within_radius(queries: DataFrame, fingerprints: DataFrame, radius: int = RADIUS) -> DataFrame:
    """All pairs of a query and a fingerprint that differ in at most ``radius`` bits.

    Both tables have a ``fingerprint`` column of distinct values. The bits are
    dealt over so many blocks that in one of them at most one bit differs.
    Fingerprints are keyed by each block as it is, queries also by each block
    with one bit turned. A pair counts in the first such block only. Returns
    query, fingerprint and bits.
    """
    blocks = radius // 2 + 1
    cuts = [round(i * BITS / blocks) for i in range(blocks + 1)]
    words = range(BITS // 32)

    def turned(part: Column, size: int) -> Column:
        return F.transform(F.sequence(F.lit(1), F.lit(size)), lambda i: F.concat(
            F.substring(part, F.lit(1), i - 1), F.translate(F.substring(part, i, F.lit(1)), "01", "10"), F.substring(part, i + 1, F.lit(size))))

    def keyed(df: DataFrame, name: str, probes: bool) -> DataFrame:
        bits = F.concat(*[F.lpad(F.conv(F.substring("fingerprint", 1 + 8 * i, 8), 16, 2), 32, "0") for i in words])
        df = df.select(*[_long("fingerprint", i).alias(f"{name}{i}") for i in words], bits.alias("bits"))

        def block_keys(n: int) -> Column:
            size = cuts[n + 1] - cuts[n]
            part = F.substring("bits", cuts[n] + 1, size)
            values = F.concat(F.array(part), turned(part, size)) if probes else F.array(part)
            return F.transform(values, lambda v: F.struct(F.lit(n).alias("block"), F.xxhash64(F.lit(n), v).alias("key")))

        return df.select(*[f"{name}{i}" for i in words], F.explode(F.concat(*map(block_keys, range(blocks)))).alias("at")).select(
            *[f"{name}{i}" for i in words], F.col("at.key").alias(f"{name}_key"), *([F.col("at.block").alias("block")] if probes else []))

    def differing(first: int, end: int) -> Column:
        """Differing bits from one bit position to before another."""
        counts = []
        for i in words:
            a, b = max(first, 32 * i), min(end, 32 * i + 32)
            if a < b:
                mask = (1 << 32 * i + 32 - a) - (1 << 32 * i + 32 - b)
                counts.append(F.bit_count(F.col(f"q{i}").bitwiseXOR(F.col(f"f{i}")).bitwiseAND(F.lit(mask).cast("long"))))
        return sum(counts[1:], counts[0])

    near = (F.col("q_key") == F.col("f_key")) & (differing(0, BITS) <= radius)
    for n, (a, b) in enumerate(zip(cuts, cuts[1:], strict=False)):
        near &= F.when(F.col("block") == n, differing(a, b) <= 1).when(F.col("block") > n, differing(a, b) > 1).otherwise(True)
    pairs = keyed(queries, "q", True).join(keyed(fingerprints, "f", False), near)
    query, found = (F.concat(*[F.lpad(F.lower(F.hex(f"{name}{i}")), 8, "0") for i in words]) for name in "qf")
    return pairs.select(query.alias("query"), found.alias("fingerprint"), differing(0, BITS).alias("bits"))


def with_next(docs: DataFrame, columns: list[str]) -> DataFrame:
    """Add ``next``, the named columns of the row with the next larger doc_id; the last row gets the first one's.

    Rows are cut into ranges of doc_id by approximate quantiles, and each range
    also gets the first row of the following one, so no task sees the whole
    table.
    """
    n = docs.count()
    ranges = min(MOST_RANGES, n // DOCS_PER_RANGE)
    cuts = docs.select(F.percentile_approx("doc_id", [i / (ranges + 1) for i in range(1, ranges + 1)], 10_000)).first()[0] if ranges else []
    cuts = sorted(set(cuts or []))
    known = F.array(*[F.lit(c).cast("long") for c in cuts]) if cuts else F.array().cast("array<long>")
    held = docs.select("doc_id", F.struct(*columns).alias("row"), F.size(F.filter(known, lambda c: c < F.col("doc_id"))).alias("range"))
    firsts = held.groupBy("range").agg(F.min("doc_id").alias("doc_id"))
    before = F.lag("range").over(Window.orderBy("range"))  # one row per range
    last = F.max("range").over(Window.partitionBy(F.lit(0)))
    heads = firsts.select("doc_id", F.coalesce(before, last).alias("range"))
    # There is one head a range, at most MOST_RANGES + 1, so texts need no shuffle to find them.
    extra = held.drop("range").join(F.broadcast(heads), "doc_id").select("doc_id", "row", "range", F.lit(True).alias("head"))
    both = held.withColumn("head", F.lit(False)).unionByName(extra)
    order = Window.partitionBy("range").orderBy("head", "doc_id")
    single = both.withColumn("before", F.lag(F.struct("head", "doc_id")).over(order)).where(~F.col("before").eqNullSafe(F.struct("head", "doc_id")))
    return single.withColumn("next", F.lead("row").over(order)).where(~F.col("head")).select("doc_id", "row.*", "next")


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """Fingerprint every document and a half-edited version of it, and tell how alike they are.

    The edited text keeps the first half and ends with as many characters of the
    next document. Reads doc_id and text (null: empty); other columns are
    ignored, as are rows without a doc_id. Of rows with one doc_id one is used.
    For every hundredth document, ``near_documents`` counts the other documents
    whose fingerprint lies within the radius; it is null for the rest.
    """
    docs = docs.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    docs = docs.withColumn("id", F.col("doc_id"))
    paired = with_next(docs, ["text", "id"])
    half = F.floor(F.length("text") / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), F.length("text") - half), F.substring(F.col("next.text"), F.lit(1), half))
    texts = paired.select("doc_id", F.col("next.id").alias("next_id"), "text", edited.alias("edited"))
    facts = texts.select("doc_id", "next_id", F.length("text").cast("long").alias("n_chars"), F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"))
    both = texts.select("doc_id", F.explode(F.array(F.struct(F.lit(False).alias("edited"), "text"), F.struct(F.lit(True).alias("edited"), F.col("edited").alias("text")))).alias("v"))
    prints = simhash(both.select("doc_id", "v.edited", "v.text"), ["doc_id", "edited"], "text")
    prints = prints.groupBy("doc_id").agg(F.max(F.when(~F.col("edited"), F.col("fingerprint"))).alias("fingerprint"), F.max(F.when(F.col("edited"), F.col("fingerprint"))).alias("edited_fingerprint"))
    found = stored(facts.join(prints, "doc_id"), "fingerprints")

    classes = found.groupBy("fingerprint").agg(F.count("*").alias("n"))
    queries = found.where("doc_id % 100 = 0").select("fingerprint").distinct()
    near = within_radius(queries, classes.select("fingerprint")).join(classes, "fingerprint").groupBy(F.col("query").alias("q")).agg((F.sum("n") - 1).alias("near"))
    following = found.select(F.col("doc_id").alias("next_id"), F.col("fingerprint").alias("next_fingerprint"))
    return found.join(following, "next_id", "left").join(near, F.col("fingerprint") == F.col("q"), "left").select(
        "doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint",
        likeness("fingerprint", "edited_fingerprint").alias("near_edited"), likeness("fingerprint", "next_fingerprint").alias("near_next"),
        F.when(F.col("doc_id") % 100 == 0, F.col("near")).alias("near_documents"))


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of all documents and of their half-edited texts."""
    return fingerprint_documents(read_corpus(spark, folder, "documents"))
