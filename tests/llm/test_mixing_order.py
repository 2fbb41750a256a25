"""The order in which a mix takes documents, against a plain calculation."""

import math
from collections import defaultdict

from pyspark.sql import functions as F

from spark_tabular.llm.mixing import mix_sources


def test_samples_equal_a_plain_pareto_order(spark):
    sizes = [(i * 7919) % 400 for i in range(9_000)]
    docs = spark.range(9_000, numPartitions=5).select(
        F.col("id").alias("doc_id"), F.when(F.col("id") % 3 == 0, "a").when(F.col("id") % 3 == 1, "b").alias("source"),
        F.repeat(F.lit("w "), (F.col("id") * 7919 % 400).cast("int")).alias("text"))
    rows = mix_sources(docs).withColumn("random", (F.pmod(F.xxhash64("doc_id", F.lit(17)), F.lit(1 << 52)) + 0.5) / float(1 << 52)).collect()
    assert sorted(r.doc_id for r in rows) == list(range(9_000)) and all(r.size == sizes[r.doc_id] for r in rows)
    groups = defaultdict(list)
    for row in rows:
        groups[row.source].append(row)
    partly = 0
    for group in groups.values():
        size, target = group[0].source_size, group[0].target
        copies = math.floor(target / size)
        share, pulled = target / size - copies, sum(r.size * round(math.sqrt(r.size) * 1000) for r in group)

        def rank(r, share=share, size=size, pulled=pulled):
            chance = max(1e-9, min(1 - 1e-9, share * size * round(math.sqrt(r.size) * 1000) / pulled))
            return r.random / (1 - r.random) / (chance / (1 - chance))

        left = math.floor(target + 0.5) - copies * size
        for r in sorted(group, key=rank):
            part = min(r.size, max(left, 0))
            assert r.taken == copies * r.size + part
            left -= part
        assert sum(r.taken for r in group) == math.floor(target + 0.5)
        # Long documents are sampled more often than short ones.
        often = [sum(r.taken - copies * r.size for r in group if test(r.size)) / sum(r.size for r in group if test(r.size)) for test in (lambda n: n > 200, lambda n: n <= 200)]
        partly += 0 < share and often[0] > often[1]
    assert partly >= 2
