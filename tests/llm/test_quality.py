"""Quality verdicts must not depend on how many documents a language has."""

import random

from spark_tabular.llm.quality import judge_quality


def made_up_documents(n, letters, lengths, seed):
    """Invented clean prose of one language: words of its own letters and lengths."""
    draw = random.Random(seed)
    vocabulary = ["".join(draw.choices(letters, k=draw.choice(lengths))) for _ in range(700)]
    return [" ".join(draw.choices(vocabulary, k=draw.randint(60, 400))) for _ in range(n)]


def test_small_languages_keep_their_clean_documents(spark):
    common = made_up_documents(400, "abcdefghijk", [2, 4, 5, 6, 8], 1)
    dense = made_up_documents(250, "的一是不了人我在有他", [12, 15, 18, 22, 30], 2)  # no spaces within a clause
    junk = ["#$% <|> ***& %%$ " * 3 + t[:150] for t in common[:3]]
    for n in (1, 12, 50, 250):
        rows = [("en", "web", t) for t in common] + [("zh", "news", t) for t in dense[:n]] + [("en", "rare", t) for t in common[:2]]
        rows += [("en", "web", t) for t in junk]
        docs = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "doc_id long, lang string, source string, text string")
        kept = {r["doc_id"]: r["kept"] for r in judge_quality(docs).collect()}
        clean = len(rows) - len(junk)
        assert all(kept[i] for i in range(clean)), n
        assert not any(kept[i] for i in range(clean, len(rows))), n
