"""Corpus operators against brute force, exact round trips and held-out labels, on small rows with odd ones among them."""

import hashlib
import json
import os
import random
import re
import tracemalloc
import zlib
from functools import reduce

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from spark_tabular.llm.fingerprints import distance, fingerprint_documents, within_radius
from spark_tabular.llm.language import fit_language_model, held_out, identify_languages
from spark_tabular.llm.licenses import scan_licenses
from spark_tabular.llm.mixing import mix_sources, mixed_documents
from spark_tabular.llm.near_duplicates import near_duplicates
from spark_tabular.llm.packing import best_fit, pack_documents
from spark_tabular.llm.page_text import extract_text, merged, page_tree
from spark_tabular.llm.quality import judge_quality
from spark_tabular.llm.repeated_passages import remove_repeated_passages
from spark_tabular.llm.token_rollup import TokenRollup

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, bands string, score double"


def made_up_texts():
    """Invented words: unique texts, copies, edited copies, shared passages and odd cases."""
    draw = random.Random(5)
    vocabulary = ["".join(draw.choices("abcdefgh", k=draw.randint(2, 7))) for _ in range(900)]
    texts = [" ".join(draw.choices(vocabulary, k=draw.randint(60, 260))) for _ in range(40)]
    passage = " ".join(draw.choices(vocabulary, k=70))
    for i in range(6):
        words = texts[i].split()
        words[len(words) // 2] = "edited"
        texts += [" ".join(words), texts[i], f"{texts[i + 10]}\n{passage}\n{texts[i + 20]}"]
    return [*texts, None, "", " \n\t", "one", "One", "two words", "same " * 400, "é ü x\u0085y", "Z" * 30_000, texts[0].upper(), None]


@pytest.fixture(scope="module")
def texts():
    return made_up_texts()


@pytest.fixture(scope="module")
def docs(spark, texts):
    # The last two columns only test that names used inside the operators may clash.
    rows = [(3 * i + 1, t, ["en", "de", None][i % 3], ["a", "a", "b", None][i % 4], "x", 1.0) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def shingles(text):
    words = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in WORD.findall(text or "")]
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_near_duplicates_match_brute_force(docs, texts):
    ids, sets = [3 * i + 1 for i in range(len(texts))], [shingles(t) for t in texts]
    group = list(range(len(ids)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and 100 * len(a & sets[j]) >= 85 * len(a | sets[j]):
                group = [min(group[i], group[j]) if g in (group[i], group[j]) else g for g in group]
    found = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates(docs, 85).collect()}
    assert found == {d: (len(s), ids[g], ids[g] == d) for d, s, g in zip(ids, sets, group, strict=True)}


def test_repeated_passages_match_brute_force(docs, texts):
    seen, want = {}, {}
    for i, text in enumerate(texts):
        words = WORD.findall(text or "")
        gone = set()
        for k in range(len(words) - 49):
            if seen.setdefault(tuple(words[k : k + 50]), i) < i:
                gone.update(range(k, k + 50))
        kept = " ".join(w for k, w in enumerate(words) if k not in gone)
        want[3 * i + 1] = (len(words), len(gone), hashlib.sha256(kept.encode()).hexdigest())
    rows = remove_repeated_passages(docs).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept_sha256) for r in rows} == want
    assert all(r.text == texts[(r.doc_id - 1) // 3] for r in rows if not r.n_removed)


def test_fingerprints_tell_edits_from_other_texts(docs, texts):
    rows = {r.doc_id: r for r in fingerprint_documents(docs).collect()}
    assert len(rows) == len(texts)
    filled = [t or "" for t in texts]
    by_text = {}
    for i, (text, after) in enumerate(zip(filled, filled[1:] + filled[:1], strict=True)):
        row, half = rows[3 * i + 1], len(text) // 2
        assert row.n_chars == len(text)
        assert row.edited_sha256 == hashlib.sha256((text[: len(text) - half] + after[:half]).encode()).hexdigest()
        assert by_text.setdefault(text, row.fingerprint) == row.fingerprint
    assert np.mean([rows[3 * i + 1].near_edited > rows[3 * i + 1].near_next for i in range(39)]) > 0.95


def test_all_fingerprints_within_the_radius_are_found(spark):
    draw = random.Random(3)
    start = [draw.getrandbits(128) for _ in range(12)]
    values = sorted({v ^ sum(1 << b for b in draw.sample(range(128), n)) for v in start for n in (0, 1, 2, 3, 4, 6)})
    prints = spark.createDataFrame([(f"{v:032x}",) for v in values], "fingerprint string")
    found = {(r.query, r.fingerprint) for r in within_radius(prints, prints, 3).collect()}
    assert found == {(f"{a:032x}", f"{b:032x}") for a in values for b in values if (a ^ b).bit_count() <= 3}
    assert prints.select(distance("fingerprint", "fingerprint").alias("d")).agg(F.max("d")).first()[0] == 0


def test_copies_with_a_changed_word_are_near(spark):
    # Invented words; every second text is the one before it with one word changed.
    draw = random.Random(4)
    rows = []
    for i in range(60):
        words = ["".join(draw.choices("abcdefgh", k=5)) for _ in range(250)]
        rows.append((100 * i, " ".join(words)))
        words[draw.randrange(250)] = "changed"
        rows.append((100 * i + 1, " ".join(words)))
    found = fingerprint_documents(spark.createDataFrame(rows, "doc_id long, text string")).where("doc_id % 100 = 0").collect()
    assert np.mean([r.near_documents == 1 for r in found]) > 0.95


def test_pairs_at_every_distance_are_found_once(spark):
    draw = random.Random(6)
    start = [draw.getrandbits(128) for _ in range(12)]
    values = sorted({v ^ sum(1 << b for b in draw.sample(range(128), n)) for v in start for n in range(0, 20)})
    prints = spark.createDataFrame([(f"{v:032x}",) for v in values], "fingerprint string")
    found = sorted(tuple(r) for r in within_radius(prints, prints).collect())
    assert found == [(f"{a:032x}", f"{b:032x}", (a ^ b).bit_count()) for a in values for b in values if (a ^ b).bit_count() <= 13]


def test_packing_keeps_every_token_once(docs, texts, tokenizer):
    own, pieces = Tokenizer.from_file(tokenizer), {}
    for r in pack_documents(docs, tokenizer, capacity=512).collect():
        pieces.setdefault(r.doc_id, []).append(r)
    for i, text in enumerate(texts):
        ids = [*own.encode(text or "", add_special_tokens=False).ids, 1]
        parts = sorted(pieces[3 * i + 1], key=lambda r: r.piece)
        assert [(r.start, r.length, r.ids_crc32) for r in parts] == [
            (a, len(ids[a : a + 512]), zlib.crc32(np.array(ids[a : a + 512], "<u4").tobytes())) for a in range(0, len(ids), 512)]
    sequences = {}
    for r in (x for p in pieces.values() for x in p):
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for held in sequences.values():
        end = 0
        for offset, length in sorted(held):
            assert offset == end
            end += length
        assert end <= 512


def test_best_fit_takes_the_fullest_bin():
    assert best_fit(np.array([6, 5, 4, 3, 2]), 10).tolist() == [0, 1, 0, 1, 1]


def test_mix_meets_targets_and_repeats(docs, texts):
    rows = mix_sources(docs).collect()
    sizes = {3 * i + 1: len(WORD.findall(t or "")) for i, t in enumerate(texts)}
    assert {r.doc_id: r["size"] for r in rows} == sizes
    by_source = {}
    for r in rows:
        assert 0 <= r.taken <= 3 * r["size"]
        by_source.setdefault(r.source, [r.target, 0, r.source_size])[1] += r.taken
    assert all(abs(target - taken) <= 1 and target <= 3 * size for target, taken, size in by_source.values())
    assert sum(x[0] for x in by_source.values()) == pytest.approx(sum(sizes.values()))
    assert sorted(map(tuple, mix_sources(docs.repartition(7)).collect()), key=str) == sorted(map(tuple, rows), key=str)
    words = sum(len(WORD.findall(r.text)) for r in mixed_documents(docs).collect())
    assert words == sum(r.taken for r in rows)


def test_languages_of_held_out_documents(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")
    model = fit_language_model(docs, ~held_out(), sample_docs=400)
    found = identify_languages(docs.where(held_out()), model).where("lang is not null")
    assert found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("double"))).first()[0] > 0.97


def test_texts_without_letters_have_no_language(docs, texts):
    model = fit_language_model(docs, F.lit(True), sample_docs=50)
    found = {r.doc_id: (r.lang_pred, r.score) for r in identify_languages(docs, model).collect()}
    assert all((found[3 * i + 1] == ("und", 0.0)) == (not any(c.isalpha() for c in t or "")) for i, t in enumerate(texts))


def test_a_language_sample_takes_little_memory(spark):
    draw = random.Random(4)
    letters = [chr(c) for c in range(0x4E00, 0x5E00)]
    rows = [(i, "".join(draw.choices(letters, k=4_000)), "ab"[i % 2]) for i in range(200)]  # made-up texts, languages too
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    tracemalloc.start()
    fit_language_model(docs, F.lit(True))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    # Some 1.5 million n-grams, each with a slot, a count and a weight: 16 bytes.
    assert peak < 60e6


def test_quality_counts_and_verdict(spark):
    draw = random.Random(9)
    vocabulary = ["".join(draw.choices("abcdefgh", k=draw.randint(2, 7))) for _ in range(900)]
    good = [" ".join(draw.choices(vocabulary, k=draw.randint(60, 160))) for _ in range(60)]
    # Made-up junk: symbols after every word, one line over and over, and a text that is too short.
    junk = [good[0].replace(" ", "### "), "\n".join([good[1][:90]] * 9), "few words", None, ""]
    rows = [(i, t, "en", "a") for i, t in enumerate(good + junk)]
    found = {r.doc_id: r for r in judge_quality(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")).collect()}
    assert [found[i].kept for i in range(65)] == [True] * 60 + [False] * 5
    assert found[61].n_dup_lines == 8 and found[61].base_failed and not found[60].base_failed
    assert found[60].n_symbols == good[0].count(" ") * 3 and found[60].word_chars == len(junk[0].replace(" ", ""))
    assert found[61].n_repeat_words == found[61].n_words


def test_page_text_leaves_out_what_surrounds_the_article(spark):
    # Made-up pages of one host.
    page = ("<html><head><title>T {0}</title><style>p{{}}</style></head><body><nav><ul><li><a href=/>Home</a></ul></nav><div class='cookie-notice'>We use cookies</div>"
            "<article><h1>Title {0}</h1><p>First  {0} &amp; more<br>line<p>Second <b>bold</b>{0}</article>{1}<footer>&copy; us</footer></body></html>")
    rows = [(i, "https://a.example/x", page.format(i, "<form><p>Name</p></form>" * (i % 2)), "t") for i in range(8)]
    rows += [(8, None, None, "t"), (9, "https://b.example/", "", "t"), (10, "no url", "plain text", "t")]
    found = {r.page_id: r for r in extract_text(spark.createDataFrame(rows, "page_id long, url string, html string, text string")).collect()}
    for i in range(8):
        assert found[i].text == f"Title {i}\nFirst {i} & more line\nSecond bold{i}"
    assert [found[i].text for i in (8, 9, 10)] == ["", "", "plain text"] and found[10].n_chars == 10


def test_every_layout_of_a_host_keeps_its_text(spark):
    # Made-up pages: one host with several layouts, unique ids, texts that begin alike, and copies.
    start = "The same long beginning of every report. " * 8
    bodies = [
        *[f"<article><p>Article {i} tells a story</p></article>" for i in range(3)],
        *[f"<div class=content><p>Content {i} tells a story</p></div>" for i in range(3)],
        *[f"<div id='post-{i}' class='post-{i} post'><p>Post {i} tells a story</p></div>" for i in range(3)],
        *[f"<div class=report><p>{start}{i}</p></div>" for i in range(6)],
        *["<section><p>A copied page tells one story</p></section>"] * 6,
        "<div class='layout with-sidebar'><p>Beside a bar</p></div>",
        "<div class=story><p>" + "A long story. " * 20 + "</p></div><article><a href=/x>More</a></article>",
    ]
    want = [re.sub("<a .*?</a>|<[^>]*>", "", b).strip() for b in bodies]
    for url in ("https://a.example/x", None):
        rows = [(i, url, f"<body class='has-sidebar'><nav>Home</nav>{b}<div>All rights are ours</div></body>") for i, b in enumerate(bodies)]
        found = {r.page_id: r.text for r in extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
        assert [w for i, w in enumerate(want) if w not in found[i]] == []
        assert [i for i in range(15) if found[i] != want[i]] == []


def test_wrappers_do_not_grow_with_unique_ids():
    # Made-up pages.
    trees = [page_tree(f"<div id='post-{i}' class='post-{i} post'><p>Text {i}</p></div>") for i in range(20)]
    assert len(json.dumps(reduce(merged, trees))) < 2 * len(json.dumps(trees[0]))


def test_licenses_come_from_the_nearest_directory(spark):
    rows = [
        (1, "a/LICENSE", "Released under the MIT License."), (2, "a/b/c/x.txt", "text"), (3, "a/b/LICENSE.md", "Licensed under the Apache License, Version 2.0."),
        (4, "a/y.txt", None), (5, "a/b/z.txt", "Some words\nLicensed under CC BY-NC 4.0.\nmore"), (6, "q/z.txt", "a driving licence is needed here by all"), (7, None, "text"),
    ]
    found = {r.doc_id: (r.license, r.found_in) for r in scan_licenses(spark.createDataFrame(rows, "doc_id long, path string, text string")).collect()}
    assert found == {1: ("MIT", "a/LICENSE"), 2: ("Apache-2.0", "a/b"), 3: ("Apache-2.0", "a/b/LICENSE.md"), 4: ("MIT", "a"),
                     5: ("CC-BY-NC-4.0", "a/b/z.txt"), 6: (None, None), 7: (None, None)}


def test_token_totals_follow_changes_once(spark, tokenizer, tmp_path):
    rollup = TokenRollup(spark, str(tmp_path / "totals"))
    schema = "source string, lang string, old_text string, new_text string"
    first = spark.createDataFrame([("a", "en", None, "one two three"), ("a", "en", None, "four"), (None, None, None, ""), ("b", "en", None, None)], schema)
    second = spark.createDataFrame([("a", "en", "one two three", "one two"), ("a", "en", "four", None)], schema)
    assert rollup.apply("1", first, tokenizer, "v") and rollup.apply("2", second, tokenizer, "v") and not rollup.apply("1", first, tokenizer, "v")
    assert {tuple(r) for r in rollup.totals().collect()} == {("a", "en", "v", 1, 2), (None, None, "v", 1, 0)}


def test_token_totals_leave_out_unfinished_batches(spark, tokenizer, tmp_path):
    rollup = TokenRollup(spark, str(tmp_path / "totals"))
    assert rollup.totals().count() == 0
    # Columns beyond those it reads may clash with names used inside.
    schema = "source string, lang string, old_text string, new_text string, tokens string, sign string, side string"
    first, second = (spark.createDataFrame([("a", "en", None, text, "x", "x", "x")] * 2, schema) for text in ("one two", "three"))
    rollup.apply("1", first, tokenizer, "v")
    rollup.apply("2", second, tokenizer, "v")
    rollup.apply("3", first.where("false"), tokenizer, "v")
    assert [tuple(r) for r in rollup.totals().collect()] == [("a", "en", "v", 4, 6)]
    (tmp_path / "totals" / "batch=2" / "_SUCCESS").unlink()
    assert [tuple(r) for r in rollup.totals().collect()] == [("a", "en", "v", 2, 4)]
    assert rollup.apply("2", second, tokenizer, "v")
    assert [tuple(r) for r in rollup.totals().collect()] == [("a", "en", "v", 4, 6)]


def test_empty_tables(spark, docs, tokenizer):
    none = docs.where("false")
    model = fit_language_model(none, F.lit(True))
    results = [
        near_duplicates(none), remove_repeated_passages(none), fingerprint_documents(none), pack_documents(none, tokenizer), mix_sources(none),
        identify_languages(none, model), judge_quality(none), scan_licenses(none.withColumn("path", F.lit("a"))),
        extract_text(none.selectExpr("doc_id page_id", "text url", "text html")),
    ]
    assert [r.count() for r in results] == [0] * len(results)
