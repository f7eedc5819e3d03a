"""The corpus operators against plain brute-force versions, on small rows made up for the tests."""

import hashlib
import itertools
import os
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tunelake.llm import (
    components,
    jaccard_join,
    language_id,
    mixing,
    packing,
    quality,
    sharding,
    substring_dedup,
    text_arrays,
    url_filter,
    vector_search,
    warc,
)
from tunelake.session import new_run_dir

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, shard string, size string, n_words string"


def _texts(seed=3):
    """Texts with copies, near copies, shared passages, odd bytes, and NULL, empty and long ones."""
    rng = random.Random(seed)
    words = ["the", "of", "Über", "naïve", "日本語", "cat,", "dog", "run#", "x", "tree", "blue", "Émile"] + [f"w{k}" for k in range(300)]
    fresh = lambda n: " ".join(rng.choice(words) for _ in range(n))
    passage, texts = fresh(60), []
    for _ in range(25):
        text = fresh(rng.randrange(1, 160))
        texts += [text, text.replace("w1", "v1", 1)]
        texts.append(fresh(20) + "\n" + passage + "\n" + fresh(20))
    return texts + [texts[0]] * 4 + [None, "", "   \n\t", "one", "!!! 123", "a\n\na\na b\n a", "é" * 70, fresh(30_000)]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(k, text, ["en", "fr", None][k % 3], [f"s{k % 4}", None][k % 7 == 0], "x", "y", "z") for k, text in enumerate(_texts())]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).persist()


@pytest.fixture(scope="module")
def texts(docs):
    return {r.doc_id: r.text or "" for r in docs.collect()}


def _by_id(df, name="doc_id"):
    rows = df.collect()
    found = {r[name]: r for r in rows}
    assert len(found) == len(rows)
    return found


def test_shards_hold_every_row_once_and_differ_by_one(docs, texts):
    rows = sharding.shuffle_into_shards(docs, 7, bucket_bytes=20_000).collect()
    assert sorted(r.record.doc_id for r in rows) == sorted(texts)
    slots = {}
    for r in rows:
        slots.setdefault(r.shard, []).append(r.slot)
        assert r["size"] == len(texts[r.record.doc_id].encode()) + 16
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    again = sharding.shuffle_into_shards(docs.repartition(2), 7, bucket_bytes=20_000)
    assert {(r.record.doc_id, r.shard, r.slot) for r in again.collect()} == {(r.record.doc_id, r.shard, r.slot) for r in rows}


def test_gradients_match_differences():
    rng = np.random.default_rng(1)
    weights = {k: w.astype(float) for k, w in language_id._initial_weights(rng, 4, 3).items()}
    codes, labels = rng.integers(0, 256, (7, 5)).astype(np.uint8), np.array([0, 1, 2, 1, 0])
    _, slopes = language_id.gradients(codes, labels, weights)
    for name, w in weights.items():
        at = np.unravel_index(np.abs(slopes[name]).argmax(), w.shape)
        losses = []
        for step in (1e-2, -2e-2):
            w[at] += step
            losses.append(language_id.gradients(codes, labels, weights)[0])
        w[at] += 1e-2
        assert slopes[name][at] == pytest.approx((losses[0] - losses[1]) / 2e-2, rel=1e-2, abs=1e-5)


def test_languages_of_held_out_documents(spark):
    table = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "documents.parquet"))
    held_out = F.col("doc_id") % 5 == 0
    model = language_id.train_language_model(table.where(~held_out), docs_per_language=100)
    odd = spark.createDataFrame([(-1, None), (-2, ""), (-3, "12 + 34")], "doc_id long, text string")
    found = _by_id(language_id.identify_languages(table.where(held_out).select("doc_id", "text").unionByName(odd), model))
    langs = {r.doc_id: r.lang for r in table.where(held_out).collect()}
    assert np.mean([found[k].lang_pred == lang for k, lang in langs.items()]) > 0.95
    assert all(found[k].lang_pred == "und" and found[k].score == 0 for k in (-1, -2, -3))


def test_documents_without_labels_stay_if_they_have_a_letter(spark):
    rows = [(1, "some words", None), (2, "12 + 34", None), (3, None, "en"), (4, "é", "en")]
    kept = corpus_pipeline.known_language(spark, spark.createDataFrame(rows, "doc_id long, text string, lang string"), "")
    assert sorted(r.doc_id for r in kept.collect()) == [1, 4]


def test_nearest_vectors_equal_brute_force(spark):
    rng = np.random.default_rng(5)
    rows = [(k, [float(x) for x in rng.normal(size=20).round(1)]) for k in range(300)] + [(1000 + k, [0.5] * 20) for k in range(30)]
    odd = [(2000, None), (2010, [None, 1.0]), (2020, [float("nan")] * 20), (2030, [float("inf")] * 20), (None, [1.0] * 20), (2040, [3.0])]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>").withColumn("score", F.lit("extra"))
    found = vector_search.nearest_by_product(table, F.col("vec_id") % 10 == 0, k=7, slice_rows=100, group_rows=20)
    vectors = {k: np.floor(1024 * np.array(v + [0.0] * (20 - len(v)), np.float32).astype(float)) for k, v in rows + odd[-1:]}
    want = set()
    for query in (k for k in vectors if k % 10 == 0):
        best = sorted((-int(vectors[query] @ v), k) for k, v in vectors.items() if k != query)[:7]
        want |= {(query, rank, k, -score) for rank, (score, k) in enumerate(best, 1)}
    assert {tuple(r) for r in found.collect()} == want


def test_quality_counts_equal_brute_force(docs, texts):
    for k, row in _by_id(quality.judge_quality(docs)).items():
        words, lines = WORD.findall(texts[k]), texts[k].split("\n")
        places = {}
        for at in range(len(words) - 4):
            places.setdefault(tuple(words[at : at + 5]), []).append(at)
        repeated = {at + j for own in places.values() if len(own) > 1 for at in own for j in range(5)}
        dup = sum(bool(WORD.search(x)) and x in lines[:n] for n, x in enumerate(lines))
        symbols = sum(texts[k].count(c) for c in "#*$%&|<>")
        got = (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words)
        assert got == (len(words), sum(map(len, words)), symbols, dup, len(repeated))
        assert row.base_failed == (len(words) < 10 or 100 * len(repeated) > 20 * len(words))


def test_divergence_is_that_of_the_definition():
    assert quality.jensen_shannon(np.array([[1.0, 0.0], [0.5, 0.5]]), np.array([0.0, 1.0]))[0] == pytest.approx(1)
    assert quality.jensen_shannon(np.array([[0.5, 0.5]]), np.array([0.5, 0.5]))[0] == 0


def test_archive_gives_back_every_record(spark):
    long = "<p>" + "ß" * 80
    rows = [(4, "http://a", long), (2, "http://b", long), (3, "http://c\r\nX: 1", long), (5, "u", "short"), (6, None, "short"), (7, "v", None), (8, "w", "")]
    path = new_run_dir(spark, "test_archive")
    warc.write_archive(spark.createDataFrame(rows, "page_id long, url string, html string").withColumn("digest", F.lit(1)), path)
    records = _by_id(warc.read_archive(spark, path), "id")
    for k, _, html in rows:
        assert bytes(records[k].payload) == (html or "").encode()
        assert records[k].digest == hashlib.sha256((html or "").encode()).hexdigest()
    assert {k: (r.record_type, r.refers_to) for k, r in records.items() if r.refers_to} == {3: ("revisit", "2"), 4: ("revisit", "2")}
    whole = bytes(_by_id(warc.record_bytes(warc.read_archive(spark, path)), "id")[3].record)
    assert whole.startswith(b"WARC/1.1\r\nWARC-Type: revisit\r\n") and whole.endswith(long.encode() + b"\r\n\r\n") and b"\r\nX: 1" not in whole
    assert {k for k, r in records.items() if "\r\nWARC-Profile: http" in r.header} == {3, 4}
    assert spark.read.parquet(f"{path}/payloads").count() == 3


def test_packing_keeps_every_token_in_order(docs, texts):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer, length = Tokenizer.from_file(path), 64
    want = {k: [*tokenizer.encode(text, add_special_tokens=False).ids, 2] for k, text in texts.items()}
    rows = packing.sequences(packing.cut_windows(packing.tokenize(docs, path), length), length).collect()
    assert sorted(r.sequence_id for r in rows) == list(range(-(-sum(map(len, want.values())) // length)))
    got = {k: {} for k in want}
    for row in rows:
        assert len(row.ids) == length
        assert [p.offset for p in row.pieces] == [0, *itertools.accumulate(p.length for p in row.pieces)][:-1]
        for piece in row.pieces:
            own = row.ids[piece.offset : piece.offset + piece.length]
            assert piece.ids_crc32 == zlib.crc32(np.array(own, "<u4").tobytes()) and piece.doc_tokens == len(want[piece.id])
            got[piece.id][piece.start] = own
    assert {k: [x for start in sorted(p) for x in p[start]] for k, p in got.items()} == want


def test_suffix_array_and_common_prefixes():
    rng = np.random.default_rng(2)
    for text in (rng.integers(0, 3, 400), np.zeros(50, int), np.tile(rng.integers(0, 250, 60), 4), np.array([7])):
        order = substring_dedup.suffix_array(text)
        suffixes = [list(text[k:]) for k in order]
        assert suffixes == sorted(suffixes)
        shared = [0] + [len(os.path.commonprefix([a, b])) for a, b in zip(suffixes, suffixes[1:])]
        assert substring_dedup.common_prefixes(text, order).tolist() == shared
        # Sorted by five symbols only, strings of five still stand together.
        order = substring_dedup.suffix_array(text, 5)
        starts = [tuple(text[k : k + 5]) for k in order]
        assert starts == sorted(starts)
        new = substring_dedup.common_prefixes(text, order, 5) < 5
        assert all(n == (a != b or len(b) < 5) for n, a, b in zip(new[1:], starts, starts[1:]))


def test_repeated_strings_equal_brute_force(docs, texts):
    found = _by_id(substring_dedup.remove_repeated_strings(docs, shard_bytes=30_000))
    seen = set()
    for k in sorted(texts):
        data = texts[k].encode()
        gone, own = np.zeros(len(data), dtype=bool), [data[p : p + 50] for p in range(len(data) - 49)]
        for p, string in enumerate(own):
            if string in seen:
                gone[p : p + 50] = True
        seen.update(own)
        assert bytes(found[k].kept) == bytes(b for b, g in zip(data, gone) if not g)
        assert (found[k].n_removed, found[k].n_spans) == (gone.sum(), (np.diff(np.r_[0, gone.astype(int)]) == 1).sum())


def test_strings_of_many_shards_are_looked_up_together(monkeypatch):
    calls, hashes = [], text_arrays.span_hashes
    monkeypatch.setattr(text_arrays, "span_hashes", lambda *args: calls.append(1) or hashes(*args))
    n, one = 500, np.ones(500, np.int64)
    table = substring_dedup._packed(
        0 * one, np.arange(n), 0, {"docs": one, "starts": one, "counts": one, "values": 6 * one},
        docs=np.arange(n)[::-1], starts=7 * one, counts=2 * one.astype(np.int32), values=np.frombuffer(b"abcdef" * (n - 1) + b"abcdeg", np.uint8),
    )
    found = substring_dedup._merged_strings(table, 5)
    starts, counts = substring_dedup._column(found, "starts", np.int64)[0], substring_dedup._column(found, "counts", np.int32)[0]
    # The last shard has the first document; its second string is its own.
    assert found["shard"].to_pylist() == list(range(n - 1)) and len(calls) == 1
    assert set(starts) == {7} and counts.tolist() == [2] * (n - 2) + [1]


def test_carried_texts_are_dealt_once(spark):
    passage = "é".join("a passage that stands in two of these documents".split())
    rows = [(1, passage, "x"), (2, "ü" + passage + "ö", "y"), (3, None, None)]
    cut = substring_dedup.remove_repeated_strings(spark.createDataFrame(rows, "doc_id long, text string, source string"), carry=("doc_id", "text", "source"), as_text=True)
    assert "text, text#" not in cut._jdf.queryExecution().toString()
    assert {tuple(r.carried): r.kept for r in cut.collect()} == {rows[0]: passage, rows[1]: "üö", rows[2]: ""}


def test_texts_after_leading_empty_ones_keep_their_first_words():
    texts = pa.array([None, "", " \n", "a b c d e", "A b c d e", "a b c d e f", "x"])
    sets = jaccard_join.shingle_sets(texts)
    assert [len(s) for s in sets] == [0, 0, 0, 1, 1, 2, 1]
    assert sets[3] == sets[4] and sets[3][0] in sets[5]


def test_near_duplicate_groups_equal_brute_force(docs, texts):
    sets = {}
    for k, text in texts.items():
        words = WORD.findall("".join(c.lower() if c.isascii() else c for c in text))
        sets[k] = {tuple(words[n : n + 5]) for n in range(max(len(words) - 4, min(len(words), 1)))}
    group = {k: k for k in sets}
    for a, b in itertools.combinations(sorted(sets), 2):
        shared = len(sets[a] & sets[b])
        if shared and 100 * shared >= 80 * len(sets[a] | sets[b]):
            low, high = sorted((group[a], group[b]))
            group = {k: low if g == high else g for k, g in group.items()}
    for settings in ({}, {"chunk_rows": 2, "task_bytes": 5_000}):
        found = _by_id(jaccard_join.near_duplicate_groups(docs, **settings))
        assert {k: (r.n_shingles, r.component_id) for k, r in found.items()} == {k: (len(sets[k]), group[k]) for k in sets}


def test_no_large_block_is_held_in_one_task(spark):
    rows = [(1, k) for k in range(1, 9)] + [(20, 20), (20, 21), (20, 22)]
    small, links = jaccard_join.split_blocks(spark.createDataFrame(rows, "block long, set_id long"), 3)
    assert sorted(map(tuple, small.collect())) == rows[8:]
    assert sorted(map(tuple, links.collect())) == [(k, 1) for k in range(1, 9)]


def test_a_large_component_meets_only_what_it_does_not_hold(spark):
    rows = [(1, k, 1) for k in range(100)] + [(1, k, k) for k in range(100, 105)]
    members = spark.createDataFrame(rows, "root long, set_id long, label long").withColumn("load", F.lit(10))
    met = jaccard_join.remaining_meetings(members, 100).collect()
    cells, sent = {}, {}
    for r in met:
        cells.setdefault(r.cell, set()).add(r.set_id)
        sent[r.set_id] = sent.get(r.set_id, 0) + 1
    together = {pair for own in cells.values() for pair in itertools.combinations(sorted(own), 2)}
    assert {(a, b) for a, b in itertools.combinations(range(105), 2) if b >= 100} <= together
    assert all(sent[k] == 1 for k in range(100)) and max(map(len, cells.values())) < 40


def test_one_of_near_copies_stays_whatever_the_ids(spark):
    a, b, c, d = (" ".join(f"{name}{k}" for k in range(30)) for name in "abcd")
    rows = [(None, a), (1, a), (None, b), (7, c), (7, a + " more"), (9, d), (9, d), (None, ""), (None, None)]
    kept = corpus_pipeline.one_of_near_copies(spark, spark.createDataFrame(rows, "doc_id long, text string"), "")
    assert kept.columns == ["doc_id", "text"]
    assert sorted(map(tuple, kept.collect()), key=str) == sorted([(1, a), (None, b), (7, c), (9, d), (None, ""), (None, None)], key=str)


def test_components_of_a_long_chain(spark):
    edges = [(k, k + 1) for k in range(40)] + [(100, 101), (7, 7)]
    found = {(r.node, r.root) for r in components.connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {(k, 0) for k in range(1, 41)} | {(101, 100)}


def test_mix_meets_its_targets(docs, texts):
    counts, mix = mixing.mix_sources(docs, block_words=50)
    rows, sources = _by_id(counts), {r.doc_id: r.source for r in docs.collect()}
    by_source = {}
    for k, row in rows.items():
        assert row["size"] == len(WORD.findall(texts[k])) and 0 <= row.taken <= 2 * row["size"]
        own = by_source.setdefault(sources[k], [0, 0, row.target])
        own[0], own[1] = own[0] + row["size"], own[1] + row.taken
    assert all(abs(taken - target) <= 1 and target <= 2 * size for size, taken, target in by_source.values())
    assert sum(t for _, _, t in by_source.values()) == pytest.approx(1.5 * sum(s for s, _, _ in by_source.values()))
    again, _ = mixing.mix_sources(docs.repartition(5), block_words=50)
    assert {k: r.taken for k, r in _by_id(again).items()} == {k: r.taken for k, r in rows.items()}
    assert mix.agg(F.max("n_words")).first()[0] <= 50


def test_permutation_and_its_inverse(spark):
    n, key = F.lit(37).cast("long"), [F.lit(3)]
    there = mixing.permuted(F.col("id"), n, key)
    rows = spark.range(37).select("id", there.alias("there")).withColumn("back", mixing.permuted(F.col("there"), n, key, inverse=True)).collect()
    assert sorted(r.there for r in rows) == list(range(37)) and all(r.back == r.id for r in rows)


def test_url_verdicts(spark):
    urls = ["http://A.Example.NET/en/x?q", "http://b.net/", "b.net/", None, "https://net", "ftp://example.com/de/1", "http://notexample.com/de/", "x://e.org/fr/#a"]
    urls += [f"http://h{k}.com/p{k % 50}" for k in range(2000)]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string").withColumn("verdict", F.lit("extra"))
    rules = [("block", "net/"), ("allow", "example.net/en/"), ("block", "example.com/de/"), ("allow", "org/fr/")]
    listed = F.col("host").rlike("^h[0-9]*7[.]")
    found = _by_id(url_filter.judge_urls(pages, rules, listed), "page_id")
    assert [found[k].rule for k in range(8)] == ["example.net/en/", "net/", None, None, None, "example.com/de/", None, "org/fr/"]
    assert (found[0].host, found[0].path, found[3].host, found[4].path) == ("a.example.net", "/en/x", "", "")
    assert all((found[k + 8].verdict == "block") == (k % 10 == 7) for k in range(2000))


@pytest.mark.parametrize("name", ["shards", "languages", "vectors", "quality", "archive", "packing", "strings", "groups", "mix", "urls"])
def test_empty_tables_give_empty_results(spark, docs, name):
    none = docs.limit(0)
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    path = new_run_dir(spark, "test_empty_archive")

    def archive():
        warc.write_archive(pages, path)
        return warc.read_archive(spark, path)

    run = {
        "shards": lambda: sharding.shuffle_into_shards(none, 3),
        "languages": lambda: language_id.identify_languages(none, language_id.train_language_model(none)),
        "vectors": lambda: vector_search.nearest_by_product(spark.createDataFrame([], "vec_id long, embedding array<float>"), F.lit(True)),
        "quality": lambda: quality.judge_quality(none),
        "archive": archive,
        "packing": lambda: packing.cut_windows(packing.tokenize(none, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))),
        "strings": lambda: substring_dedup.remove_repeated_strings(none),
        "groups": lambda: jaccard_join.near_duplicate_groups(none),
        "mix": lambda: mixing.mix_sources(none)[0],
        "urls": lambda: url_filter.judge_urls(pages, [], F.lit(False)),
    }
    assert run[name]().count() == 0
