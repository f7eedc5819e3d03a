"""Fill-in-the-middle texts, the token store and spelling variants against plain versions, on rows made up for the tests."""

import hashlib
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tunelake.llm import fill_middle, pair_grammar, queries, spelling, token_cache, token_store
from tunelake.llm import text_arrays as ta
from tunelake.session import new_run_dir

BYTE_TOKENS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
SCHEMA = "doc_id long, text string, id string, n long, word string, form string"


def _texts():
    rng = random.Random(6)
    parts = ["tree", "Straße", "naïve", "日本", "😀", " ", "  ", "\n", "don't", "12", ",", ".", "x", "<", "tréé", "trees", " ", "á"]
    texts = ["".join(rng.choice(parts) + " " * rng.randrange(2) for _ in range(rng.randrange(80))) for _ in range(200)]
    return texts + [None, "", " ", "é", "a <P> marker", "<M>", "tree" * 3000, "colour colour color colours " * 40, texts[0], texts[0]]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(k, text, "x", 1, "y", "z") for k, text in enumerate(_texts())] + [(None, "no id", "x", 1, None, "z")]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).persist()


@pytest.fixture(scope="module")
def texts(docs):
    return {r.doc_id: r.text or "" for r in docs.collect()}


def _rearranged(key, text, units):
    n, digest = len(units), hashlib.sha256(f"1:{'' if key is None else key}".encode()).hexdigest()
    h = [int(digest[8 * k : 8 * k + 8], 16) for k in range(4)]
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 90:
        return n, "plain", None, None, text
    a, b = sorted(x % (n + 1) for x in h[:2])
    prefix, middle, suffix = ("".join(part) for part in (units[:a], units[a:b], units[b:]))
    if h[3] % 100 < 20:
        return n, "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return n, "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


@pytest.mark.parametrize("by_character", [False, True])
def test_rearranged_texts_equal_a_plain_version_and_can_be_restored(docs, texts, by_character):
    found = fill_middle.fill_in_middle(docs, by_character=by_character)
    rows = found.withColumn("restored", fill_middle.original_text(F.col("output"), F.col("form"))).collect()
    assert len(rows) == len(texts) and {r.form for r in rows} == {"plain", "psm", "spm"}
    for r in rows:
        text = texts[r.doc_id]
        units = list(text) if by_character else re.findall("[A-Za-z]+|[^A-Za-z]", text)
        assert (r.n, r.form, r.prefix_chars, r.middle_chars, r.output) == _rearranged(r.doc_id, text, units)
        assert r.restored == text


def test_positions_convert_both_ways():
    text = "aé日😀b" * 3
    data = np.frombuffer(text.encode(), np.uint8)
    index, starts = fill_middle.CharacterIndex(data), [len(text[:k].encode()) for k in range(len(text) + 1)]
    assert index.characters(np.array(starts)).tolist() == list(range(len(text) + 1))
    assert index.bytes(np.arange(len(text) + 1)).tolist() == starts


def test_cached_tokens_equal_the_tokenizer(texts):
    from tokenizers import Tokenizer

    column = pa.array(list(texts.values()) + ["　a b\u0085 c", "'s 's x's", "a\r\n b", "word, word,word"])
    for name, pieces in (("byte_bpe_50k.json", token_cache.words_with_space), ("word_bpe_49k.json", token_cache.words)):
        path = os.path.join(os.environ["TOKENIZER_DIR"], name)
        cache, tokenizer = token_cache.TokenCache(path, pieces), Tokenizer.from_file(path)
        for _ in range(2):  # the second time from the table
            ids, bounds = cache.encode(*ta.text_bytes(column))
            for k, text in enumerate(column.to_pylist()):
                assert ids[bounds[k] : bounds[k + 1]].tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_grammars_decode_to_what_they_were_made_of():
    rng = np.random.default_rng(4)
    for ids in (np.zeros(0, int), np.array([7]), np.zeros(3000, int), np.tile([3, 1, 4, 1], 400), rng.integers(0, 4, 6000), rng.integers(0, 50_000, 90)):
        grammar = pair_grammar.compress(ids.astype(np.uint32))
        assert (grammar.decode() == ids).all()
        for start, stop in ((0, 1), (5, 70), (len(ids) - 2, len(ids) + 5), (9, 9)):
            assert (grammar.decode(max(0, start), stop) == ids[max(0, start) : stop]).all()
    assert len(pair_grammar.compress(np.zeros(3000, np.uint32)).symbols) < 50


def test_stored_tokens_come_back_in_the_order_of_ids(spark, docs, texts):
    from tokenizers import Tokenizer

    tokenizer, path = Tokenizer.from_file(BYTE_TOKENS), new_run_dir(spark, "test-tokens")
    token_store.write_token_store(docs, path, BYTE_TOKENS, shard_tokens=2000)
    found = {r.id: r for r in token_store.read_documents(spark, path).collect()}
    stream = []
    for key in sorted(texts, key=lambda k: (k is None, k)):
        ids = [*tokenizer.encode(texts[key], add_special_tokens=False).ids, 0]
        assert (found[key].start, found[key].n_tokens) == (len(stream), len(ids))
        assert np.frombuffer(found[key].ids, "<u4").tolist() == ids
        stream += ids
    some = sorted((r.start, r.ids) for r in token_store.read_stretch(spark, path, 1500, 9000).collect())
    assert some[0][0] == 1500 and [x for _, ids in some for x in ids] == stream[1500:9000]


def _variants(texts):
    lower = str.maketrans({chr(k): chr(k + 32) for k in range(65, 91)})
    counts = Counter(w.translate(lower) for text in texts for w in re.findall("[A-Za-zÀ-ÿ]+", text))
    counts = {w: n for w, n in counts.items() if n > 1 and len(w) >= 5}
    near = defaultdict(set)
    for word in counts:
        for k in range(len(word)):
            shorter = word[:k] + word[k + 1 :]
            replaced = {v for v in counts if len(v) == len(word) and v != word and v[:k] + v[k + 1 :] == shorter}
            for other in replaced | ({shorter} & set(counts)):
                near[word].add(other)
                near[other].add(word)
    best = {w: min(near[w], key=lambda v: (-counts[v], v)) for w in counts if near[w]}
    forms = {w: v for w, v in best.items() if counts[v] >= 3 * counts[w]}
    rows = set()
    for word in counts:
        root = word
        while root in forms:
            root = forms[root]
        rows.add((word, forms.get(word), root, counts[word], len(near[word]), counts[forms[word]] if word in forms else None))
    return rows


def test_spelling_variants_equal_comparing_all_words(spark, docs, texts):
    rng = random.Random(2)
    words = ["colour", "color", "colours", "collour", "coulours", "trésor", "tresor", "trésors", "aaaaaa", "aaaaaaa", "abaaaaa"]
    more = [" ".join(rng.choices(words, [300, 90, 30, 9, 3, 60, 20, 6, 40, 10, 2], k=400)) for _ in range(3)]
    rows = spark.createDataFrame([(text,) for text in [*more, None, "", "x"]], "text string")
    for symbols in (3, 16):
        found = spelling.spelling_variants(docs.select("text").unionByName(rows), min_chars=5, times=3, symbols=symbols)
        assert {tuple(r) for r in found.collect()} == _variants([*texts.values(), *more])


def test_jobs_over_small_tables(spark, docs, texts, tmp_path):
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    for r in queries.fill_in_middle_documents(spark, str(tmp_path)).collect():
        assert r.restored_sha256 == hashlib.sha256(texts[r.doc_id].encode()).hexdigest()
    stored = queries.store_document_tokens(spark, str(tmp_path)).orderBy("start").collect()
    assert [r.start for r in stored] == np.cumsum([0, *(r.n_tokens for r in stored)]).tolist()[:-1]


def test_empty_tables(spark, docs):
    none, path = docs.limit(0), new_run_dir(spark, "test-no-tokens")
    token_store.write_token_store(none, path, BYTE_TOKENS)
    assert fill_middle.fill_in_middle(none).count() == token_store.read_documents(spark, path).count() == spelling.spelling_variants(none).count() == 0


def test_pairs_are_the_same_from_all_places_and_from_few():
    symbols = np.array([7, 1, 2**32 - 1, 0, 1, 2], np.uint32)
    pairs = [int(a) << 32 | int(b) for a, b in zip(symbols, symbols[1:])]
    for at in ([0, 1, 2, 3, 4], [0, 2, 3], [1, 4], []):
        assert pair_grammar._pairs(symbols, np.array(at, np.int64)).tolist() == [pairs[k] for k in at]
