"""The corpus pipeline from end to end and its later stages, on small rows made up for the tests."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tunelake.llm import language_id, mixing

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, times int, slot string"


def _fresh(rng, n):
    return " ".join("".join(rng.choice("abcdefgh") for _ in range(5)) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(4)
    rows = [(k, _fresh(rng, rng.randrange(5, 300)), None, [f"s{k % 3}", None][k % 5 == 0], 0, 1, "x") for k in range(60)]
    rows += [(70, None, None, "s0", 0, None, None), (71, "", None, "s0", 0, 1, "x"), (72, " \n", None, None, 0, 1, "x"), (None, _fresh(rng, 40), None, "s1", 0, 1, "x")]
    rows += [(80, rows[3][1], None, "s1", 0, 1, "x"), (81, rows[4][1] + " more", None, "s2", 0, 1, "x"), (82, _fresh(rng, 9) + "\n" + rows[5][1][:400], None, "s2", 0, 1, "x")]
    return spark.createDataFrame(rows, SCHEMA)


def test_pipeline_packs_what_its_stages_keep(spark, docs, tmp_path):
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert packed and all(len(r.ids) == 4096 for r in packed)
    found = {k for r in packed for k in r.doc_ids}
    assert not found & {70, 71, 72, 80, 81} and len(found) > 50


def test_repeated_passages_go_and_the_rest_stays(spark, docs):
    kept = {r.doc_id: r for r in corpus_pipeline.first_of_repeated_passages(spark, docs, "").collect()}
    texts = {r.doc_id: r.text for r in docs.collect()}
    assert 80 not in kept and kept[3].text == texts[3] and kept[82].text.startswith(texts[82].split("\n")[0])
    assert len(kept[82].text) < 60 and kept[82].n_chars == len(kept[82].text)


def test_mixed_texts_are_those_the_mix_takes(spark, docs):
    counts, mix = mixing.mix_sources(docs, block_words=64, shards=4)
    rows = mixing.mixed_documents(docs, mix).collect()
    assert mixing.mixed_documents(docs, mix).columns == docs.columns
    taken, texts = {r.doc_id: r.taken for r in counts.collect()}, {r.doc_id: r.text for r in docs.collect()}
    words = {}
    for r in rows:
        assert r.text in texts[r.doc_id] and r.n_chars == len(r.text) and len(r.text.split()) <= 64
        words[r.doc_id] = words.get(r.doc_id, 0) + len(r.text.split())
    assert words == {k: n for k, n in taken.items() if n}


def test_mixing_shuffles_whole_texts_twice(spark, docs, tmp_path):
    """Once to find them, once to put them in order; the third shuffle is that of the mix itself."""
    _, mix = mixing.mix_sources(docs, block_words=64, shards=4)
    mix.write.parquet(f"{tmp_path}/mix")
    mixed = mixing.mixed_documents(docs, spark.read.parquet(f"{tmp_path}/mix"))
    assert mixed._jdf.queryExecution().executedPlan().toString().count("Exchange ") == 3


def test_rows_that_share_id_and_text_keep_their_sources(spark):
    text = " ".join(f"w{k}" for k in range(20))
    rows = [(1, text, "a"), (1, text, "b"), (1, text, "b"), (1, text, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    _, mix = mixing.mix_sources(docs, weights=(1,), share=1.0, block_words=20, shards=1)
    mixed = mixing.mixed_documents(docs, mix).collect()
    words = {s: sum(len(r.text.split()) for r in mixed if r.source == s) for s in ("a", "b", None)}
    assert words == {"a": 27, "b": 27, None: 27}


def test_shards_of_the_mix_are_equal_and_sources_interleave(spark, docs):
    _, mix = mixing.mix_sources(docs, block_words=16, shards=4)
    slots = {r.slot: (r.shard, r.source_no) for r in mix.collect()}
    assert sorted(slots) == list(range(len(slots)))
    sizes = np.bincount([shard for shard, _ in slots.values()])
    assert len(sizes) == 4 and sizes.max() - sizes.min() <= 1
    in_order = [slots[k][1] for k in range(len(slots))]
    assert sum(a != b for a, b in zip(in_order, in_order[1:])) > len(slots) / 3


@pytest.mark.parametrize("weights", [(3, 1, 2), (1, 1, 1)])
def test_targets_follow_the_weights(spark, weights):
    rows = [(k, "w " * 100, source) for k, source in enumerate(["a", "b", "c", None] * 30)]
    counts, _ = mixing.mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string"), weights=weights, share=0.5, block_words=50)
    targets = {rows[r.doc_id][2]: r.target for r in counts.collect()}
    own = dict(zip(["a", "b", "c", None], [*weights, weights[0]]))
    assert targets == {k: pytest.approx(6000 * w / sum(own.values())) for k, w in own.items()}


def test_a_language_with_short_texts_only_is_learned(spark):
    rng = random.Random(8)
    make = lambda letters, n: " ".join("".join(rng.choice(letters) for _ in range(4)) for _ in range(n))
    rows = [(k, make("abcde", 60), "one") for k in range(60)] + [(100 + k, make("vwxyz", 6), "two") for k in range(60)] + [(300, "12 34", "none")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language_id.train_language_model(docs, docs_per_language=50)
    assert model.languages == ["one", "two"]
    found = language_id.identify_languages(docs.where(F.col("doc_id") < 300), model).collect()
    assert np.mean([r.lang_pred == ("one" if r.doc_id < 100 else "two") for r in found]) > 0.95
