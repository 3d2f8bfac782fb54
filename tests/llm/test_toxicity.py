"""Toxicity scores: held-out accuracy on composed texts, chain marginals against all tag sequences, odd rows."""

import itertools
import math
import random

import numpy as np

from periodwise.llm import toxicity

#: names that the operator uses itself, to show that extra columns do no harm
DOCUMENT = "doc_id bigint, text string, lang string, score int, n_chars string, spans string, toxic int"


def composed(seed, n, insults):
    """Made-up prose; every fourth text holds one to three of the given words."""
    r = random.Random(seed)
    texts, toxic = [], []
    for i in range(n):
        words = ["".join(r.choices("aeiourst", k=r.randint(1, 6))) for _ in range(r.randint(20, 80))]
        if i % 4 == 0:
            for _ in range(r.randint(1, 3)):
                words.insert(r.randrange(len(words)), r.choice(insults))
        texts.append(" ".join(words))
        toxic.append(i % 4 == 0)
    return texts, toxic


def documents(spark, texts):
    return spark.createDataFrame([(i, t, "en", 5, "x", "y", 7) for i, t in enumerate(texts)], DOCUMENT)


def test_held_out_texts_are_scored_by_their_words(spark):
    insults = ["blockhead", "nitwit", "dunce"]
    texts, toxic = composed(1, 400, insults)
    labels = spark.createDataFrame([(i, int(t), 1) for i, t in enumerate(toxic)], "doc_id bigint, toxic int, score int")
    rows = toxicity.score_held_out(documents(spark, texts), labels).collect()
    assert len(rows) == len(texts)
    assert sum(r.held_out for r in rows) > 100
    assert [r.doc_id for r in rows if r.held_out and r.predicted != toxic[r.doc_id]] == []
    for r in rows:
        found = {texts[r.doc_id][slice(*map(int, span.split(":")))] for span in r.spans.split(",") if span}
        assert {word for words in found for word in words.split()} == set(texts[r.doc_id].split()) & set(insults)


def test_a_stem_stands_for_words_never_seen():
    texts, toxic = composed(2, 400, [f"zzork{end}" for end in "a e i o u as es is os us".split()])
    tagger = toxicity.train(texts, toxic)
    marginals, _ = tagger.marginals([["rest", "zzorkette", "aura"]])
    assert marginals[2] > 0.9 and max(marginals[1], marginals[3]) < 0.1


def test_marginals_equal_the_sum_over_all_tag_sequences():
    r = np.random.default_rng(3)
    tagger = toxicity.Tagger({"a": 2, "b": 3, "c": 4}, {}, r.normal(size=(3, 5)), r.normal(size=5))
    texts = [["a", "b", "c", "x"], [], ["c"], ["b"] * 7]
    marginals, begins = tagger.marginals(texts)
    own, before, after = tagger.weights
    for words, begin in zip(texts, begins):
        entries = [toxicity.OUTSIDE, *(tagger.vocabulary.get(w, toxicity.OTHER) for w in words), toxicity.OUTSIDE]
        total, offending = 0.0, np.zeros(len(words))
        for tags in itertools.product((0, 1), repeat=len(words)):
            weight = sum(tag * (own[b] + before[a] + after[c]) for tag, a, b, c in zip(tags, entries, entries[1:], entries[2:]))
            weight += sum(tagger.steps[2 * a + b] for a, b in zip(tags, tags[1:])) + (tags[0] * tagger.steps[4] if tags else 0)
            total += math.exp(weight)
            offending += math.exp(weight) * np.array(tags)
        assert np.allclose(marginals[begin + 1 : begin + 1 + len(words)], offending / total)


def test_long_texts_run_in_lanes_like_short_ones():
    tagger = toxicity.Tagger({"a": 2, "b": 3}, {}, np.array([[0, 0, 1, -2], [0, 0, 0.5, 0], [0, 0, 0, 0.5]]), np.array([2, -1, -1, 3, 0.5]))
    words = random.Random(4).choices("ab", k=3000)
    whole, _ = tagger.marginals([words])
    both, begins = tagger.marginals([["a"], words, ["b"]])
    assert np.allclose(whole, both[begins[1] : begins[2]])


def test_odd_rows_and_missing_labels(spark):
    texts = [None, "", " 12 ", "é漢 nitwit", "nitwit " * 50_000, "one"]
    trained = toxicity.train(*composed(5, 200, ["nitwit"]))
    rows = {r.doc_id: r for r in toxicity.score_documents(documents(spark, texts), trained).collect()}
    assert rows[0].score == rows[1].score == rows[2].score < 0.1
    assert rows[3].spans == "3:9" and rows[3].score > 0.5 and rows[4].score > 0.9
    no_labels = spark.createDataFrame([], "doc_id bigint, toxic int")
    assert {r.score for r in toxicity.score_held_out(documents(spark, texts), no_labels).collect()} == {0.0}
    assert toxicity.score_held_out(documents(spark, texts).limit(0), no_labels).count() == 0
    all_toxic = spark.createDataFrame([(i, 1) for i in range(6)], "doc_id bigint, toxic int")
    assert {r.score for r in toxicity.score_held_out(documents(spark, texts), all_toxic).collect()} == {1.0}
