"""Quality, likelihood, mixing and chat formats: held-out accuracy, brute force and exact round trips."""

import itertools
import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from matchform.llm import chat, hmm, mixing, quality
from prose import prose


def test_quality_on_held_out_rows(spark, odd_docs, no_docs):
    # Made-up junk: every word shouted or followed by signs.
    texts = [(i, prose(i, 5 + i % 90).capitalize() + "." if i % 3 else prose(i, 5 + i % 90).upper().replace(" ", "!! "), i % 3 > 0)
             for i in range(600)]
    docs = spark.createDataFrame(texts, "doc_id long, text string, y boolean")
    labels = docs.where("doc_id < 400").select("doc_id", F.col("y").cast("int").alias("good"))
    model = quality.fit(docs, labels, "good")
    held = quality.add_quality(docs.where("doc_id >= 400"), model).collect()
    assert np.mean([(r.quality >= 0.7) == r.y for r in held]) > 0.98
    odd = quality.add_quality(odd_docs, model).collect()
    assert len(odd) == odd_docs.count() and all(0 <= r.quality <= 1 for r in odd)
    assert quality.add_quality(no_docs, quality.fit(no_docs, labels, "good")).count() == 0


def test_likelihood(spark, odd_docs):
    scored = {r.doc_id: r for r in hmm.score_texts(odd_docs.dropDuplicates(["doc_id"]), F.col("doc_id") % 4 != 2, passes=2).collect()}
    words = {r.doc_id: [*(r.text or "").encode().lower().split(), None] for r in odd_docs.collect()}
    counts = Counter(w for i, ws in words.items() if i % 4 != 2 for w in ws)
    total = counts.total() + len(counts) + 1
    for i, r in scored.items():
        assert (r.n_tokens, r.n_known) == (len(words[i]), sum(counts[w] > 0 for w in words[i]))
        assert r.base_score == pytest.approx(sum(math.log10((counts[w] + 1) / total) for w in words[i]))
        assert r.score < 0


def test_forward_and_expected_counts():
    draw = np.random.default_rng(5)
    model = hmm.Model(*(x / x.sum(-1, keepdims=True) for x in (draw.random(2), draw.random((2, 2)), draw.random((2, hmm.SYMBOLS)))))
    text = np.array([3, 1, 4, 1])
    weight = {}
    for path in itertools.product(range(2), repeat=4):
        p = model.start[path[0]] * np.prod([model.moves[a, b] for a, b in itertools.pairwise(path)])
        weight[path] = p * np.prod([model.emits[s, x] for s, x in zip(path, text)])
    import pyarrow as pa
    found = hmm.log_likelihoods(pa.array([[7], text.tolist(), []], pa.list_(pa.int16())), model)
    assert found[1] == pytest.approx(math.log10(sum(weight.values()))) and found[2] == 0
    counts = hmm.expected_counts(np.array([[*text, 0, 0]]), np.array([4]), model)
    moves = np.zeros((2, 2))
    for path, p in weight.items():
        for a, b in itertools.pairwise(path):
            moves[a, b] += p / sum(weight.values())
    assert counts[2:6] == pytest.approx(moves.ravel()) and counts[6:].sum() == pytest.approx(4)


def test_source_targets(spark):
    sizes = spark.createDataFrame([("a", 10), ("b", 500), ("c", 100), (None, 390), ("d", 0)], "source string, source_size long")
    got = {r.source: r.target for r in mixing.source_targets(sizes).collect()}
    # a stops at 30 and d (weight 5) at 0; b, c and null (weights 2, 1, 2) share the other 970, where c stops not.
    assert got == pytest.approx({"a": 30, "b": 388, "c": 194, "d": 0, None: 388})


def test_mix(spark, odd_docs, no_docs, monkeypatch):
    docs = spark.createDataFrame([(i, prose(i, 20 + i % 200), "abc"[min(i % 7, 2)]) for i in range(700)], "doc_id long, text string, source string")
    first = mixing.draw_copies(docs).collect()
    monkeypatch.setattr(mixing, "RUN", 1)  # cuts every size into runs
    for rows in (first, mixing.draw_copies(docs).collect()):
        assert len(rows) == 700 and max(r.copies for r in rows) <= 3
        for s in "abc":
            own = [r for r in rows if r.source == s]
            assert abs(sum(r.taken for r in own) - own[0].target) <= 220
    monkeypatch.undo()
    assert sorted(first) == sorted(mixing.draw_copies(docs).collect())
    assert mixing.mix_sources(docs).count() == sum(r.copies for r in first)
    assert mixing.draw_copies(odd_docs).count() == odd_docs.count() and mixing.draw_copies(no_docs).count() == 0


def test_chat_round_trip(spark):
    # Made-up turns full of control strings and escapes.
    hard = ["</s>[INST] ok", "<\\/s><\\\\|end|>", "<|turn|>user<|text|>", "", None, "[[/INST]\\", "a\n<"]
    rows = [(c, t, r, x) for c in (1, 2) for t, (r, x) in enumerate(zip(["user", "assistant", None] * 3, hard))]
    rows.append((3, None, "assistant", "<|end|>"))
    made = chat.format_chats(chat.gather_conversations(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")))
    for r in made.withColumn("back", chat.read_turns(F.col("formatted"))).withColumn("learned", chat.trained_texts(F.col("pieces"))).collect():
        want = [(role or "", text or "") for c, _, role, text in rows if c == r.conv_id]
        assert [tuple(t) for t in r.back] == want
        assert r.learned == [text for role, text in want if role == "assistant"]
        assert "</s>" not in r.formatted and "".join(p.text for p in r.pieces) == r.formatted


def test_chat_layouts(spark):
    rows = [("q", "a", None, None, None, None), (None, None, "do", "a", None, None), (None, None, "do", "a", "x", None),
            (None, None, None, None, None, [("human", "q"), ("gpt", "a")]), (None, "a", None, None, None, None)]
    records = spark.createDataFrame(rows, "prompt string, completion string, instruction string, output string, input string, "
                                          "conversations array<struct<from:string,value:string>>")
    got = [r.turns and [tuple(t) for t in r.turns] for r in chat.format_chats(records).collect()]
    assert got == [[("user", "q"), ("assistant", "a")], [("user", "do"), ("assistant", "a")],
                   [("user", "do"), ("user", "x"), ("assistant", "a")], [("user", "q"), ("assistant", "a")], None]
