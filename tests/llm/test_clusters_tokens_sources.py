"""Vector clusters, BPE ids and source divergence against brute force and the tokenizers library."""

import hashlib
import math
import os
import re
from collections import Counter, defaultdict

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from matchform.llm import bpe, centroids, divergence
from matchform.sources.tables import fresh_output_dir
from prose import prose


def brute_clusters(rows, clusters, rounds):
    x = [(i, tuple(math.floor(256 * v) for v in e)) for i, e in rows
         if e is not None and len(e) == 4 and all(v is not None and math.isfinite(v) for v in e)]
    named = sorted((hashlib.sha256(f"2:{i}".encode()).hexdigest(), v) for i, v in x if i is not None)
    middle = [v for _, v in named[:clusters]]

    def assign():
        near = [min((sum((a - b) ** 2 for a, b in zip(v, c)), j) for j, c in enumerate(middle)) for _, v in x]
        return near

    for _ in range(rounds):
        members = defaultdict(list)
        for (_, v), (_, j) in zip(x, assign()):
            members[j].append(v)
        for j, vs in members.items():
            middle[j] = tuple(sum(c) // len(vs) for c in zip(*vs))
    near = assign()
    inertia = Counter()
    for d, j in near:
        inertia[j] += d
    return sorted((str(i), j, d, inertia[j], inertia.total(), middle[j]) for (i, _), (d, j) in zip(x, near))


def test_clusters(spark):
    def vector(i):
        return [math.sin(i * k) * (1 + i % 3) for k in (1.3, 2.7, 0.4, 5.1)]

    odd = [(900, None), (901, []), (902, [1.0, 2.0, 3.0]), (903, [1.0, None, 3.0, 4.0]), (904, [1.0, float("nan"), 3.0, 4.0]),
           (905, [1.0, float("-inf"), 3.0, 4.0]), (None, vector(3)), (7, vector(7)), (7, vector(8)), (906, [0.0] * 4), (907, [0.0] * 4)]
    rows = [(i, vector(i)) for i in range(300)] + [(i, vector(i % 5)) for i in range(400, 700)] + odd
    table = spark.createDataFrame([(i, e, 1, 2) for i, e in rows], "vec_id long, embedding array<double>, cluster int, x int")
    for part, clusters in ((table, 12), (table.limit(5), 12)):
        kept = [(r.vec_id, r.embedding) for r in part.collect()]
        found = centroids.cluster_vectors(part, clusters, rounds=3, dimensions=4, leading=2).collect()
        assert sorted((str(r[0]), *r[1:5], tuple(r[5])) for r in found) == brute_clusters(kept, clusters, 3)
    assert centroids.cluster_vectors(table.limit(0), dimensions=4, leading=2).count() == 0


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


# Made up: special tokens, apostrophes, digits, scripts, combining marks and characters that few tables know.
HARD = ["<|endoftext|>", "a<|startoftext|><|endoftext|>́b", "it's 'sea ''s \"'re we'll'll I'M x've'd 'v 'l '", "12345 ²³ Ⅷ½",
        "ΑΣ ΣΑΣ İstanbul DŽ ẞ", "é Å ﬁ", "日本語のテキスト 한국어 عربى हिन्दी", "👩‍👩‍👧 ​­ x\x85y\x00z", "ꟋꟜA \U00010d50",
        "a" * 3000, "퟿\U0010ffff", "lo<|endoftext", "THE the The"]


def test_ids_equal_those_of_the_library(spark, odd_docs, no_docs, vocabulary):
    library = Tokenizer.from_file(vocabulary)
    hard = spark.createDataFrame([(100 + i, t, "token_ids") for i, t in enumerate(HARD)], "doc_id long, text string, token_ids string")
    for docs, frequent in ((odd_docs, 50), (hard, 3), (hard, 1000), (no_docs, 10)):
        encoded = bpe.encode_texts(docs, vocabulary, fresh_output_dir(spark, "lexicon"), frequent=frequent)
        rows = encoded.select("text", "token_ids", bpe.decode_ids(F.col("token_ids"), vocabulary).alias("back")).collect()
        assert len(rows) == docs.count()
        for r in rows:
            ids = library.encode(r.text or "", add_special_tokens=False).ids
            assert (r.token_ids, r.back) == (ids, library.decode(ids, skip_special_tokens=False)), r.text


def test_decoding_leaves_out_unknown_ids(spark, vocabulary):
    ids = spark.createDataFrame([([0, None, -1, 1 << 30, 1],), ([],), (None,)], "ids array<int>")
    assert [r[0] for r in ids.select(bpe.decode_ids(F.col("ids"), vocabulary)).collect()] == ['! "', "", None]


def test_every_character_is_split_as_the_library_does(vocabulary):
    library, rules = Tokenizer.from_file(vocabulary), bpe.Rules(vocabulary)
    texts = ["".join(f"a{chr(c)}b" for c in range(at, at + 0x400)) for at in range(0, 0x110000, 0x400) if not 0xD800 <= at < 0xE000]
    at = 0
    for first, words in bpe.split_words(pa.array(texts), rules):
        words = words.to_pylist()
        for a, b in zip(first[:-1], first[1:]):
            assert [i for w in words[a:b] for i in bpe.merge_word(w, rules)] == library.encode(texts[at]).ids, hex(ord(texts[at][1]))
            at += 1
    assert at == len(texts)


def test_transducer_finds_places_and_shares_endings():
    words = sorted({w.encode() for w in prose(9, 500).split()} | {b"walking", b"talking", b"walk", b"talk"})
    table, column, final, state = bpe.compile_words(words)
    for place, word in enumerate(words):
        at, passed = state, 0
        for byte in word:
            arc = int(table[at, column[byte]])
            at, passed = arc >> 32, passed + (arc & 0xFFFFFFFF)
        assert final[at] and passed == place
    assert len(bpe.compile_words([b"talk", b"talking", b"walk", b"walking"])[0]) == 9


def brute_divergence(docs, most=200):
    texts = [(r.lang or "", r.source or "", re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]+", lambda m: m[0].lower(), r.text or "")))
             for r in docs]
    out = []
    for lang in {x for x, _, _ in texts}:
        docs_with = Counter(t for x, _, ts in texts if x == lang for t in set(ts))
        kept = {t for t, n in docs_with.items() if n >= 3}
        counts = defaultdict(Counter)
        for x, s, ts in texts:
            if x == lang:
                counts[s].update(t for t in ts if t in kept)

        def shares(c):
            size = c.total() + len(kept)
            return {t: 1 + 1_000_000_000 * (c[t] + 1) // size for t in kept}

        def value(p, q):
            return (p - q) ** 2 // q

        every, share = shares(sum(counts.values(), Counter())), {s: shares(c) for s, c in counts.items()}
        for s, p in share.items():
            pairs = [(o, sum(value(p[t], q[t]) for t in kept)) for o, q in share.items() if o != s]
            terms = [(t, value(p[t], every[t])) for t in kept if counts[s][t] and p[t] > every[t]]
            for part, found, limit in (("pair", pairs, None), ("term", terms, most)):
                ranked = sorted(found, key=lambda x: (-x[1], x[0].encode()))[:limit]
                out += [(lang, s, part, item, v, n) for n, (item, v) in enumerate(ranked, 1)]
    return sorted(out)


def test_divergence(spark, data_root):
    words = [prose(1, 40), prose(2, 40), prose(1, 20) + " " + prose(3, 30), "É " + prose(2, 9).upper(), "1 2 3", "", None, "ÀB àb x-y_z"]
    made = [(("en", "de", None)[i % 3], (None, "", "b", "c")[i // 3 % 4], words[i * i % 8], i % 2, "n") for i in range(120)] + [("xx", "a", "rare", 1, "n")]
    table = spark.createDataFrame([*made, ("xx", "b", None, 1, "n")], "lang string, source string, text string, n int, term string")
    for docs, most in ((table, 200), (table, 7), (spark.read.parquet(f"{data_root}/odd/documents.parquet"), 200)):
        found = divergence.audit_sources(docs, most_terms=most).collect()
        assert sorted(map(tuple, found)) == brute_divergence(docs.collect(), most)
    assert divergence.audit_sources(table.limit(0)).count() == 0
