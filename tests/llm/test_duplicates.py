"""Exact, near and partial duplicates and benchmark leaks, compared with brute force."""

import hashlib
import random
import string
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from matchform.llm import decontaminate, exact_dedup, passages, simhash
from matchform.llm.components import connected_components
from matchform.llm.tokens import split_words
from prose import prose

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def test_exact_duplicates(spark, tmp_out, odd_docs, no_docs):
    rows, groups = odd_docs.collect(), defaultdict(list)
    for r in rows:
        groups[(r.text or "").translate(LOWER)].append(r.doc_id)
    got = exact_dedup.find_exact_duplicates(odd_docs, tmp_out + "/a").collect()
    assert len(got) == len(rows)
    text = {r.doc_id: (r.text or "").translate(LOWER) for r in rows}
    for r in got:
        ids = groups[text[r.doc_id]]
        assert (r.keep_id, r.group_size, r.kept) == (max(ids), len(ids), r.doc_id == max(ids))
        assert r.text_sha256 == hashlib.sha256(text[r.doc_id].encode()).hexdigest()
    assert exact_dedup.find_exact_duplicates(no_docs, tmp_out + "/b").count() == 0


def test_overfull_buckets_split(spark, tmp_out):
    assert exact_dedup.split_buckets([3, 0, 1, 1, 0, 0, 9, 0], 4) == [(0, 2), (2, 2), (4, 2), (6, 1), (7, 1)]
    docs = spark.range(500).select(F.col("id").alias("doc_id"), (F.col("id") % 400).cast("string").alias("text"))
    exact_dedup.build_index(docs, tmp_out + "/c", capacity=40, max_depth=6)
    index = spark.read.parquet(tmp_out + "/c/buckets")
    sizes = [r["count"] for r in index.groupBy("bucket").count().collect()]
    assert sum(sizes) == 400 and max(sizes) <= 40
    assert exact_dedup.look_up(docs, tmp_out + "/c").where("group_size = 2").count() == 200


def test_owners_tell_texts_with_one_key_apart(spark, tmp_out, odd_docs):
    def few_keys(text):
        return F.pmod(F.xxhash64(text), F.lit(3))

    want = exact_dedup.find_exact_duplicates(odd_docs, tmp_out + "/d").select("doc_id", "keep_id", "group_size", "text_sha256")
    exact_dedup.build_index(odd_docs, tmp_out + "/e", hash_text=few_keys)
    found = exact_dedup.look_up(odd_docs, tmp_out + "/e", hash_text=few_keys)
    assert sorted(found.select(*want.columns).collect()) == sorted(want.collect())


def test_triples_cover_every_close_pair():
    for four in combinations(range(8), 4):
        assert any(set(t) <= set(four) for t in simhash.TRIPLES)


def test_near_duplicates(spark, odd_docs, no_docs):
    got = simhash.find_near_duplicates(odd_docs).collect()
    assert len(got) == odd_docs.count() and simhash.find_near_duplicates(no_docs).count() == 0
    assert {r.fingerprint for r in got if r.doc_id in (0, 1, 2, 12)} == {"0" * 16}
    assert {r.component_id for r in got if r.doc_id in (5, 6, 7)} == {5}


def test_linked_fingerprints_match_brute_force(spark):
    draw = random.Random(1)
    codes = {draw.getrandbits(64) for _ in range(40)}
    for c in list(codes):
        for _ in range(8):
            codes.add(c ^ sum(1 << b for b in draw.sample(range(64), draw.randint(1, 7))))
    codes = np.array(sorted(codes), np.uint64)
    table = spark.createDataFrame([(int(c), i) for i, c in enumerate(codes.view(np.int64))], "code long, least long")
    got = {tuple(sorted(r)) for r in simhash.linked_fingerprints(table).collect()}
    near = np.bitwise_count(codes[:, None] ^ codes[None]) <= 4
    assert got == {(i, j) for i, j in zip(*map(np.ndarray.tolist, np.nonzero(near))) if i < j}


def test_links_of_a_dense_group_grow_with_its_size(spark):
    """All fingerprints lie within 2 bits of one, so within 4 of one another: two million pairs."""
    centre = 0x0123456789ABCDEF
    codes = [centre ^ sum(1 << b for b in bits) for k in range(3) for bits in combinations(range(63), k)][:2000]
    table = spark.createDataFrame([(c, i) for i, c in enumerate(codes)], "code long, least long")
    links = simhash.links_to_representatives(table)
    assert links.count() <= 56 * len(codes)
    groups = simhash._named(table, links)
    assert {r.least for r in groups.collect()} == {0} and simhash.linked_fingerprints(groups).count() == 0


def test_representatives_are_found_without_sending_postings_to_every_task(spark):
    links = simhash.links_to_representatives(spark.range(500).select(F.xxhash64("id").alias("code"), F.col("id").alias("least")))
    links.collect()
    assert "BroadcastExchange" not in links._jdf.queryExecution().executedPlan().toString()


def test_fingerprints_are_linked_without_sending_postings_to_every_task(spark):
    links = simhash.linked_fingerprints(spark.range(500).select(F.xxhash64("id").alias("code"), F.col("id").alias("least")))
    links.collect()
    assert "BroadcastExchange" not in links._jdf.queryExecution().executedPlan().toString()


def test_groups_of_fingerprints_match_brute_force(spark, monkeypatch):
    draw = random.Random(2)
    codes = [draw.getrandbits(64) for _ in range(20)]
    for _ in range(300):
        codes.append(draw.choice(codes) ^ sum(1 << b for b in draw.sample(range(64), draw.randint(0, 6))))
    signed = np.array(codes, np.uint64).view(np.int64).tolist()
    monkeypatch.setattr(simhash, "fingerprints", lambda text, width: text.cast("long"))
    docs = spark.createDataFrame([(i, str(c)) for i, c in enumerate(signed)], "doc_id long, text string")
    want = list(range(len(codes)))
    for _ in codes:
        close = [min(want[j] for j, d in enumerate(codes) if (c ^ d).bit_count() <= 4) for c in codes]
        if close == want:
            break
        want = close
    got = simhash.find_near_duplicates(docs).collect()
    assert {r.doc_id: r.component_id for r in got} == dict(enumerate(want)) and 20 <= len(set(want)) < 250


@pytest.mark.parametrize("edges, want", [
    ([(i, i + 1) for i in range(40)] + [(50, 50), (61, 60), (60, 61)], {**{i: 0 for i in range(41)}, 50: 50, 60: 60, 61: 60}),
    ([], {})])
def test_connected_components(spark, edges, want):
    got = connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert {r.node: r.component for r in got} == want and len(got) == len(want)


def five_words(text):
    w = (text or "").translate(LOWER).split()
    return Counter(tuple(w[i:i + 5]) for i in range(max(len(w) - 4, min(len(w), 1))))


def similarity(a, b):
    return (a & b).total() / max((a | b).total(), 1)


def test_benchmark_items(spark, odd_docs, no_docs):
    item = prose(50, 60).split()
    changed = [*item[:20], "other", *item[21:]]
    docs = spark.createDataFrame([
        (1, " ".join([prose(51, 90), *item, prose(52, 40)]).upper()), (2, " ".join([prose(53, 9), *changed, prose(54, 9)])),
        (3, " ".join([prose(55, 99), *item[:25]])), (4, None), (5, " ".join(item[2:])), (6, "two words")], "doc_id long, text string")
    items = spark.createDataFrame([(7, " ".join(item)), (8, None), (9, ""), (10, "Two words"), (7, " ".join(item))],
                                  "item_id long, text string")
    got = {r.doc_id: {x.item_id: x for x in r.benchmark_items}
           for r in decontaminate.find_benchmark_items(docs, items).collect()}
    assert {k: set(v) for k, v in got.items()} == {1: {7}, 2: {7}, 3: set(), 4: set(), 5: {7}, 6: {10}}
    assert (got[1][7].first_word, got[1][7].words, got[1][7].similarity) == (90, 60, 1.0)
    assert got[2][7].similarity == pytest.approx(similarity(five_words(" ".join(item)), five_words(" ".join(changed))))
    assert decontaminate.find_benchmark_items(odd_docs, items.limit(0)).where("size(benchmark_items) > 0").count() == 0
    assert decontaminate.find_benchmark_items(no_docs, items).count() == 0


def test_compact_windows_cover_every_run():
    values = np.random.default_rng(3).integers(0, 60, 300).astype(np.uint64)
    windows = passages.compact_windows(values, 12)
    for i in range(300):
        for j in range(i + 11, min(i + 40, 300)):
            at = i + int(values[i:j + 1].argmin())
            assert sum(c == at and a <= i and j <= b for c, a, b in windows) == 1


def test_repeated_passages(spark, odd_docs, no_docs):
    passage = prose(70, 60)
    edited = passage.split()
    edited[30:30] = ["added"]
    docs = spark.createDataFrame([
        (1, f"{prose(71, 200)} {passage} {prose(72, 10)}"), (2, f"é {prose(73, 30)} {passage.upper()}"), (3, prose(74, 300)),
        (4, " ".join([prose(75, 70), *edited, prose(76, 70)])), (5, " ".join(passage.split()[:40])), (6, None)], "doc_id long, text string")
    text = {r.doc_id: (r.text or "").encode() for r in docs.collect()}
    got = passages.find_repeated_passages(docs).collect()
    assert {r.doc_id for r in got} == {2, 4}
    for r in got:
        a, b = text[r.doc_id][r.start:r.end].decode(), text[r.earlier_id][r.earlier_start:r.earlier_end].decode()
        assert r.words == len(a.split()) >= 50 and r.earlier_id < r.doc_id
        assert r.similarity == pytest.approx(similarity(five_words(a), five_words(b))) and r.similarity >= 0.8
    assert {r.doc_id for r in passages.find_repeated_passages(odd_docs).collect()} >= {6, 7}
    assert passages.find_repeated_passages(no_docs).count() == 0


def test_passages_beside_unequal_parts_are_found(spark):
    one, other, few = prose(80, 70), prose(81, 60), "echo " * 55
    docs = spark.createDataFrame([
        (1, f"{one} {prose(82, 45)} {other}"), (2, f"{one} {other}"), (3, f"{prose(83, 9)} {few}"),
        (4, f"{few * 3} {prose(84, 9)}")], "doc_id long, text string")
    found = {(r.doc_id, r.earlier_id, r.words) for r in passages.find_repeated_passages(docs).collect()}
    assert found == {(2, 1, 70), (2, 1, 60), (4, 3, 55)}


def test_passages_that_an_earlier_document_quotes_in_part(spark):
    rows, cases = [], 40
    for n in range(cases):
        passage = prose(1000 + n, 50 + n % 2 * 10).split()
        quoted = passage[:45] if n % 3 else passage[-45:]
        for i, words in enumerate((quoted, passage, passage)):
            rows.append((4 * n + i, " ".join([prose(5000 + 4 * n + i, 60), *words, prose(9000 + 4 * n + i, 60)])))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {(r.doc_id, r.earlier_id) for r in passages.find_repeated_passages(docs).collect()}
    assert found >= {(4 * n + 2, 4 * n + 1) for n in range(cases)}


def test_every_earlier_document_with_a_passage_is_named(spark):
    """Made-up texts: six share a passage, and one is there twice."""
    passage = prose(60, 60)
    texts = [f"{prose(600 + n, 70)} {passage} {prose(700 + n, 70)}" for n in range(6)]
    docs = spark.createDataFrame([*enumerate(texts), (6, texts[5].upper())], "doc_id long, text string")
    found = {(r.doc_id, r.earlier_id, r.words) for r in passages.find_repeated_passages(docs).collect()}
    assert found == {(a, b, 60) for a in range(6) for b in range(a)} | {(6, 5, 200)}


def test_partners_are_the_first_and_the_last_before(spark, monkeypatch):
    monkeypatch.setattr(passages, "PART", 2)
    ids = {1: [3], 2: [4, 5, 9, 10, 11, 30], 3: [7, 8]}
    rows = [(k, d, d << 32 | 60 + d) for k, ds in ids.items() for d in ds]
    found = passages.earlier_partners(spark.createDataFrame(rows, "key long, doc_id long, span long")).collect()
    want = {(d, p) for ds in ids.values() for n, d in enumerate(ds) for p in ds[:n]}
    assert sorted((r.doc_id, r.partner.id) for r in found) == sorted(want)
    assert all((r.begin, r.end, r.partner.begin) == (r.doc_id, 60 + r.doc_id, r.partner.id) for r in found)


def test_words_added_on_either_side_are_allowed():
    short = prose(85, 64).split()
    long = [*short[:32], *prose(86, 5).split(), *short[32:]]
    for a, b in ((short, long), (long, short)):
        a, b = (" ".join([prose(len(x), 90), *x, prose(100 + len(x), 90)]) for x in (a, b))
        one, other = (split_words(np.frombuffer(x.encode(), np.uint8), np.array([0, len(x)])) for x in (a, b))
        (found,) = passages.compare_pieces(one, other)
        assert found[-1] == pytest.approx(56 / 69)


def test_item_index_selects_and_keeps_every_close_item():
    """Against a scan of all fingerprints, and for items edited down to a similarity of 0.8."""
    draw = np.random.default_rng(3)
    items = [draw.integers(0, 2**64, n, np.uint64) for n in draw.integers(9, 200, 1000)]
    index = decontaminate.ItemIndex(5, list(enumerate(items)))
    strangers = [decontaminate._fingerprint(draw.integers(0, 2**64, 99, np.uint64)) for _ in range(200)]
    assert np.mean([len(index.proposed(c)) for c in strangers]) < 0.25 * len(items)
    found = 0
    for n, item in enumerate(items):
        edited = item.copy()
        edited[:len(item) // 9] = draw.integers(0, 2**64, len(item) // 9, np.uint64)
        assert decontaminate.weighted_similarity(item, edited) >= decontaminate.SIMILARITY
        code = decontaminate._fingerprint(edited)
        distance = np.bitwise_count(index.codes ^ code).sum(1, dtype=int)
        assert index.near(code).tolist() == np.flatnonzero(distance <= decontaminate.RADIUS).tolist()
        found += n in index.near(code)
    assert found >= 0.995 * len(items)


def test_passes_over_a_large_benchmark_are_stored_one_by_one(spark, odd_docs, monkeypatch):
    items = spark.createDataFrame([(i, prose(i, 60)) for i in range(1, 9)] + [(9, prose(1, 80))], "item_id long, text string")

    def rows(found):
        return sorted((r.doc_id, str(r.text), str(r.source), sorted(r.benchmark_items)) for r in found.collect())

    whole = rows(decontaminate.find_benchmark_items(odd_docs, items))
    monkeypatch.setattr(decontaminate, "ITEMS", 3)
    found = decontaminate.find_benchmark_items(odd_docs, items)
    assert rows(found) == whole and any(len(r[-1]) > 1 for r in whole)
    assert "EvalPython" not in found._jdf.queryExecution().toString()  # no index is left in the plan
