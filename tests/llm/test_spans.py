"""Personal data and secrets, compared with Python's regular expressions. All values are made up."""

import re

from matchform.llm import pii, secrets

CARD, IBAN = "4111 1111 1111 1111", "DE89 3704 0044 0532 0130 00"
TEXTS = [None, "", f"é mail a.b@c.de_f@g.hi, ip 10.0.0.300 and 1.2.3.4.5.6.7.8, card {CARD}, not 4111111111111112",
         f"call +49 (30) 123-456 or +1 2; {IBAN}, DE88 3704 0044 0532 0130 00; ssn 123-45-6789, order 123-45-6789",
         "a" * 50_000 + "@" + "b." * 20_000 + "c", "1" * 100_000, "x@y.z " * 3000]


def base_spans(text):
    """Plain patterns, each kind on its own."""
    def luhn(d):
        return sum(sum(divmod(int(c) * (1 + i % 2), 10)) for i, c in enumerate(reversed(d))) % 10 == 0

    rules = [("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda v, d: True),
             ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda v, d: all(int(x) < 256 for x in v.split("."))),
             ("card", r"[0-9]([\x20-]?[0-9])+", lambda v, d: 13 <= len(d) <= 19 and luhn(d)),
             ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda v, d: 9 <= len(d) <= 15)]
    return [(k, *m.span()) for k, p, ok in rules for m in re.finditer(p, text) if ok(m[0], re.sub("[^0-9]", "", m[0]))]


def test_personal_data(spark):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    for r in pii.find_personal_data(docs).collect():
        found = [(s.kind, s.start, s.end) for s in r.personal_data]
        text = r.text or ""
        if len(text) < 50_000:  # the plain patterns need quadratic time on the longest runs
            assert [s for s in found if s[0] in ("email", "ip", "card", "phone")] == base_spans(text)
        more = [text[a:b] for k, a, b in found if k in ("iban", "ssn")]
        assert more == ([IBAN, "123-45-6789"] if "ssn" in text else [])
    scores = {s.kind: s.score for r in pii.find_personal_data(docs.where("doc_id = 2")).collect() for s in r.personal_data}
    assert scores["card"] == 1.0  # the word card stands nearby


def test_secrets_and_ledger(spark, tmp_out, odd_docs):
    # Made-up credentials.
    leak = 'Ü PASSWORD = "hunter2-long" token:abc AKIA' + "Z9" * 8 + " " + "0af1" * 7 + " api_key=" + "f" * 24
    rows = [(1, leak), (2, leak), (3, None), (4, "nothing"), (4, "nothing")]
    versions = spark.createDataFrame(rows, "path long, text string")
    want = [("assign", leak[2:26]), ("access", "AKIA" + "Z9" * 8), ("hex", "0af1" * 7),
            ("assign", "api_key=" + "f" * 24), ("hex", "f" * 24)]
    for _ in range(2):  # the second run finds every content in the ledger
        got = secrets.scan_versions(versions, tmp_out).collect()
        assert sorted(r.path for r in got) == [1, 2, 3, 4, 4]
        for r in got:
            assert [(s.kind, leak[s.start:s.end]) for s in r.secrets] == (want if r.path < 3 else [])
    ledger = spark.read.parquet(tmp_out)
    assert ledger.count() == ledger.select("blob").distinct().count() == 3
    assert secrets.scan_versions(odd_docs, tmp_out).count() == odd_docs.count()
    assert ledger.sparkSession.read.parquet(tmp_out).count() > 3
