"""Personal data against the plain patterns, and the scored kinds on made-up texts."""

import hashlib
import os
import random
import re
import time

from trailmap.llm.personal_data import document_personal_data, personal_data, spans_in
from trailmap.sources.tables import read_table


def plain_luhn(digits):
    total = 0
    for i, d in enumerate(reversed(digits)):
        n = int(d) * (1 + i % 2)
        total += n - 9 if n > 9 else n
    return total % 10 == 0


def brute_spans(text):
    """The certain kinds, by the plain patterns."""
    out = []
    for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text):
        out.append(("email", *m.span()))
    for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text):
        if all(int(x) <= 255 for x in m[0].split(".")):
            out.append(("ip", *m.span()))
    for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
        digits = re.sub("[^0-9]", "", m[0])
        if 13 <= len(digits) <= 19 and plain_luhn(digits):
            out.append(("card", *m.span()))
    for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text):
        if 9 <= len(re.sub("[^0-9]", "", m[0])) <= 15:
            out.append(("phone", *m.span()))
    return out


def certain(text):
    return [s[:3] for s in spans_in(text) if s.kind in ("email", "ip", "card", "phone")]


def test_random_strings():
    rng = random.Random(8)
    pieces = ["@", "a", "b.c", ".", "..", "-", "+1", "+", "7", "255", "256", "00", " ", "é", "(", ")", "@x.y", "4111 1111 1111 1111", "1.2.3.4", "\n", "%", "5500-0000-0000-0004", "+49 30 1234567"]
    for _ in range(30_000):
        text = "".join(rng.choice(pieces) for _ in range(rng.randrange(14)))
        assert certain(text) == brute_spans(text), text


def test_scored_kinds():
    """Numbers here are made up or published examples."""
    text = "Bank: GB82 WEST 1234 5698 7654 32 AND DE89370400440532013000. Not GB83 WEST 1234 5698 7654 32."
    assert [(s.kind, text[s.start : s.end]) for s in spans_in(text)] == [("iban", "GB82 WEST 1234 5698 7654 32"), ("iban", "DE89370400440532013000")]
    assert [s.kind for s in spans_in("my SSN is 123-45-6789")] == ["ssn"]
    assert [s.kind for s in spans_in("Tel. (030) 123 4567 or 555-867-5309")] == ["local_phone", "local_phone"]
    assert spans_in("part 123-45-6789 and lot 030 123 4567, 2024 10 12") == []
    near, far = "credit card 4111111111111111", "order 4111111111111111"
    assert spans_in(near)[0].score > spans_in(far)[0].score


def test_time_grows_with_length():
    started = time.time()
    for piece in ("a", "7", "7.", "7 ", "+7", "@", "a@", "A9", "GB82 ", "(1) ", "12-"):
        spans_in(piece * (1_000_000 // len(piece)))
    assert time.time() - started < 60


def test_odd_rows(spark):
    mail = "é x@y.example z"  # made up
    rows = [(1, None), (2, ""), (3, mail), (3, mail), (None, mail)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 AS id", "'x' AS spans", "2 AS kind")
    got = sorted((str(r.doc_id), [tuple(s)[:3] for s in r.spans]) for r in personal_data(docs).collect())
    found = [("email", 2, 13)]
    assert got == [("1", []), ("2", []), ("3", found), ("3", found), ("None", found)]
    assert personal_data(docs.limit(0)).count() == 0


def test_sample_tables(spark, data_dir):
    for folder in ("sf0.01", "odd"):
        path = os.path.join(data_dir, folder)
        texts = {r.doc_id: r.text or "" for r in read_table(spark, path, "documents").collect()}
        rows = document_personal_data(spark, path).collect()
        assert len(rows) == len(texts)
        for row in rows:
            spans = brute_spans(texts[row.doc_id])
            listed = ",".join(f"{k}:{a}:{b}" for k, a, b in spans)
            assert row.base_sha256 == hashlib.sha256(listed.encode()).hexdigest()
            assert [row.n_email, row.n_ip, row.n_card, row.n_phone] == [sum(s[0] == k for s in spans) for k in ("email", "ip", "card", "phone")]
            assert set(listed.split(",")) - {""} <= set(row.spans.split(","))
