"""Personal data in texts: patterns propose spans, checksums confirm them, nearby words adjust their score.

E-mail and IP addresses, payment cards and international phone numbers are
reported wherever they are well formed. Account numbers (IBAN), social security
numbers and national phone numbers are reported if their score is high enough;
without a checksum they need a word nearby that names them.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trailmap.llm.wordhash import slices_by_size
from trailmap.sources.tables import read_table

#: Kinds reported whenever well formed, and kinds that must reach LEAST_SCORE; in order of output.
CERTAIN = ("email", "ip", "card", "phone")
SCORED = ("iban", "ssn", "local_phone")
LEAST_SCORE = 0.5
#: Characters before and after a span in which words count as nearby.
NEARBY = 40


class Span(NamedTuple):
    kind: str
    start: int
    end: int
    score: float


# A local part holds no @, so the run of its characters before an @ is found by looking back from there.
_AT_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL_PART = re.compile(r"[A-Za-z0-9._%+-]+\Z")
# No address starts inside a run of digits, so such places aren't tried.
_IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
# Only the country is consumed, so an account that follows directly is tried too.
_IBAN = re.compile(r"(?<![A-Za-z0-9])([A-Z]{2})(?=([0-9]{2}(?: ?[A-Z0-9]){11,30}))")
_SSN = re.compile(r"(?<![0-9-])(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}(?![0-9-])")
_LOCAL_PHONE = re.compile(r"(?<![0-9+.-])\(?[0-9]{2,5}\)?(?:[ ./-][0-9]{2,5}){1,4}(?![0-9-])")

#: Characters of an IBAN by country.
IBAN_LENGTHS = {
    "AD": 24, "AE": 23, "AT": 20, "BE": 16, "BG": 22, "CH": 21, "CY": 28, "CZ": 24, "DE": 22, "DK": 18,
    "EE": 20, "ES": 24, "FI": 18, "FR": 27, "GB": 22, "GR": 27, "HR": 21, "HU": 28, "IE": 22, "IL": 23,
    "IS": 26, "IT": 27, "LI": 21, "LT": 20, "LU": 20, "LV": 21, "MC": 27, "MT": 31, "NL": 18, "NO": 15,
    "PL": 28, "PT": 25, "RO": 24, "SA": 24, "SE": 24, "SI": 19, "SK": 24, "SM": 27, "TR": 26, "UA": 29,
}

#: Score of a well-formed span by kind, before its surroundings are read.
FIRST_SCORE = {"email": 0.9, "ip": 0.6, "card": 0.7, "phone": 0.7, "iban": 0.9, "ssn": 0.3, "local_phone": 0.2}

#: Words (lower case) that name the kind when they stand nearby.
NAMED_BY = {
    "email": {"email", "mail", "contact", "correo", "courriel", "kontakt"},
    "ip": {"ip", "address", "host", "server", "login", "adresse", "dirección"},
    "card": {"card", "credit", "debit", "visa", "mastercard", "amex", "karte", "kreditkarte", "carte", "tarjeta"},
    "phone": {"phone", "tel", "telephone", "call", "mobile", "cell", "fax", "telefon", "handy", "téléphone", "teléfono", "móvil"},
    "iban": {"iban", "account", "bank", "konto", "compte", "cuenta"},
    "ssn": {"ssn", "social", "security"},
}
NAMED_BY["local_phone"] = NAMED_BY["phone"]
#: Words that tell that a number nearby stands for a thing, not a person.
OTHER_NUMBERS = {"version", "isbn", "issn", "invoice", "order", "serial", "part", "build", "release", "rechnung", "facture", "factura"}
_WORD = re.compile(r"[^\W\d_]+")


def passes_luhn(digits: str) -> bool:
    """The check digit of payment cards."""
    doubled = [int(d) for d in digits[-2::-2]]
    return (sum(int(d) for d in digits[-1::-2]) + sum(2 * d - 9 * (d > 4) for d in doubled)) % 10 == 0


def passes_mod97(account: str) -> bool:
    """The check digits of account numbers: 1 remains modulo 97, letters counting from A = 10."""
    return int("".join(str(int(c, 36)) for c in account[4:] + account[:4])) % 97 == 1


def _digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def _emails(text: str) -> Iterator[tuple[int, int]]:
    free = 0
    for domain in _AT_DOMAIN.finditer(text):
        # Text up to the @ before this one can't belong to the local part.
        local = _LOCAL_PART.search(text, max(free, text.rfind("@", free, domain.start()) + 1), domain.start())
        if local:
            yield local.start(), domain.end()
            free = domain.end()


def _ibans(text: str) -> Iterator[tuple[int, int]]:
    for found in _IBAN.finditer(text):
        places = [i for i in range(found.start(), found.end(2)) if text[i] != " "]
        length = IBAN_LENGTHS.get(found[1], len(places) + 1)
        if length > len(places):
            continue
        end = places[length - 1] + 1
        if not text[end : end + 1].isalnum() and passes_mod97("".join(text[i] for i in places[:length])):
            yield found.start(), end


def _well_formed(text: str) -> Iterator[tuple[str, int, int]]:
    """Spans that patterns propose and number checks confirm."""
    for start, end in _emails(text):
        yield "email", start, end
    for found in _IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in found[0].split(".")):
            yield "ip", *found.span()
    for found in _CARD.finditer(text):
        digits = _digits(found[0])
        if 13 <= len(digits) <= 19 and passes_luhn(digits):
            yield "card", *found.span()
    for found in _PHONE.finditer(text):
        if 9 <= len(_digits(found[0])) <= 15:
            yield "phone", *found.span()
    for start, end in _ibans(text):
        yield "iban", start, end
    for found in _SSN.finditer(text):
        yield "ssn", *found.span()
    for found in _LOCAL_PHONE.finditer(text):
        if 7 <= len(_digits(found[0])) <= 12:
            yield "local_phone", *found.span()


def score(text: str, kind: str, start: int, end: int) -> float:
    """How surely a well-formed span is personal data, from 0 to 1, by the words around it."""
    around = f"{text[max(0, start - NEARBY) : start]} {text[end : end + NEARBY]}"
    words = {w.lower() for w in _WORD.findall(around)}
    value = FIRST_SCORE[kind] + 0.4 * bool(words & NAMED_BY[kind]) - 0.3 * bool(words & OTHER_NUMBERS)
    return round(min(1.0, max(0.0, value)), 2)


def spans_in(text: str) -> list[Span]:
    """All personal data in a text, by kind, then place.

    Scored kinds don't overlap anything else that is reported; where two of them
    overlap, the higher score stays, then the earlier span.
    """
    if not any(c in text for c in "@0123456789"):
        return []
    found = [Span(kind, start, end, score(text, kind, start, end)) for kind, start, end in _well_formed(text)]
    kept = [s for s in found if s.kind in CERTAIN]
    maybe = [s for s in found if s.kind in SCORED and s.score >= LEAST_SCORE]
    if maybe:
        taken = bytearray(len(text))
        for s in kept:
            taken[s.start : s.end] = b"\1" * (s.end - s.start)
        for s in sorted(maybe, key=lambda s: (-s.score, s.start, s.kind)):
            if not any(taken[s.start : s.end]):
                taken[s.start : s.end] = b"\1" * (s.end - s.start)
                kept.append(s)
    kinds = CERTAIN + SCORED
    return sorted(kept, key=lambda s: (kinds.index(s.kind), s.start))


_SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("score", pa.float64())]))


def _find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for whole in batches:
        for batch in slices_by_size(whole, [1]):
            spans = [[s._asdict() for s in spans_in(text.as_py() or "")] for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(spans, _SPANS)], ["id", "spans"])


def personal_data(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``<id>, spans`` for every row of ``docs``.

    ``spans`` lists (kind, start, end, score) in code points, the end exclusive,
    by kind and place. Each row is judged by itself and whole, in time that grows
    with its length, so repeated rows and null ids get their own result. Null and
    empty texts have no spans. An empty table gives an empty result; other columns
    aren't read.
    """
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    id_type = texts.schema["id"].dataType.simpleString()
    found = texts.mapInArrow(_find, f"id {id_type}, spans array<struct<kind:string,start:int,end:int,score:double>>")
    return found.withColumnRenamed("id", id_column)


def _of_kinds(*kinds: str) -> Column:
    return F.filter("spans", lambda s: s["kind"].isin(*kinds))


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Personal data in the ``documents`` table: counts of the certain kinds, their digest, and all spans as text."""
    found = personal_data(read_table(spark, sf_dir, "documents"))
    counts = [F.size(_of_kinds(kind)).cast("long").alias(f"n_{kind}") for kind in CERTAIN]
    digest = F.sha2(_listed(_of_kinds(*CERTAIN)), 256)
    return found.select("doc_id", *counts, digest.alias("base_sha256"), _listed(F.col("spans")).alias("spans"))
