"""Personal data: patterns propose spans, checksums confirm them, and words
nearby raise or lower how sure we are."""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from stationwatch.llm.tables import schema_of
from stationwatch.session import ship_package

# Kinds in the order in which spans with one start are listed.
KINDS = ("email", "ip", "card", "phone", "iban", "ssn")

LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A number is tried from its first digit only: a later start can't do better.
IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
IBAN = re.compile(r"(?<![0-9A-Za-z])[A-Z]{2}[0-9]{2}(?:\x20?[0-9A-Z]){11,30}(?![0-9A-Za-z])")
# How long an account number is depends on its country.
IBAN_LENGTHS = {country: int(length) for length, countries in (entry.split(":") for entry in (
    "15:NO 16:BE 18:DK,FI,FK,FO,GL,NL,SD 19:MK,SI 20:AT,BA,EE,KZ,LT,LU,MN,XK 21:CH,HR,LI,LV "
    "22:BG,BH,CR,DE,GB,GE,IE,ME,RS,VA 23:AE,GI,IL,IQ,OM,SO,TL 24:AD,CZ,ES,MD,PK,RO,SA,SE,SK,TN,VG "
    "25:LY,PT,ST 26:IS,TR 27:BI,DJ,FR,GR,IT,MC,MR,SM 28:AL,AZ,BY,CY,DO,GT,HN,HU,LB,NI,PL,SV "
    "29:BR,EG,PS,QA,UA 30:JO,KW,MU,YE 31:MT,SC 32:LC 33:RU"
).split()) for country in countries.split(",")}
SSN = re.compile(r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])")

# How sure a confirmed span is by itself, and words nearby that make it surer.
# A social security number has no checksum, so it needs such a word.
SURE = {"email": 0.9, "ip": 0.6, "card": 0.8, "phone": 0.6, "iban": 0.9, "ssn": 0.3}
WORDS = {
    "email": re.compile(r"\b(?:e-?mail|contact|write)\b", re.I),
    "ip": re.compile(r"\b(?:ip|address|host|server|login)\b", re.I),
    "card": re.compile(r"\b(?:card|credit|visa|mastercard|payment)\b", re.I),
    "phone": re.compile(r"\b(?:phone|tel|call|mobile|fax)\b", re.I),
    "iban": re.compile(r"\b(?:iban|account|bank|transfer)\b", re.I),
    "ssn": re.compile(r"\b(?:ssn|social security)\b", re.I),
}
NEARBY = 40
NEAR_WORD = 0.3
LEAST = 0.5

SPANS = "spans array<struct<kind: string, start: long, end: long, score: double>>"


def luhn(digits: str) -> bool:
    """True if every second digit from the right, doubled, completes a sum that ends in 0."""
    total = sum(map(int, digits[-1::-2])) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def mod97(account: str) -> bool:
    """True if an account number's check digits are right (letters count from A = 10)."""
    rest = 0
    for c in account[4:] + account[:4]:
        rest = (rest * (100 if c.isalpha() else 10) + int(c, 36)) % 97
    return rest == 1


def digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Each @ has one candidate: the allowed characters before it that no earlier
    address holds. So a long run without an @ is never searched again and again."""
    last, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > last and text[start - 1] in LOCAL:
            start -= 1
        found = DOMAIN.match(text, at) if start < at else None
        if found:
            last = found.end()
            yield start, last
        at = text.find("@", max(last, at + 1))


def accounts(text: str) -> Iterator[tuple[int, int]]:
    """Account numbers. Capitals or digits that follow one match the pattern too,
    so it ends with the group that completes its country's length, or, if the
    country is not listed, with the last group for which the check digits hold."""
    found = IBAN.search(text)
    while found:
        start, after = found.start(), found.start() + 1
        ends = [start + i for i, c in enumerate(found[0]) if c == " "] + [found.end()]
        for end in reversed(ends):
            number = text[start:end].replace(" ", "")
            if 15 <= len(number) == IBAN_LENGTHS.get(number[:2], len(number)) and mod97(number):
                yield start, end
                after = end
                break
        found = IBAN.search(text, after)


def proposed(text: str) -> Iterator[tuple[str, int, int]]:
    """Spans that match a pattern and pass its check."""
    yield from (("email", *span) for span in emails(text))
    for m in IP.finditer(text):
        if all(len(x.lstrip("0")) < 4 and int(x[-3:]) < 256 for x in m[0].split(".")):
            yield "ip", *m.span()
    for m in CARD.finditer(text):
        if len(m[0]) > 13 and 14 <= len(d := digits(m[0])) <= 19 and luhn(d):
            yield "card", *m.span()
    for m in PHONE.finditer(text):
        if 10 <= len(digits(m[0])) <= 15:
            yield "phone", *m.span()
    yield from (("iban", *span) for span in accounts(text))
    yield from (("ssn", *m.span()) for m in SSN.finditer(text))


def personal_spans(text: str | None) -> list[dict]:
    """Kind, start, end (code points, end exclusive) and score of all spans, by start, then kind."""
    found = []
    text = text or ""
    for kind, start, end in proposed(text):
        near = WORDS[kind].search(text[max(0, start - NEARBY) : start]) or WORDS[kind].search(text[end : end + NEARBY])
        score = min(1.0, SURE[kind] + NEAR_WORD * bool(near))
        if score >= LEAST:
            found.append({"kind": kind, "start": start, "end": end, "score": score})
    return sorted(found, key=lambda s: (s["start"], KINDS.index(s["kind"])))


def find_personal_data(docs: DataFrame) -> DataFrame:
    """doc_id and the personal `spans` of every row of `docs` (doc_id, text). A
    null or empty text has none; repeated rows are treated alike."""
    ship_package(docs.sparkSession)
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("score", pa.float64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            spans = pa.array([personal_spans(t.as_py()) for t in b["text"]], kind)
            yield pa.RecordBatch.from_arrays([b["doc_id"], spans], ["doc_id", "spans"])

    rows = docs.select("doc_id", "text")
    return rows.mapInArrow(run, schema_of(rows, ["doc_id"], SPANS))
