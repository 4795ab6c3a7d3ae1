"""Find and mask personal data by expanding anchors.

One Aho-Corasick pass over a text finds the anchors: at-signs, plus signs, digits, URL
schemes and words that announce an account. From each anchor a small parser reads the
boundaries of the item around it and checks the item.
"""

from __future__ import annotations

import hashlib
import re
import string
from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from cairn.session import read_table

#: Kinds in the order in which spans with the same start are listed. The first four
#: are the base kinds; web addresses, announced accounts and secrets come on top.
KINDS = ("email", "ip", "card", "phone", "url", "account", "secret")
BASE_KINDS = KINDS[:4]
CUES = ("account", "acct", "iban", "passport", "ssn", "user id", "customer id", "employee id")

#: Words that name a secret, where a value is assigned to them.
SECRET_CUES = ("token", "secret", "password", "passwd", "api key", "api_key", "apikey", "access key",
               "access_key", "private key", "private_key")

LOCAL = frozenset(string.ascii_letters + string.digits + "._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
IP = re.compile(r"[0-9]++(?:\.[0-9]++){3}")
DIGITS = re.compile(r"[0-9]+")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
URL = re.compile(r"://[^\s<>\"'\\^`{|}]+")
URL_TAIL = ".,;:!?)]"
ACCOUNT = re.compile(r"(?:[ ]?(?:no\.?|number|#))?[ ]?[:=#]?[ ]?([A-Z]{0,4}[0-9][A-Z0-9-]{3,33})(?![A-Za-z0-9])")

SECRET = re.compile(r"""["']?[ ]{0,3}(?::=|=>|[:=])[ ]{0,3}["']?([^\s"',;<>]{8,})""")


class Span(NamedTuple):
    """Code points ``start`` to ``end`` (exclusive); ``kind`` is a place in KINDS."""

    start: int
    kind: int
    end: int

    def __str__(self) -> str:
        return f"{KINDS[self.kind]}:{self.start}:{self.end}"


@cache
def anchors():
    """The automaton; built once per process."""
    import ahocorasick

    automaton = ahocorasick.Automaton()
    for digit in string.digits:
        automaton.add_word(digit, "digit")
    for cue in CUES:
        for form in (cue, cue.capitalize(), cue.upper()):
            automaton.add_word(form, "cue")
    for cue in SECRET_CUES:
        for form in (cue, cue.capitalize(), cue.upper()):
            automaton.add_word(form, "secret")
    for anchor, kind in (("@", "at"), ("+", "plus"), ("://", "scheme")):
        automaton.add_word(anchor, kind)
    automaton.make_automaton()
    return automaton


def passes_luhn(digits: str) -> bool:
    twice = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(twice)) % 10 == 0


def only_digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def find_spans(text: str) -> list[Span]:
    """All personal data of one text, by start and then kind.

    Items of a kind are found from left to right and don't overlap. A candidate that
    fails its check is dropped, and the search goes on behind it.
    """
    spans = []
    email_from = ip_from = card_from = url_from = secret_from = 0
    for last, anchor in anchors().iter(text):
        if anchor == "digit":
            if last >= card_from:
                card_from = last + 1
                if found := CARD.match(text, last):
                    card_from = found.end()
                    digits = only_digits(found[0])
                    if 14 <= len(digits) <= 19 and passes_luhn(digits):
                        spans.append(Span(last, 2, card_from))
            if last >= ip_from:
                if found := IP.match(text, last):
                    ip_from = found.end()
                    if all(
                            len(part) <= 3 and int(part or 0) <= 255
                            for part in (p.lstrip("0") for p in found[0].split("."))):
                        spans.append(Span(last, 1, ip_from))
                else:
                    ip_from = DIGITS.match(text, last).end()
        elif anchor == "at":
            start = last
            while start > email_from and text[start - 1] in LOCAL:
                start -= 1
            if start < last and (found := DOMAIN.match(text, last + 1)):
                email_from = found.end()
                spans.append(Span(start, 0, email_from))
            else:
                email_from = last + 1
        elif anchor == "plus":
            if (found := PHONE.match(text, last)) and 10 <= len(only_digits(found[0])) <= 15:
                spans.append(Span(last, 3, found.end()))
        elif anchor == "scheme":
            at = start = last - 2
            while start > url_from and at - start < 12 and text[start - 1] in string.ascii_letters:
                start -= 1
            if start < at and (found := URL.match(text, at)):
                url_from = at + len(found[0].rstrip(URL_TAIL))
                if url_from > at + 3:
                    spans.append(Span(start, 4, url_from))
        elif anchor == "secret":
            if last >= secret_from and (found := SECRET.match(text, last + 1)):
                secret_from = found.end(1)
                spans.append(Span(found.start(1), 6, secret_from))
        elif found := ACCOUNT.match(text, last + 1):
            spans.append(Span(found.start(1), 5, found.end(1)))
    return sorted(spans)


def mask(text: str, spans: list[Span]) -> str:
    """Replace each span by its kind in brackets; overlapping spans go together under the first."""
    out, at, upto = [], 0, -1
    for span in spans:
        if span.start >= upto:
            out += [text[at:span.start], f"[{KINDS[span.kind].upper()}]"]
        upto = at = max(upto, span.end)
    return "".join([*out, text[at:]])


def masked(text: Column) -> Column:
    """The column with all personal data masked; null stays null."""
    @F.pandas_udf("string")
    def apply(texts):
        return texts.map(lambda t: t if t is None else mask(t, find_spans(t)))

    return apply(text.cast("string"))


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Every item of personal data in each row of ``docs`` (``doc_id``, ``text``).

    Returns ``doc_id`` and ``spans``, an array of (``start``, ``end``, ``kind``). A null or
    empty text has none. Each row stands for itself, so repeated rows repeat.
    """
    kind = "array<struct<start: int, end: int, kind: string>>"

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        item = pa.struct({"start": pa.int32(), "end": pa.int32(), "kind": pa.string()})
        for batch in batches:
            found = [[{"start": s.start, "end": s.end, "kind": KINDS[s.kind]}
                      for s in find_spans(text)] if text else []
                     for text in (value.as_py() for value in batch["text"])]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(found, pa.list_(item))], ["doc_id", "spans"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(
        find, f"doc_id long, spans {kind}")


def personal_data_digests(spark: SparkSession, root: str) -> DataFrame:
    """Per document: how many items of each base kind, their digest, and all spans."""
    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(
            ":", s["kind"], s["start"], s["end"])), ",")

    found = find_personal_data(read_table(spark, root, "documents"))
    base = F.filter("spans", lambda s: s["kind"].isin(*BASE_KINDS))
    kinds = F.transform("spans", lambda s: s["kind"])
    counts = [F.size(F.array_remove(kinds, kind)).cast("long") for kind in BASE_KINDS]
    counts = [(F.size(kinds) - n).alias(f"n_{kind}") for n, kind in zip(counts, BASE_KINDS)]
    return found.select("doc_id", *counts, F.sha2(listed(base), 256).alias("base_sha256"),
                        listed(F.col("spans")).alias("spans"))
