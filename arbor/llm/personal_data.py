"""Personal data in texts, plain or disguised, with exact source offsets.

Plain e-mail addresses, IP addresses, card and phone numbers are found by
pattern. Disguised ones are found after a chain of transducers has rewritten
the text: lookalike characters become plain ones, spelled digits become
digits, and "at" and "dot" become signs. Every rewritten character remembers
the stretch of source text it came from, so spans always refer to the source.
"""

from __future__ import annotations

import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from arbor.llm.bytewise import ALPHANUMERIC, LOWER, Vocabulary, hash_words, text_blocks, word_bounds, word_hashes
from arbor.runtime import ship_package

KINDS = ("email", "ip", "card", "phone")
Span = tuple[str, int, int]

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
_CARD = re.compile(r"(?<![0-9])[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGIT = re.compile("[0-9]")


def _luhn(digits: str) -> bool:
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[::-2]))) % 10 == 0


def plain_spans(text: str) -> list[Span]:
    """Undisguised items: leftmost matches, not overlapping within a kind."""
    found, done, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        match = _DOMAIN.match(text, at + 1) if start < at else None
        if match:
            found.append(("email", start, match.end()))
            done = match.end()
        else:
            done = at + 1
        at = text.find("@", done)
    if not _DIGIT.search(text):
        return found
    for m in _IP.finditer(text):
        if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split(".")):
            found.append(("ip", *m.span()))
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 14:
            digits = m[0].replace(" ", "").replace("-", "")
            if 14 <= len(digits) <= 19 and _luhn(digits):
                found.append(("card", *m.span()))
    if "+" in text:
        found += [("phone", *m.span()) for m in _PHONE.finditer(text) if 10 <= sum(c.isdigit() for c in m[0]) <= 15]
    return found


# Lookalikes of ASCII letters in the Cyrillic and Greek alphabets, in pairs.
_LOOKALIKES = ("аa еe оo рp сc уy хx іi јj ѕs ԁd һh ԛq ԝw АA ВB ЕE КK МM НH ОO РP СC ТT УY ХX ІI ЈJ ЅS "
               "αa οo ρp νv ιi υu κk ΑA ΒB ΕE ΖZ ΗH ΙI ΚK ΜM ΝN ΟO ΡP ΤT ΥY ΧX")
_PLAIN = {pair[0]: pair[1] for pair in _LOOKALIKES.split()}
_PLAIN |= {chr(c): chr(c - 0xFEE0) for c in range(0xFF01, 0xFF5F)}  # full-width forms
_PLAIN |= {chr(zero + d): str(d) for zero in (0x660, 0x6F0, 0x966) for d in range(10)}
_PLAIN |= {"\ufe6b": "@", "\u3002": ".", "\u2024": ".", "\ufe52": "."}
_PLAIN |= dict.fromkeys("\u00ad\u200b\u200c\u200d\u2060\ufeff", "")  # invisible
_PLAIN |= dict.fromkeys("\u00a0\u2009\u202f", " ") | dict.fromkeys("\u2010\u2011\u2012\u2013\u2212", "-")
_LOOKALIKE = re.compile("[" + re.escape("".join(_PLAIN)) + "]")

# Digits from 0 to 9 in English, German, French and Spanish.
_NUMERALS = ("zero null zéro cero", "one eins un uno", "two zwei deux dos", "three drei trois tres",
             "four vier quatre cuatro", "five fünf cinq cinco", "six sechs seis", "seven sieben sept siete",
             "eight acht huit ocho", "nine neun neuf nueve")
_DIGIT_OF = {word: str(d) for d, words in enumerate(_NUMERALS) for word in words.split()} | {"plus": "+"}
_WORD = "(?:" + "|".join(sorted(_DIGIT_OF, key=len, reverse=True)) + r")(?!\w)"
_SPELLED_RUN = re.compile(rf"(?<!\w)(?:{_WORD}|[0-9]+(?=\sdot\s))(?:(?:\sdot\s|[ ,.()-]{{1,4}})(?:{_WORD}|[0-9]+(?!\w))){{3,}}", re.I)
_SPELLED = re.compile(rf"{_WORD}|\sdot\s|[ ,.-]+", re.I)
_PLUS_GAP = re.compile(r"(?<=\+) (?=[0-9])")

_BRACKET_AT, _BRACKET_DOT = r"\s?[\[({<]\s?(?:at|@)\s?[\])}>]\s?", r"\s?[\[({<]\s?(?:dot|\.)\s?[\])}>]\s?"
_AT = re.compile(rf"(?<=[\w%+-])(?:{_BRACKET_AT}|\sat\s(?=[\w-]+(?:{_BRACKET_DOT}|\sdot\s)\w))(?=\w)", re.I)
_DOT = re.compile(rf"(?<=[\w%+-])(?:{_BRACKET_DOT}|\sdot\s)(?=\w)", re.I)


_OPENING = np.zeros(256, bool)
_OPENING[list(b"[({<")] = True
_SIGN = np.zeros(256, bool)  # what can follow an opening bracket
_SIGN[list(b"ad@.")] = True


def _digit(match: re.Match) -> str:
    """What a part of a spelled number stands for; its digits are joined."""
    part = match[0].lower()
    if part in _DIGIT_OF:
        return _DIGIT_OF[part]
    if part.strip() == "dot":
        return "."
    text, joins = match.string, part in (" ", "-")
    return "" if joins and text[match.start() - 1].isalpha() and text[match.end()].isalpha() else " "


class Tape:
    """A text and, for each of its characters, the source stretch behind it."""

    def __init__(self, text: str):
        self.text, self.first, self.last = text, list(range(len(text))), list(range(1, len(text) + 1))

    def rewrite(self, matches, output) -> None:
        """Replace each match by ``output(match)``, at most one character."""
        text, first, last, done = [], [], [], 0
        for m in matches:
            new = output(m)
            text += (self.text[done:m.start()], new)
            first += self.first[done:m.start()]
            last += self.last[done:m.start()]
            if new:
                first.append(self.first[m.start()])
                last.append(self.last[m.end() - 1])
            done = m.end()
        self.text = "".join(text) + self.text[done:]
        self.first, self.last = first + self.first[done:], last + self.last[done:]


@lru_cache
def _hint_words() -> tuple[Vocabulary, Vocabulary]:
    return Vocabulary(hash_words(list(_DIGIT_OF))), Vocabulary(hash_words(["dot"]))


def may_hide(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Per document whether it has a bracketed sign, the word "dot" or four
    numbers in a row of which one is spelled: without, no words hide an item."""
    low = LOWER[data]
    starts, ends, first_word = word_bounds(low, offsets, ALPHANUMERIC)
    hashes = word_hashes(low, starts, ends)
    numerals, dot = _hint_words()
    spelled = numerals.places(hashes) >= 0
    number = np.append(spelled, [False] * 3)
    number[:len(starts)] |= (low[starts] >= 48) & (low[starts] < 58)
    row = number[:-3] & number[1:-2] & number[2:-1] & number[3:]
    near = np.append(spelled, [False] * 3)
    hint = (row & (near[:-3] | near[1:-2] | near[2:-1] | near[3:])) | (dot.places(hashes) >= 0)
    total = np.concatenate([[0], np.cumsum(hint)])
    bracket = _OPENING[low] & np.append(_SIGN[low[1:]] | (low[1:] == 32), False)[:len(low)]
    brackets = np.concatenate([[0], np.cumsum(bracket)])
    return (np.diff(total[first_word]) > 0) | (np.diff(brackets[offsets]) > 0)


def disguised_spans(text: str, worded: bool = True) -> list[Span]:
    """Items that show only once disguises are undone, in source offsets.
    ``worded`` is false where ``may_hide`` has ruled out hiding in words."""
    alike = not text.isascii() and _LOOKALIKE.search(text)
    if not (alike or worded):
        return []
    tape = Tape(text)
    if alike:
        tape.rewrite(_LOOKALIKE.finditer(tape.text), lambda m: _PLAIN[m[0]])
    tape.rewrite(_AT.finditer(tape.text), lambda m: "@")
    runs = [m.span() for m in _SPELLED_RUN.finditer(tape.text)]
    if runs:
        before = tape.text
        tape.rewrite((m for a, b in runs for m in _SPELLED.finditer(before, a, b)), _digit)
        tape.rewrite(_PLUS_GAP.finditer(tape.text), lambda m: "")
    tape.rewrite(_DOT.finditer(tape.text), lambda m: ".")
    found = []
    for kind, start, end in plain_spans(tape.text):
        first, last = tape.first[start], tape.last[end - 1]
        if text[first:last] != tape.text[start:end]:
            found.append((kind, first, last))
    return found


def find_spans(text: str | None, worded: bool = True) -> tuple[list[Span], list[Span]]:
    """Plain spans, and all spans with the disguised ones that no plain span
    of their kind covers; both by start, then by kind."""
    order = lambda s: (s[1], KINDS.index(s[0]))
    plain = sorted(plain_spans(text or ""), key=order)
    more = [s for s in disguised_spans(text or "", worded)
            if not any(k == s[0] and a <= s[1] and s[2] <= b for k, a, b in plain)]
    return plain, sorted(plain + more, key=order)


_SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))


def _as_rows(spans: list[Span]) -> list[dict]:
    return [{"kind": k, "start": a, "end": b} for k, a, b in spans]


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Find personal data in every whole text.

    Returns per input row ``doc_id``, ``plain`` and ``spans``: arrays of kind
    (email, ip, card, phone), start and end (exclusive), in characters of the
    source. ``spans`` holds the plain ones and those found in disguise. Null
    and empty texts have none; repeated rows are treated alike; other columns
    are ignored; an empty table gives an empty one.
    """
    ship_package(docs.sparkSession)

    def find(batches):
        for batch in batches:
            both = []
            for first, last, data, offsets in text_blocks(batch.column("text")):
                both += map(find_spans, batch.column("text")[first:last].to_pylist(), may_hide(data, offsets).tolist())
            yield pa.record_batch({"doc_id": batch.column("doc_id"),
                                   "plain": pa.array([_as_rows(p) for p, _ in both], _SPANS),
                                   "spans": pa.array([_as_rows(s) for _, s in both], _SPANS)})

    kind = docs.schema["doc_id"].dataType.simpleString()
    span = "array<struct<kind:string,start:bigint,end:bigint>>"
    return docs.select("doc_id", "text").mapInArrow(find, f"doc_id {kind}, plain {span}, spans {span}")
