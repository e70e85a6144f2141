"""Personal data in texts, found by anchor expansion.

One Aho-Corasick pass over a text stops at anchors: at-signs, plus signs, digits, address schemes
and words that announce an account ("iban", "account", "token"). From each anchor a small parser for
one kind of data expands to the left and right and validates what it finds. Text without anchors
costs nothing but the pass.
"""

from __future__ import annotations

import re

import ahocorasick
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

KINDS = ("email", "ip", "card", "phone", "address", "account")
SCHEMES = ("http://", "https://", "ftp://", "ssh://")
CUES = ("iban", "account", "acct", "konto", "cuenta", "compte", "passport", "ssn", "password", "token", "api_key")

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_domain = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_ip = re.compile(r"[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
_digits = re.compile(r"[0-9]+")
_card = re.compile(r"[0-9](?:[ -]?[0-9])+")
_phone = re.compile(r"\+[0-9][ ().0-9-]+")
_url = re.compile(r"[^\s<>\"'|]+")
_personal_url = re.compile(r"://[^/@\s]+@|/(?:~|@|users?/|profiles?/|people/)[\w.-]|[?&](?:user|email|account|token)=[^&]", re.I)
_iban = re.compile(r"[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30}(?![A-Za-z0-9])")
_after_cue = re.compile(r"(?: (?:no|nr|number|id))?\.?\s{0,3}[:=#]?\s{0,3}[\"']?", re.I)
_value = re.compile(r"[A-Za-z0-9](?:[A-Za-z0-9_-]){5,63}(?![A-Za-z0-9_-])")


def passes_luhn(digits: str) -> bool:
    total = 0
    for place, sign in enumerate(reversed(digits)):
        value = int(sign) * (1 + place % 2)
        total += value - 9 if value > 9 else value
    return total % 10 == 0


def _is_byte(digits: str) -> bool:
    value = digits.lstrip("0")
    return len(value) <= 3 and int(value or 0) <= 255


def _automaton() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for sign in "0123456789":
        found.add_word(sign, ("number", 1))
    found.add_word("@", ("at", 1))
    found.add_word("+", ("plus", 1))
    for scheme in SCHEMES:
        found.add_word(scheme, ("scheme", len(scheme)))
    for cue in CUES:
        for form in {cue, cue.upper(), cue.capitalize()}:
            found.add_word(form, ("cue", len(form)))
    found.make_automaton()
    return found


_anchors = _automaton()


def _account(text: str, at: int) -> tuple[int, int] | None:
    """The identifier that follows a cue: an IBAN with right check digits, or 6 to 64 signs with at least 4 digits."""
    start = _after_cue.match(text, at).end()
    if start == at:
        return None
    iban = _iban.match(text, start)
    if iban:
        plain = iban.group().replace(" ", "")
        if int("".join(str(int(c, 36)) for c in plain[4:] + plain[:4])) % 97 == 1:
            return iban.span()
    value = _value.match(text, start)
    if value and sum(c.isdigit() for c in value.group()) >= 4:
        return value.span()
    return None


def find_spans(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) in characters, by kind, then start; spans of one kind never overlap.

    A parser takes the longest form that starts at the first possible character. A match that fails
    its check (a part of an address over 255, a wrong check digit, too few digits) is dropped as a
    whole, and the search goes on behind it.
    """
    spans: dict[str, list[tuple[int, int]]] = {kind: [] for kind in KINDS}
    done = dict.fromkeys(KINDS, 0)
    for last, (anchor, size) in _anchors.iter(text):
        at = last - size + 1
        if anchor == "number":
            if at >= done["card"]:
                match = _card.match(text, at)
                done["card"] = match.end() if match else last + 1
                if match:
                    digits = match.group().replace(" ", "").replace("-", "")
                    if 16 <= len(digits) <= 19 and passes_luhn(digits):
                        spans["card"].append(match.span())
            if at >= done["ip"]:
                match = _ip.match(text, at)
                if match and all(_is_byte(p) for p in match.group().split(".")):
                    spans["ip"].append(match.span())
                done["ip"] = (match or _digits.match(text, at)).end()
        elif anchor == "at":
            start = at
            while start > done["email"] and text[start - 1] in _LOCAL:
                start -= 1
            match = _domain.match(text, at) if start < at else None
            if match:
                spans["email"].append((start, match.end()))
                done["email"] = match.end()
        elif anchor == "plus":
            match = _phone.match(text, at) if at >= done["phone"] else None
            if match:
                number = match.group().rstrip(" ().-")
                if len(number) >= 4:  # plus, digit, one sign between, digit
                    done["phone"] = at + len(number)
                    if 8 <= sum(c.isdigit() for c in number) <= 15:
                        spans["phone"].append((at, at + len(number)))
        elif anchor == "scheme" and at >= done["address"]:
            end = _url.match(text, at).end()
            done["address"] = end
            if _personal_url.search(text, at, end):
                spans["address"].append((at, end))
        elif anchor == "cue" and at >= done["account"]:
            found = _account(text, last + 1)
            if found:
                spans["account"].append(found)
                done["account"] = found[1]
    return [(kind, *span) for kind in KINDS for span in spans[kind]]


def mask_spans(text: str, spans: list[tuple[str, int, int]]) -> str:
    """The text with each span replaced by its kind in brackets; overlapping spans become one."""
    out, at, reached = [], 0, 0
    for kind, start, end in sorted(spans, key=lambda s: (s[1], -s[2])):
        if start >= reached:
            out += [text[at:start], f"[{kind.upper()}]"]
        at = reached = max(reached, end)
    return "".join([*out, text[at:]])


_SPANS = ArrayType(StructType([StructField("kind", StringType()), StructField("start", LongType()), StructField("end", LongType())]))


@F.pandas_udf(_SPANS)
def personal_spans(texts):
    """Spans of personal data of each text; a null text has none."""
    return texts.map(lambda t: [{"kind": k, "start": s, "end": e} for k, s, e in find_spans(t)] if t else [])


@F.pandas_udf(StringType())
def masked(texts):
    """Each text with its personal data masked; null stays null."""
    return texts.map(lambda t: mask_spans(t, find_spans(t)) if t else t)


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row its id and ``spans``, an array of (kind, start, end) in characters, end exclusive.

    Null and empty texts have no spans. Rows keep their number and may repeat; other columns are
    ignored.
    """
    return docs.select(F.col(id_col), personal_spans(F.col(text_col)).alias("spans"))


def mask_personal_data(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """The input rows with personal data in the text replaced by the kind, such as ``[EMAIL]``."""
    return docs.withColumn(text_col, masked(F.col(text_col)))
