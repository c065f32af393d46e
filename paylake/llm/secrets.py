"""Finding credentials in text: fixed patterns, and an assignment-aware scan of source and configuration.

The patterns catch credentials by their own look.  The scan goes from one assignment
operator to the next.  Left of it stands the name: a word, a quoted key, an index
(``config["name"] =``) or a name with its type (``name: str =``).  Right of it stands a bare word
or a string in any quotes, with a prefix, over several lines, or joined from parts.  Elements
and attribute pairs of markup count as assignments too.

Names that are assigned from other names are followed, and each literal is scored by the
most sensitive name it reaches.  So ``k = "Zx81..."`` is reported when a later
line says ``db_password = k``.

Offsets count code points.  Null and empty texts have no spans.  Repeated rows are scanned alike.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Kinds of the fixed patterns, in the order that breaks ties between equal starts.
BASE_KINDS = ("assign", "access", "hex")
_ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{32,}")

_OPERATOR = re.compile(r"=>|:=|(?<![=!<>:+*/%&|^-])[=:](?![=:])")
#: What ends right before an operator, read backwards: a quoted key, perhaps as an index, or a name.
_TARGET = re.compile(r"""\s*+(?:\]\s*+)?(?:(?P<quote>["'`])(?P<key>[^"'`\n]++)(?P=quote)|["'?!]?(?P<name>[\w$.-]*[A-Za-z_$]))""", re.A)
#: A type between a name and its value, as in ``name: Optional[str] = ...``.
_TYPE = re.compile(r"\s*+[\w.]++(?:[\[<][\w\s.,|\[\]<>]*+)?(?:\s*+\|\s*+[\w.]++)*+\s*+", re.A)
_STRING = re.compile(
    r"""[fFrRbBuU]{0,2}(?:(?P<long>\"{3}|'{3})(?P<lines>(?:\\.|(?!(?P=long)).)*+)(?P=long)"""
    r"""|(?P<quote>["'`])(?P<text>(?:\\.|(?!(?P=quote))[^\\\n])*+)(?P=quote))""", re.S)
_OPEN = re.compile(r"[\s(]*+")
_JOINED = re.compile(r"\s*+(?:[+.\\]\s*+)?")
_BARE = re.compile(r"""[\x20\t]*+(?P<bare>[^\s"'`,;(){}\[\]<>]++)(?![(\[])""")
_ELEMENT = re.compile(r"<([A-Za-z_][\w.:-]*+)(?:\s[^<>]*+)?>\s*+([^<>\s]++)\s*+</\1\s*+>", re.A)
_FILLED_IN = re.compile(r"\{[^{}]*\}")
_WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])|\d+")
_NAME = re.compile(r"[A-Za-z_][\w.]*", re.A)

#: How strongly a word in a target's name says that its value is secret.
SENSITIVE = {
    "password": 1.0, "passwd": 1.0, "passphrase": 1.0, "pwd": 0.9, "secret": 1.0, "credential": 0.9,
    "credentials": 0.9, "token": 0.8, "apikey": 1.0, "auth": 0.5, "private": 0.5, "access": 0.3, "api": 0.3,
    "key": 0.4, "signing": 0.4, "encryption": 0.4, "salt": 0.5, "bearer": 0.8, "session": 0.2, "webhook": 0.3,
}
#: Words that say a value only describes a secret.
HARMLESS = {"public", "name", "path", "file", "url", "id", "length", "type", "count", "limit", "field", "label", "hint"}
_PLACEHOLDER = re.compile(r"(?i)^(?:x+|\*+|\.+|none|null|true|false|changeme|example.*|your.*|<.*>|\$\{?.*\}?|%.*%|\{\{.*)$")


def name_score(name: str) -> float:
    """0 to 1: how likely the value under this name is a credential."""
    words = [w.lower() for w in _WORDS.findall(name)]
    if not words or words[-1] in HARMLESS:
        return 0.0
    return min(1.0, sum(SENSITIVE.get(w, 0.0) for w in set(words)))


def literal_score(text: str) -> float:
    """0 to 1: how little the literal looks like a plain word, a number or a placeholder."""
    text = _FILLED_IN.sub("", text) if "{" in text else text
    if len(text) < 8 or " " in text or _PLACEHOLDER.match(text):
        return 0.0
    entropy = -sum(n / len(text) * math.log2(n / len(text)) for n in Counter(text).values())
    kinds = sum(bool(re.search(k, text)) for k in (r"[a-z]", r"[A-Z]", r"\d", r"[^\w]"))
    return min(1.0, entropy / 4) * (0.4 + 0.2 * min(kinds, 3))


def base_spans(text: str) -> list[tuple[int, int, str]]:
    """(start, end, kind) of the fixed patterns, leftmost and without overlap inside a kind."""
    found = [(m.start(), m.end(), "assign") for m in _ASSIGN.finditer(text) if len(m[2]) >= 8]
    if "AKIA" in text:
        found += [(m.start(), m.end(), "access") for m in _ACCESS.finditer(text) if m.end() - m.start() >= 16]
    found += [(m.start(), m.end(), "hex") for m in _HEX.finditer(text)]
    return sorted(found, key=lambda s: (s[0], BASE_KINDS.index(s[2])))


def strings_at(text: str, at: int) -> list[tuple[int, int]]:
    """(start, end) of the contents of the string at ``at`` and of those joined to it."""
    found = []
    at = _OPEN.match(text, at).end()
    while string := _STRING.match(text, at):
        found.append(string.span("lines" if string["long"] else "text"))
        at = _JOINED.match(text, string.end()).end()
    return found


def assignments(text: str) -> list[tuple[str, str, list[tuple[int, int]], bool]]:
    """(name, value, spans of the value, whether it is a bare word) of each assignment in source, configuration or markup."""
    found, before, target, value = [], 0, "", ""
    word_end = done = 0
    for operator in _OPERATOR.finditer(text):
        at = operator.start()
        between, typed = text[before:at], text[before - 1 : before] == ":"
        left = _TARGET.match(between[::-1])
        last, before = target, operator.end()
        target = (left["key"] or left["name"])[::-1].lstrip("$.-") if left else ""
        if last and typed and operator[0] == "=" and _TYPE.fullmatch(between):
            target = last
            if found and found[-1][0] == last and found[-1][3]:
                found.pop()  # a type, not a value
        elif target in ("value", "content") and last in ("name", "key", "id") and ">" not in between:
            target = value
        # an operator inside a bare word, as in an address, only counts below a name that is sensitive by itself
        if not target or at < done or (at < word_end and not name_score(target)):
            continue
        spans, bare = strings_at(text, operator.end()), None
        if not spans and (bare := _BARE.match(text, operator.end())):
            spans, done, word_end = [bare.span("bare")], word_end if at < word_end else done, bare.end()
        value = "".join(text[a:b] for a, b in spans)
        if value:
            found.append((target, value, spans, bare is not None))
    if "</" in text:
        found += [(element[1], element[2], [element.span(2)], False) for element in _ELEMENT.finditer(text)]
    return found


def assigned_spans(text: str, threshold: float = 0.4) -> list[tuple[int, int, str]]:
    """(start, end, "literal") of the literals whose target names make them credentials.

    A name given the value of another name passes its own sensitivity back to it, through any
    number of steps, loops included.
    """
    if "=" not in text and ":" not in text and "</" not in text:
        return []
    pairs = assignments(text)
    known = {name: name_score(name) for name, *_ in pairs}
    sources: dict[str, list[str]] = {}
    for name, value, _, bare in pairs:
        if bare and value in known and _NAME.fullmatch(value):
            sources.setdefault(name, []).append(value)
    reach = dict(known)
    # the most sensitive names go first, so that no name is raised twice
    for name in sorted(sources, key=known.__getitem__, reverse=True):
        waiting = [name]
        while waiting:
            for source in sources.get(waiting.pop(), ()):
                if reach[source] < known[name]:
                    reach[source] = known[name]
                    waiting.append(source)
    # a string inside another one's value is found with both
    return sorted({(start, end, "literal") for name, value, spans, bare in pairs
                   if not (bare and value in known) and reach[name] * literal_score(value) >= threshold
                   for start, end in spans if end > start})


def secret_spans(text: str | None, threshold: float = 0.4) -> tuple[list, list]:
    """The spans of the fixed patterns, and those with the scan's further ones, both in order of start."""
    if not text:
        return [], []
    base = base_spans(text)
    # a literal that a pattern covers in part only stays, since its rest is secret too
    more = [s for s in assigned_spans(text, threshold) if not any(b[0] <= s[0] and s[1] <= b[1] for b in base)]
    return base, sorted(base + more, key=lambda s: (s[0], (*BASE_KINDS, "literal").index(s[2])))


def written(spans: list[tuple[int, int, str]]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for start, end, kind in spans)


def find_secrets(docs: DataFrame, threshold: float = 0.4) -> DataFrame:
    """One row for each row of ``docs`` (doc_id, text): counts by pattern, a digest of their spans, and all spans."""

    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [secret_spans(text, threshold) for text in batch["text"]]
            kinds = [Counter(kind for _, _, kind in base) for base, _ in found]
            yield pd.DataFrame({
                "doc_id": batch["doc_id"],
                **{f"n_{kind}": [n[kind] for n in kinds] for kind in BASE_KINDS},
                "base_sha256": [hashlib.sha256(written(base).encode()).hexdigest() for base, _ in found],
                "spans": [written(spans) for _, spans in found]})

    return docs.select(F.col("doc_id").cast("long"), "text").mapInPandas(
        rows, "doc_id long, n_assign long, n_access long, n_hex long, base_sha256 string, spans string")


def redacted(text: Column, mask: str = "[secret]", threshold: float = 0.4) -> Column:
    """``text`` with every span replaced by ``mask``; a text without one stays as it is."""

    @F.pandas_udf("string")
    def clean(texts: pd.Series) -> pd.Series:
        def one(text: str) -> str:
            out, at = [], 0
            for start, end, _ in secret_spans(text, threshold)[1]:
                if start >= at:
                    out += [text[at:start], mask]
                at = max(at, end)
            return "".join([*out, text[at:]]) if out else text

        return texts.map(one, na_action="ignore")

    return clean(text)
