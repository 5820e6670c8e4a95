"""Finding secrets with regular expressions and a trigram index.

A regular expression's text shows which trigrams any match must hold; they
form a Boolean query in the shape "one of these sets of trigrams".  Each
block of documents gets an inverted index of the trigrams that some rule asks
for.  Intersecting the postings leaves the candidates, and only those are
searched.  A rule without mandatory trigrams searches every document.
"""

import re
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lifevalue.llm.text import slices


class Rule(NamedTuple):
    """A kind of secret: its expression, and the least length of a group (0: the match) that counts."""

    kind: str
    pattern: str
    flags: int = 0
    group: int = 0
    least: int = 0


#: Whatever lies between a key's first line and its last, but no other key's first line.
TO_KEY_END = (r"[^-]*+(?:-(?!----BEGIN |----END [A-Z ]{0,20}PRIVATE KEY-----)[^-]*+)*+"
              r"-----END [A-Z ]{0,20}PRIVATE KEY-----")
#: The rest of a key without a last line: header lines, then base64 with plain or escaped line breaks.  Other signs,
#: such as quotes between the lines of a source string, belong to it if a long run of base64 follows.
KEY_TEXT = (r"""(?:(?:\s|\\+[nr]|["'+])*[A-Z][A-Za-z0-9-]{0,40}:[^\n\\]*)*[A-Za-z0-9+/=\s\\]*"""
            r"(?:[^A-Za-z0-9]{1,12}[A-Za-z0-9+/=]{16,}[A-Za-z0-9+/=\s\\]*)*")

#: In the order in which spans of one start are listed.
RULES = (
    Rule("assign", r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
         re.IGNORECASE | re.ASCII, 2, 6),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 0, 20),
    Rule("hex", r"[0-9a-f]+", 0, 0, 24),
    Rule("private_key", rf"-----BEGIN [A-Z ]{{0,20}}PRIVATE KEY-----(?:{TO_KEY_END}|{KEY_TEXT})"),
    Rule("source_host", r"gh[oprsu]_[A-Za-z0-9]{36,}"),
    Rule("chat_bot", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{10,}\.eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}"),
    Rule("url_login", r"[a-z]{3,10}://[^\s:/@]+:[^\s:/@]{3,}@[A-Za-z0-9.-]+"),
)

#: A part of an expression that can stand for more strings than this is treated as unknown.
MOST_STRINGS = 64


def required_strings(pattern: str, flags: int = 0) -> list[frozenset]:
    """Sets of lower-case strings, one of which every match holds completely.

    An empty list means that nothing is known.  Neighbouring parts that stand
    for few strings are joined, so that their trigrams may span them.
    """
    from re import _constants as op
    from re import _parser as parser

    def strings(node):
        """All lower-case strings that a node stands for, or none if they are too many or endless."""
        kind, value = node
        if kind is op.LITERAL:
            return {chr(value).lower()}
        if kind is op.IN and all(k in (op.LITERAL, op.RANGE) for k, _ in value):
            spans = [(v, v) if k is op.LITERAL else v for k, v in value]
            if sum(b - a + 1 for a, b in spans) <= MOST_STRINGS:
                return {chr(c).lower() for a, b in spans for c in range(a, b + 1)}
        if kind is op.SUBPATTERN:
            return joined(value[3])
        if kind is op.BRANCH:
            parts = [joined(branch) for branch in value[1]]
            return set().union(*parts) if all(p is not None for p in parts) else None
        if kind in (op.MAX_REPEAT, op.MIN_REPEAT) and value[1] is not op.MAXREPEAT and value[1] <= 4:
            one = joined(value[2])
            if one is not None and len(one) ** value[1] <= MOST_STRINGS:
                out, power = set(), {""}
                for n in range(value[1] + 1):
                    out |= power if n >= value[0] else set()
                    power = {a + b for a in power for b in one}
                return out
        return {""} if kind is op.AT else None

    def joined(nodes):
        out = {""}
        for node in nodes:
            more = strings(node)
            if more is None or len(out) * len(more) > MOST_STRINGS:
                return None
            out = {a + b for a in out for b in more}
        return out

    def alternatives(nodes):
        """Sets of which one is held completely; [frozenset()] if nothing is known."""
        out, run = [frozenset()], {""}

        def close(out):
            long = len(min(run, key=len)) >= 3
            return [a | {b} for a in out for b in run] if long and len(out) * len(run) <= MOST_STRINGS else out

        for node in [*nodes, None]:
            more = strings(node) if node else None
            if more is not None and len(run) * len(more) <= MOST_STRINGS:
                run = {a + b for a in run for b in more}
                continue
            out, run = close(out), more or {""}
            if node and more is None:
                kind, value = node
                inner = [frozenset()]
                if kind is op.SUBPATTERN:
                    inner = alternatives(value[3])
                elif kind is op.BRANCH:
                    inner = [x for branch in value[1] for x in alternatives(branch)]
                elif kind in (op.MAX_REPEAT, op.MIN_REPEAT) and value[0]:
                    inner = alternatives(value[2])
                if all(inner) and len(out) * len(inner) <= MOST_STRINGS:
                    out = [a | b for a in out for b in inner]
        return close(out) if run != {""} else out

    found = alternatives(parser.parse(pattern, flags))
    return found if all(found) else []


def trigram_query(rule: Rule) -> list[frozenset]:
    """Sets of trigrams (lower-case ASCII bytes); a match holds every trigram of one of them."""
    found = [frozenset(s[i:i + 3] for s in one for i in range(len(s) - 2) if s[i:i + 3].isascii())
             for one in required_strings(rule.pattern, rule.flags)]
    return found if all(found) else []


@lru_cache(maxsize=4)
def index_plan(rules: tuple):
    """Each rule's query over places of a table, and the place of each trigram's code."""
    queries = [trigram_query(rule) for rule in rules]
    trigrams = sorted({t for q in queries for one in q for t in one})
    table = np.zeros(1 << 21, np.uint8 if len(trigrams) < 255 else np.uint16)
    for i, t in enumerate(trigrams, 1):
        a, b, c = t.encode()
        table[a << 14 | b << 7 | c] = i
    place = {t: i for i, t in enumerate(trigrams)}
    return [[sorted(place[t] for t in one) for one in q] for q in queries], table, len(trigrams)


def candidates(texts: list, rules: tuple) -> np.ndarray:
    """Which rules can match which texts: a table of truth values, rules by texts."""
    queries, table, n = index_plan(rules)
    coded = [(text or "").encode("utf-8", "surrogatepass") for text in texts]
    flat = np.frombuffer(b"\n\n".join([*coded, b""]), np.uint8)
    flat = np.where(flat - np.uint8(65) < 26, flat | 32, flat)
    plain = np.where(flat < 128, flat, 0).astype(np.uint32)
    found = table[plain[:-2] << 14 | plain[1:-1] << 7 | plain[2:]] if len(plain) > 2 else np.zeros(0, np.uint8)
    at = np.flatnonzero(found)
    begin = np.cumsum([len(c) + 2 for c in coded])
    postings = np.zeros((n, len(texts)), bool)
    postings[found[at].astype(np.int64) - 1, np.searchsorted(begin, at, "right")] = True
    return np.stack([np.logical_or.reduce([postings[one].all(axis=0) for one in q]) if q
                     else np.ones(len(texts), bool) for q in queries])


def matches(rule: Rule, text: str) -> list[tuple[int, int]]:
    """Leftmost non-overlapping matches that are long enough, in code points."""
    return [m.span() for m in re.finditer(rule.pattern, text, rule.flags)
            if m.end(rule.group) - m.start(rule.group) >= rule.least]


def run_matches(pattern: str, least: int) -> str:
    """``[...]+`` with a least length as one expression, which skips short runs without returning them."""
    return f"{pattern[:-1]}{{{least},}}" if re.fullmatch(r"\[[^\]]+\]\+", pattern) else pattern


def find_secrets(docs: DataFrame, rules: tuple = RULES, key: str = "doc_id", text: str = "text",
                 keep=(), mark: "str | None" = None) -> DataFrame:
    """Spans of secrets in every whole text.

    Returns the key, the columns in ``keep``, and ``secrets``: an array of
    ``(kind, start, end)`` by start, then in the order of ``rules``; positions
    are code points, ends exclusive.  Spans of different rules may overlap.
    With ``mark``, a kept text comes back with it in place of every secret, while
    positions still count in the original.
    Null and empty texts have none.  Rows are handled one by one, so repeated
    rows give repeated results; other columns are ignored.
    """
    rules = tuple(r._replace(pattern=run_matches(r.pattern, r.least)) if not r.group else r for r in rules)
    fields = [docs.schema[c] for c in (key, *keep)]
    kind = T.ArrayType(T.StructType([T.StructField("kind", T.StringType()), T.StructField("start", T.LongType()),
                                     T.StructField("end", T.LongType())]))
    arrow = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    # A text that is kept goes to Python once.
    taken = list(dict.fromkeys((key, *keep, text)))

    def scan(batches):
        for batch in batches:
            texts = batch.column(taken.index(text)).to_pylist()
            found: list[list] = [[] for _ in texts]
            for a, b in slices(texts):
                possible = candidates(texts[a:b], rules)
                for k, rule in enumerate(rules):
                    for i in np.flatnonzero(possible[k]):
                        found[a + i] += [(start, k, end) for start, end in matches(rule, texts[a + i] or "")]
            spans = [[{"kind": rules[k].kind, "start": s, "end": e} for s, k, e in sorted(one)] for one in found]
            columns = batch.columns[:len(fields)]
            if mark is not None and text in keep:
                clean = [without_spans(t, s, mark) if s else t for t, s in zip(texts, spans, strict=True)]
                columns[taken.index(text)] = pa.array(clean, batch.column(taken.index(text)).type)
            yield pa.RecordBatch.from_arrays([*columns, pa.array(spans, arrow)],
                                             names=[*(f.name for f in fields), "secrets"])

    return docs.select(*taken).mapInArrow(scan, T.StructType([*fields, T.StructField("secrets", kind)]))


def without_spans(text: str, spans: list, mark: str) -> str:
    """The text with ``mark`` for every stretch that spans cover; they come by start and may overlap."""
    out, at = [], 0
    for span in spans:
        if span["start"] >= at:
            out += [text[at:span["start"]], mark]
        at = max(at, span["end"])
    return "".join(out) + text[at:]


def redacted(text: str, secrets: str, mark: str = "[secret]"):
    """A column: the text with every stretch covered by spans in ``secrets`` replaced by ``mark``."""
    @F.arrow_udf("string")
    def replace(texts: pa.Array, found: pa.Array) -> pa.Array:
        return pa.array([without_spans(t, spans, mark) if spans else t
                         for t, spans in zip(texts.to_pylist(), found.to_pylist(), strict=True)], pa.string())

    return replace(text, secrets)
