"""Language identification of texts that may mix languages.

Each word gets a score for each language from its character trigrams.  The
script of its letters first narrows the candidates to languages written in
that script.  Viterbi decoding with a penalty for switching then labels every
word, and the language with most letters names the text.
"""

from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lifevalue.llm.text import code_points, runs, slices

#: Trigram hash values that a language's model tells apart.
BINS = 1 << 16
#: About how many documents of each language the model learns from.
SAMPLE = 2_000
#: Log-probability that a change of language between two words costs.
SWITCH = 8.0
#: A language is a candidate for a script that holds at least this share of its letters.
SCRIPT_SHARE = 0.01
#: First and last code points of scripts; letters elsewhere form one script of their own.
SCRIPTS = {
    "Latin": ((0x41, 0x24F), (0x1E00, 0x1EFF)),
    "Greek": ((0x370, 0x3FF), (0x1F00, 0x1FFF)),
    "Cyrillic": ((0x400, 0x52F),),
    "Armenian": ((0x530, 0x58F),),
    "Hebrew": ((0x590, 0x5FF),),
    "Arabic": ((0x600, 0x6FF), (0x750, 0x77F)),
    "Devanagari": ((0x900, 0x97F),),
    "Bengali": ((0x980, 0x9FF),),
    "Tamil": ((0xB80, 0xBFF),),
    "Thai": ((0xE00, 0xE7F),),
    "Georgian": ((0x10A0, 0x10FF),),
    "Hangul": ((0x1100, 0x11FF), (0xAC00, 0xD7AF)),
    "Kana": ((0x3040, 0x30FF),),
    "Han": ((0x3400, 0x4DBF), (0x4E00, 0x9FFF), (0x20000, 0x2A6DF)),
}


class LanguageModel(NamedTuple):
    """``trigrams``: log-probabilities by hash value and language; ``scripts``: candidates by script."""

    languages: list
    trigrams: np.ndarray
    scripts: np.ndarray


@lru_cache(maxsize=1)
def script_of() -> np.ndarray:
    """For each code point: 0 if it is no letter, else 1 + its script's place in ``SCRIPTS``."""
    table = np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000) * np.uint8(len(SCRIPTS) + 1)
    for i, ranges in enumerate(SCRIPTS.values(), 1):
        for low, high in ranges:
            table[low:high + 1][table[low:high + 1] > 0] = i
    return table


def letters(texts: list):
    """Words (runs of letters) of lower-cased texts: trigram hash and script of each letter, word and text bounds."""
    # The one capital whose lower case has two code points would shift all positions after it.
    codes, begin = code_points([(text or "").replace("\u0130", "i").lower() for text in texts])
    script = script_of()[codes]
    plain = np.where(script > 0, codes, 0).astype(np.uint32)
    before = np.concatenate([np.zeros(1, np.uint32), plain[:-1]])
    after = np.concatenate([plain[1:], np.zeros(1, np.uint32)])
    mixed = (before * np.uint32(0x9E3779B1) + plain) * np.uint32(0x85EBCA77) + after
    mixed = (mixed ^ (mixed >> np.uint32(15))) * np.uint32(0xC2B2AE3D)
    start, end = runs(script > 0)
    return mixed >> np.uint32(16), script, start, end, np.searchsorted(start, begin)


def train(docs: DataFrame, key: str = "doc_id", text: str = "text", lang: str = "lang",
          sample: int = SAMPLE) -> LanguageModel:
    """Learn from about ``sample`` documents of each language, chosen by a hash of their keys.

    Rows without text or language are left out.  The driver receives trigram
    counts, at most ``BINS`` a language, never texts.
    """
    known = docs.where(F.col(text).isNotNull() & F.col(lang).isNotNull()).select(key, text, lang)
    sizes = {r[0]: r[1] for r in known.groupBy(lang).count().collect()}
    if not sizes:
        return LanguageModel([], np.zeros((BINS, 0), np.float32), np.zeros((len(SCRIPTS) + 2, 0), bool))
    languages = sorted(sizes)
    share = F.create_map(*[F.lit(x) for item in ((k, sample / sizes[k]) for k in languages) for x in item])
    part = (F.xxhash64(F.col(key).cast("string"), F.lit(lang)) % 1_000_003 + 1_000_003) % 1_000_003 / 1_000_003
    chosen = known.where(part < F.element_at(share, F.col(lang))).select(text, lang)
    place = {k: i for i, k in enumerate(languages)}

    def count(batches):
        seen = np.zeros((len(languages), BINS + len(SCRIPTS) + 2), np.int64)
        for batch in batches:
            texts, langs = batch.column(0).to_pylist(), batch.column(1).to_pylist()
            for i, k in enumerate(languages):
                own = [t for t, x in zip(texts, langs, strict=True) if x == k]
                for a, b in slices(own):
                    hashes, script, _, _, _ = letters(own[a:b])
                    seen[place[k], :BINS] += np.bincount(hashes[script > 0], minlength=BINS)
                    seen[i, BINS:] += np.bincount(script, minlength=len(SCRIPTS) + 2)
        at, bins = np.nonzero(seen)
        yield pa.RecordBatch.from_arrays([pa.array(at.astype(np.int32)), pa.array(bins.astype(np.int32)),
                                          pa.array(seen[at, bins])], names=["language", "bin", "n"])

    counts = (chosen.mapInArrow(count, "language int, bin int, n long")
              .groupBy("language", "bin").agg(F.sum("n").alias("n")).toArrow())
    seen = np.zeros((len(languages), BINS + len(SCRIPTS) + 2))
    seen[counts["language"].to_numpy(), counts["bin"].to_numpy()] = counts["n"].to_numpy()
    trigrams, scripts = seen[:, :BINS] + 0.1, seen[:, BINS:].copy()
    scripts[:, 0] = 0
    scripts = scripts >= SCRIPT_SHARE * np.maximum(scripts.sum(axis=1, keepdims=True), 1)
    return LanguageModel(languages, np.log(trigrams / trigrams.sum(axis=1, keepdims=True)).T.astype(np.float32).copy(),
                         scripts.T.copy())


def decode(scores: np.ndarray, first: np.ndarray, switch: float) -> np.ndarray:
    """The best language of each word; ``first`` bounds the words of each text.

    All texts of a slice advance together, word by word; the longest come
    first, so those that still have words are always the leading rows.
    """
    count = np.diff(first)
    order = np.argsort(-count, kind="stable")
    begin, count = first[:-1][order], count[order]
    longest = int(count[0]) if len(count) else 0
    active = np.searchsorted(-count, -np.arange(longest), side="left")
    stay = np.ones(scores.shape, bool)
    source = np.zeros(len(scores), np.int16)
    state = np.zeros((len(count), scores.shape[1]), np.float32)
    for step in range(longest):
        n = active[step]
        at = begin[:n] + step
        now = state[:n]
        if step:
            best = now.argmax(axis=1)
            change = now[np.arange(n), best] - np.float32(switch)
            source[at] = best
            stay[at] = now >= change[:, None]
            now = np.maximum(now, change[:, None])
        state[:n] = now + scores[at]
    label = np.zeros(len(scores), np.int16)
    last = state.argmax(axis=1)
    for step in range(longest - 1, -1, -1):
        n = active[step]
        at = begin[:n] + step
        label[at] = last[:n]
        last[:n] = np.where(stay[at, last[:n]], last[:n], source[at])
    return label


def label_words(texts: list, model: LanguageModel, switch: float = SWITCH):
    """Bounds, letters and language of every word, and the words of each text."""
    hashes, script, start, end, first = letters(texts)
    if not len(start):
        return start, end, np.zeros(0, np.int16), first
    inside = script > 0
    at = np.cumsum(end - start) - (end - start)
    scores = np.add.reduceat(model.trigrams[hashes[inside]], at)
    possible = model.scripts[script[start]]
    possible |= ~possible.any(axis=1, keepdims=True)
    scores[~possible] = -1e4
    return start, end, decode(scores, first, switch), first


def span_words(label: np.ndarray, row: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last word of each span: neighbouring words of one language in one text."""
    first = np.flatnonzero((np.diff(label, prepend=-1) != 0) | (np.diff(row, prepend=-1) != 0))
    return first, np.append(first, len(label))[1:] - 1


def language_spans(text: str, model: LanguageModel, switch: float = SWITCH) -> list[tuple[str, int, int]]:
    """``(language, start, end)`` of each span of one text, ends exclusive."""
    start, end, label, _ = label_words([text], model, switch)
    words = zip(*span_words(label, np.zeros(len(label), np.int64)), strict=True)
    return [(model.languages[label[a]], int(start[a]), int(end[b])) for a, b in words]


def predict(docs: DataFrame, model: LanguageModel, key: str = "doc_id", text: str = "text",
            switch: float = SWITCH) -> DataFrame:
    """Name the main language of every whole text, and the language of each of its spans.

    Returns the key, ``lang_pred`` and ``score``, the share of the text's
    letters in words of that language, and ``spans``: an array of ``(language,
    start, end)`` in order; positions are code points, ends exclusive.  A null
    text, one without a letter, and any text under a model without languages
    is ``und`` with score 0 and has no spans.  Rows
    are handled one by one, so repeated rows give repeated results; other
    columns are ignored; ties go to the first language in code-point order.
    """
    schema = T.StructType([docs.schema[key], T.StructField("lang_pred", T.StringType()),
                           T.StructField("score", T.DoubleType()), T.StructField("spans", T.ArrayType(T.StructType([
                               T.StructField("language", T.StringType()), T.StructField("start", T.LongType()),
                               T.StructField("end", T.LongType())])))])
    names = np.array([*model.languages, "und"], object)
    characters = max(250_000, 32_000_000 // max(4, len(model.languages)))

    def label(batches):
        for batch in batches:
            texts = batch.column(1).to_pylist()
            langs, scores = [], []
            sizes, spans = [np.zeros(1, np.int64)], [np.zeros((3, 0), np.int64)]
            for a, b in slices(texts, characters):
                found = np.zeros((b - a, max(1, len(model.languages))))
                if model.languages:
                    start, end, word, first = label_words(texts[a:b], model, switch)
                    row = np.repeat(np.arange(b - a), np.diff(first))
                    begin = np.cumsum([0, *(len(text or "") + 1 for text in texts[a:b])])
                    one, last = span_words(word, row)
                    spans.append(np.stack([word[one], start[one] - begin[row[one]], end[last] - begin[row[one]]]))
                    sizes.append(np.bincount(row[one], minlength=b - a))
                    found = np.bincount(row * found.shape[1] + word, end - start, found.size).reshape(found.shape)
                else:
                    sizes.append(np.zeros(b - a, np.int64))
                total = found.sum(axis=1)
                langs += names[np.where(total > 0, found.argmax(axis=1), len(model.languages))].tolist()
                scores += (found.max(axis=1) / np.maximum(total, 1)).tolist()
            language, start, end = np.concatenate(spans, axis=1).astype(np.int64)
            parts = pa.StructArray.from_arrays([pa.array(names, pa.string()).take(pa.array(language)), pa.array(start),
                                                pa.array(end)], names=["language", "start", "end"])
            bounds = pa.array(np.cumsum(np.concatenate(sizes)), pa.int32())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(langs, pa.string()), pa.array(scores, pa.float64()),
                 pa.ListArray.from_arrays(bounds, parts)], names=[key, "lang_pred", "score", "spans"])

    return docs.select(key, text).mapInArrow(label, schema)
