"""Finds and removes passages of test items in training documents.

The words of all test items form one suffix automaton, which knows every
passage of every item.  Reading a document word by word, it always holds the
longest passage that ends at the current word.  Where that passage is as long
as a window, or is a whole short item, its words are hits.
"""

import re
from collections import defaultdict

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lifevalue.llm.tables import saved

#: Words in a row that must agree.
WINDOW = 10
#: Words of test items in one automaton, about; a larger collection is searched block by block.
BLOCK = 200_000
#: Words are runs of ASCII letters, digits and all characters beyond ASCII.
WORD = re.compile("[0-9A-Za-z\x80-\U0010ffff]+")
#: Lower-cases bytes of words and blanks out all others.
NORMAL = bytes(b + 32 if 65 <= b <= 90 else b if chr(b).isalnum() or b > 127 else 32 for b in range(256))


def normal_words(text: "bytes | None") -> list[bytes]:
    """Lower-case words of a text in UTF-8; null has none."""
    return text.translate(NORMAL).split() if text else []


class Automaton:
    """Suffix automaton of several word sequences, with the items that own each window.

    A state stands for passages that end at the same places.  ``after`` leads
    from a state to that of the passage with one more word, ``shorter`` to that
    of the longest suffix ending at more places; ``length`` is the longest passage's.
    """

    def __init__(self, items: list, window: int):
        """``items`` holds pairs of an item's name and words; a name may repeat."""
        self.window, self.after, self.shorter, self.length = window, [{}], [-1], [0]
        for _, words in items:
            state = 0
            for word in words:
                state = self._extended(state, word)
        self.owners, self.short = defaultdict(set), defaultdict(set)
        for name, words in items:
            state = 0
            for i, word in enumerate(words, 1):
                state = self.after[state][word]
                if i >= window:
                    while self.length[self.shorter[state]] >= window:
                        state = self.shorter[state]
                    self.owners[state].add(name)
            if 0 < len(words) < window:
                self.short[state].add((len(words), name))
        self._point()

    def _new(self, length: int, after: dict, shorter: int) -> int:
        self.length.append(length)
        self.after.append(after)
        self.shorter.append(shorter)
        return len(self.length) - 1

    def _extended(self, state: int, word: bytes) -> int:
        """The state of the passage of ``state`` with one more word, which is added where it is missing."""
        known = self.after[state].get(word)
        if known is not None:
            return known if self.length[known] == self.length[state] + 1 else self._split(state, word, known)
        new = self._new(self.length[state] + 1, {}, 0)
        while state >= 0 and word not in self.after[state]:
            self.after[state][word] = new
            state = self.shorter[state]
        if state >= 0:
            known = self.after[state][word]
            exact = self.length[known] == self.length[state] + 1
            self.shorter[new] = known if exact else self._split(state, word, known)
        return new

    def _split(self, state: int, word: bytes, known: int) -> int:
        """Give the shorter passages of ``known`` a state of their own, as they now end at more places."""
        own = self._new(self.length[state] + 1, dict(self.after[known]), self.shorter[known])
        self.shorter[known] = own
        while state >= 0 and self.after[state].get(word) == known:
            self.after[state][word] = own
            state = self.shorter[state]
        return own

    def _point(self) -> None:
        """Note for each state which suffix is a window and which is the longest that may be a short item."""
        size = len(self.length)
        self.as_window, self.as_short = [0] * size, [0] * size
        for state in sorted(range(1, size), key=self.length.__getitem__):
            up = self.shorter[state]
            if self.length[state] >= self.window:
                self.as_window[state] = self.as_window[up] or state
            self.as_short[state] = state if state in self.short else self.as_short[up]

    def find(self, words: list[bytes]) -> tuple[list, set]:
        """Ranges of hit words, in order and apart, and the items they belong to."""
        after, shorter, as_window, as_short = self.after, self.shorter, self.as_window, self.as_short
        state, held, spans, windows, names = 0, 0, [], set(), set()
        for end, word in enumerate(words, 1):
            longer = after[state].get(word)
            if longer is None:
                while longer is None and state:
                    state = shorter[state]
                    longer = after[state].get(word)
                held = self.length[state]
                if longer is None:
                    continue
            state, held = longer, held + 1
            hit = 0
            if held >= self.window:
                hit = self.window
                windows.add(as_window[state])
            item = as_short[state]
            while item:
                for size, name in self.short[item]:
                    if size <= held:
                        hit = max(hit, size)
                        names.add(name)
                item = as_short[shorter[item]]
            if hit:
                spans.append((end - hit, end))
        return joined(spans), names.union(*[self.owners[w] for w in windows])


def joined(spans: list) -> list[tuple[int, int]]:
    """Ranges that meet or overlap become one."""
    out = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1] = out[-1][0], max(end, out[-1][1])
        else:
            out.append((start, end))
    return out


def item_blocks(items: DataFrame, key: str, text: str, window: int, block: int) -> tuple[DataFrame, int]:
    """Test items as ``name, words, block`` with about ``block`` words in each block, and the number of blocks.

    A long item is cut into pieces that share a window's words less one, so that no window is lost.
    """
    piece = max(block // 20, 2 * window)

    def cut(batches):
        for batch in batches:
            names, rows = [], []
            for name, data in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                words = normal_words(data)
                last = max(len(words) - window, 0)
                for at in range(0, last + 1, piece):
                    names.append(name)
                    rows.append(b" ".join(words[at:min(at + piece, last + 1) + window - 1]))
            yield pa.RecordBatch.from_arrays([pa.array(names, batch.column(0).type), pa.array(rows, pa.binary())],
                                             names=["name", "words"])

    kind = items.schema[key].dataType.simpleString()
    pieces = saved(items.select(key, F.col(text).cast("binary")).mapInArrow(cut, f"name {kind}, words binary"), "test-items")
    # A blank less than words: good enough to share them out.
    total = pieces.agg(F.sum(F.regexp_count(F.col("words").cast("string"), F.lit(" ")) + 1)).first()[0] or 0
    blocks = max(1, -(-total // block))
    return pieces.withColumn("block", F.pmod(F.xxhash64("name", "words"), F.lit(blocks))), blocks


def find_items(docs: DataFrame, items: DataFrame, keep: "list[str] | None" = None, text: str = "text",
               item_key: str = "item_id", item_text: str = "text", window: int = WINDOW, block: int = BLOCK) -> DataFrame:
    """Find the words of each document that lie in a window of a test item.

    A window is ``window`` words in a row of an item, or a whole item with
    fewer.  Case of ASCII letters and everything between words don't matter.
    Returns a row for each document: ``row`` (struct of the columns ``keep``,
    by default all), ``n_words``, ``spans`` (ranges of hit words, numbered from 0,
    the end not included; they neither meet nor overlap) and ``items`` (whose windows
    occur, each once).

    Null and empty texts have no words and hit nothing, neither as documents
    nor as items.  Repeated documents are searched each; repeated items count
    once by their key.  Without items nothing is hit.  Documents are read once for
    each ``block`` words of test items and are never shuffled.
    """
    pieces, blocks = item_blocks(items, item_key, item_text, window, block)
    spark, kept = docs.sparkSession, keep or docs.columns
    found = docs.select(F.struct(*[F.col(f"`{c}`") for c in kept]).alias("row"), F.col(text).cast("binary").alias("text"),
                        F.lit(0).cast("long").alias("n_words"), F.array().cast("array<struct<start:int,end:int>>").alias("spans"),
                        F.array().cast(f"array<{items.schema[item_key].dataType.simpleString()}>").alias("items"))
    for number in range(blocks):
        rows = pieces.where(F.col("block") == number).select("name", "words").toArrow()
        known = [(name, words.split()) for name, words in zip(rows["name"].to_pylist(), rows["words"].to_pylist(), strict=True)]
        automaton = spark.sparkContext.broadcast(Automaton(known, window))
        found = found.mapInArrow(_search(automaton, number + 1 < blocks), found.schema)
        if number + 1 < blocks:
            found = saved(found, "searched")
    return found.drop("text")


def _search(automaton, again: bool):
    """Add one automaton's finds to each row; the text goes along only if it is read ``again``."""
    def search(batches):
        for batch in batches:
            sizes, spans, items = [], [], []
            for text, before, names in zip(batch["text"], batch["spans"].to_pylist(), batch["items"].to_pylist(), strict=True):
                words = normal_words(text.as_py())
                hits, owners = automaton.value.find(words)
                sizes.append(len(words))
                spans.append([{"start": a, "end": b} for a, b in joined(hits + [(s["start"], s["end"]) for s in before])])
                items.append(list(owners.union(names)))
            text = batch["text"] if again else pa.nulls(batch.num_rows, batch["text"].type)
            yield pa.RecordBatch.from_arrays(
                [batch["row"], text, pa.array(sizes, pa.int64()), pa.array(spans, batch["spans"].type),
                 pa.array(items, batch["items"].type)], schema=batch.schema)
    return search


def without_words(text: str, spans: list) -> str:
    """Cut ranges of words out of a text, with everything between the words of a range."""
    places, out, at = [m.span() for m in WORD.finditer(text)], [], 0
    for span in spans:
        out.append(text[at:places[span["start"]][0]])
        at = places[span["end"] - 1][1]
    return "".join(out) + text[at:]


def decontaminated(docs: DataFrame, items: DataFrame, text: str = "text", coverage: float = 0.5, **options) -> DataFrame:
    """Cut passages of test items out of documents, and drop documents made up of them.

    A document goes if more than the share ``coverage`` of its words is hit;
    all others keep their columns, and their text but for the hit words.  See
    ``find_items`` for what is hit and for ``options``.
    """
    found = find_items(docs, items, text=text, **options)
    hit = F.aggregate("spans", F.lit(0), lambda n, s: n + s["end"] - s["start"])
    kept = found.where(hit <= coverage * F.col("n_words")).select("row", "spans")

    def cut(batches):
        for batch in batches:
            row, place = batch["row"], batch["row"].type.get_field_index(text)
            spans = batch["spans"].to_pylist()
            texts = [without_words(t.as_py(), s) if s else t.as_py() for t, s in zip(row.field(place), spans, strict=True)]
            fields = [row.field(i) if i != place else pa.array(texts, row.type[i].type) for i in range(row.type.num_fields)]
            yield pa.RecordBatch.from_arrays([pa.StructArray.from_arrays(fields, fields=list(row.type))], names=["row"])

    return kept.mapInArrow(cut, kept.select("row").schema).select("row.*")
