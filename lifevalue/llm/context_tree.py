"""Language-model scores by context-tree weighting over bytes.

The model codes a lower-cased text byte by byte, each byte as eight binary
decisions.  A decision's context is the bits before it in its byte and the
last 0 to ``DEPTH`` bytes.  Every context keeps a Krichevsky-Trofimov estimate
from the training texts; context-tree weighting mixes the estimates of all
depths by how well each depth has coded the training texts.

Counting and scoring work on chunks of documents.  A chunk sends each
different word and byte string once, with its count, and gets back what those
cost.  So neither texts nor the model pass through the driver, and the model
may grow with the corpus.
"""

import math
from collections import Counter
from collections.abc import Iterator
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lifevalue.llm.tables import saved

#: Bytes of context.  With the byte itself and ``ROW_BITS`` for a text's number they fill a 64-bit integer.
DEPTH, ROW_BITS = 5, 16
#: Bytes of text in a chunk, about.
CHUNK = 20_000_000
#: Bytes that a task codes at a time, about.
SLICE = 1_000_000
#: Byte strings in one batch of a task's answer.
BATCH = 500_000
#: Marks the beginning and end of a text; it occurs in no UTF-8 text.
EDGE = 0xFF
LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))


def log_gamma(x: np.ndarray) -> np.ndarray:
    """Stirling's series, exact to about 1e-13 for arguments of one half or more."""
    shift = np.where(x < 8, 1.0, 0.0)
    product = np.where(x < 8, np.prod([x + i for i in range(8)], axis=0), 1.0)
    y = x + 8 * shift
    series = 1 / (12 * y) - 1 / (360 * y ** 3) + 1 / (1260 * y ** 5) - 1 / (1680 * y ** 7) + 1 / (1188 * y ** 9)
    return (y - 0.5) * np.log(y) - y + 0.5 * math.log(2 * math.pi) + series - np.log(product)


def log_estimate(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Log-probability that Krichevsky-Trofimov estimates give a sequence with these counts."""
    half = 0.5 * math.log(math.pi)
    return log_gamma(zeros + 0.5) + log_gamma(ones + 0.5) - log_gamma(zeros + ones + 1.0) - 2 * half


def byte_strings(texts: list, depth: int = DEPTH) -> np.ndarray:
    """Each byte to code with the ``depth`` bytes before it, as one integer; a final edge ends each text."""
    pad = bytes([EDGE]) * depth
    flat = np.frombuffer(b"".join([x for t in texts for x in (pad, t, pad[:1])]), np.uint8)
    size = np.array([len(t) + depth + 1 for t in texts])
    code = np.zeros(len(flat), np.int64)
    for k in range(depth + 1):
        code[k:] |= flat[:len(flat) - k].astype(np.int64) << (8 * k)
    coded = np.ones(len(flat), bool)
    begin = np.cumsum(size) - size
    for k in range(depth):
        coded[begin + k] = False
    return code[coded]


def merged(one: tuple, other: tuple) -> tuple[np.ndarray, np.ndarray]:
    """Sorted byte strings and their counts from two such pairs."""
    code = np.concatenate([one[0], other[0]])
    order = np.argsort(code, kind="stable")
    code, n = code[order], np.concatenate([one[1], other[1]])[order]
    first = np.flatnonzero(np.diff(code, prepend=-1))
    return code[first], np.add.reduceat(n, first)


class Levels:
    """Binary decisions of some byte strings at the depths ``low`` to ``high``, with training counts.

    A decision is named by its context bytes and the bits before it in its
    byte.  ``weighted[d]`` holds log-probabilities of the training decisions
    under the mixture of all depths from ``d`` on.
    """

    def __init__(self, strings: np.ndarray, n: np.ndarray, low: int, high: int, below=None):
        self.low, self.high, byte, context = low, high, strings & 255, strings >> 8
        self.bits = [(byte >> (7 - j)) & 1 for j in range(8)]
        self.names, self.at, self.zeros, self.ones, self.weighted, self.own = {}, {}, {}, {}, {}, {}
        for d in range(high, low - 1, -1):
            named = np.concatenate([(context & ((1 << 8 * d) - 1)) << 8 | 1 << j | byte >> (8 - j) for j in range(8)])
            names, at = np.unique(named, return_inverse=True)
            bits, times = np.concatenate(self.bits), np.tile(n, 8)
            ones, total = (np.bincount(at, w, len(names)) for w in (bits * times, times))
            self.names[d], self.at[d] = names, at.reshape(8, -1)
            self.zeros[d], self.ones[d], self.own[d] = total - ones, ones, log_estimate(total - ones, ones)
            if d == high:
                self.weighted[d] = self.own[d]
            else:
                deeper = self.names[d + 1]
                up = np.searchsorted(names, (deeper >> 8 & ((1 << 8 * d) - 1)) << 8 | deeper & 255)
                split = np.bincount(up, self.weighted[d + 1], len(names))
                self.weighted[d] = np.logaddexp(self.own[d], split) - math.log(2)

    def costs(self, top: dict) -> np.ndarray:
        """Bits that each byte string's last byte costs.

        ``top`` maps the depths above ``low`` to arrays by decision name: the
        chance of a one, the weight of stopping there, and whether training
        has seen the context.  A context that training has not seen leaves the
        estimate to the depth above it.
        """
        out = np.zeros(len(self.bits[0]))
        for j, bit in enumerate(self.bits):
            chance, seen = None, None
            for d in range(self.high, -1, -1):
                if d >= self.low:
                    at = self.at[d][j]
                    zeros, ones = self.zeros[d][at], self.ones[d][at]
                    own, known = (ones + 0.5) / (zeros + ones + 1), zeros + ones > 0
                    stop = np.exp(np.minimum(0, self.own[d][at] - math.log(2) - self.weighted[d][at]))
                else:
                    at = self.names[self.low][self.at[self.low][j]]
                    at = (at >> 8 & ((1 << 8 * d) - 1)) << 8 | at & 255
                    own, stop, known = (x[at] for x in top[d])
                chance = own if chance is None else np.where(seen, stop * own + (1 - stop) * chance, own)
                seen = known
            out -= np.log2(np.where(bit == 1, chance, 1 - chance))
        return out


def top_levels(names: np.ndarray, zeros: np.ndarray, ones: np.ndarray, split: np.ndarray) -> dict:
    """Depths 0 and 1 of the tree from sums over all depth-2 contexts (see ``Levels.costs``)."""
    out = {}
    for d in (1, 0):
        size = 1 << 8 * (d + 1)
        a, b, below = (np.bincount(names, x, size) for x in (zeros, ones, split))
        own = log_estimate(a, b)
        weighted = np.logaddexp(own, below) - math.log(2)
        stop = np.exp(np.minimum(0, own - math.log(2) - weighted))
        out[d] = (b + 0.5) / (a + b + 1), stop, a + b > 0
        names, zeros, ones, split = np.arange(size) & 255, a, b, np.where(a + b > 0, weighted, 0.0)
    return out


def score(docs: DataFrame, held_out, key: str = "doc_id", text: str = "text", depth: int = DEPTH,
          chunk: int = CHUNK) -> DataFrame:
    """Score every whole text with a model of the texts for which ``held_out`` is false.

    ``held_out`` is a column expression without nulls.  Returns the key,
    ``held_out``, and for the text's tokens (words between blanks and
    U+0009-U+000D, then one end): ``n_tokens``, ``n_known`` (seen in training)
    and ``base_score``, their log10 probability under add-one word frequencies;
    ``train_tokens``; and ``score``, the log10 probability of the whole
    lower-cased text under the context tree.

    A null text counts as empty: one end token.  Repeated rows are separate
    documents with equal scores.  Without training texts every bit costs one
    bit.  Other columns are ignored; an empty table gives no rows.
    """
    body = F.coalesce(F.col(text), F.lit("")).cast("binary")
    total = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    chunks = 1 + total // chunk
    parts = docs.select(F.pmod(F.xxhash64(F.col(key).cast("string"), F.octet_length(text)), F.lit(chunks)).alias("_chunk"),
                        F.col(key).alias("_key"), held_out.alias("_held"), body.alias("_body"))

    def texts_of(batches):
        for batch in batches:
            held = np.array(batch["_held"].to_pylist(), bool)
            texts = [t.translate(LOWER) for t in batch["_body"].to_pylist()]
            at, size = 0, 0
            for i, t in enumerate(texts):
                size += len(t)
                if size >= SLICE or i + 1 == len(texts):
                    yield held[at:i + 1], texts[at:i + 1]
                    at, size = i + 1, 0

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, others, runs, name = Counter(), set(), [], None

        def named(batches):
            nonlocal name
            for batch in batches:
                name = batch["_chunk"][0].as_py()
                yield batch

        for held, texts in texts_of(named(batches)):
            for mine, t in zip(held, texts, strict=True):
                (others if mine else words).update(t.split())
            for mine in (False, True):
                own = [t for t, h in zip(texts, held, strict=True) if h == mine]
                if own:
                    code, n = np.unique(byte_strings(own, depth), return_counts=True)
                    runs.append((code, (n * (not mine)).astype(np.int64)))
                    # Runs of about equal length merge, so each string moves a few times only.
                    while len(runs) > 1 and len(runs[-2][0]) < 2 * len(runs[-1][0]):
                        runs.append(merged(runs.pop(), runs.pop()))
        while len(runs) > 1:
            runs.append(merged(runs.pop(), runs.pop()))
        others.difference_update(words)
        code, n = runs[0]

        def answer(word, string, n):
            return pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(n), name), pa.int64()), word, string, pa.array(n, pa.int64())],
                names=["chunk", "word", "string", "n"])

        if words or others:
            counts = np.concatenate([np.fromiter(words.values(), np.int64, len(words)), np.zeros(len(others), np.int64)])
            yield answer(pa.array([*words, *others], pa.binary()), pa.nulls(len(counts), pa.int64()), counts)
        for at in range(0, len(code), BATCH):
            part = code[at:at + BATCH]
            yield answer(pa.nulls(len(part), pa.binary()), pa.array(part), n[at:at + BATCH])

    asked = saved(parts.groupBy("_chunk").applyInArrow(gather, "chunk long, word binary, string long, n long"),
                  "contexts")
    words = asked.where("word is not null").groupBy("word").agg(F.sum("n").alias("total"))
    ends = docs.where(~held_out).count()
    n, v = words.agg(F.coalesce(F.sum("total"), F.lit(0)), F.count_if(F.col("total") > 0)).first()
    n, v = n + ends, v + (ends > 0)

    # All byte strings whose context ends in the same two bytes share the tree below those.
    strings = saved(asked.where("string is not null").groupBy("string").agg(F.sum("n").alias("n"))
                    .withColumn("last", F.shiftright("string", 8).bitwiseAND(0xFFFF)), "strings")

    def weigh(table):
        tree = Levels(table["string"].to_numpy(), table["n"].to_numpy(), 2, depth)
        seen = tree.zeros[2] + tree.ones[2] > 0
        return pa.table({"name": tree.names[2][seen] & 0xFFFF, "zeros": tree.zeros[2][seen], "ones": tree.ones[2][seen],
                         "split": tree.weighted[2][seen]})

    # At most 256 contexts of 255 decisions reach the driver, whatever the corpus.
    upper = (strings.groupBy("last").applyInArrow(weigh, "name long, zeros double, ones double, split double")
             .groupBy("name").agg(*[F.sum(c).alias(c) for c in ("zeros", "ones", "split")]).toArrow())
    top = top_levels(*[upper[c].to_numpy() for c in ("name", "zeros", "ones", "split")])

    def price(table):
        tree = Levels(table["string"].to_numpy(), table["n"].to_numpy(), 2, depth)
        return pa.table({"string": table["string"], "cost": tree.costs(top)})

    prices = strings.groupBy("last").applyInArrow(price, "string long, cost double")
    # A word has a row for each chunk at most, with its total in place of a byte string.  Where the
    # chunk's own count is the total, it needs no answer.
    everywhere = Window.partitionBy("word")
    totals = (asked.where("word is not null").withColumn("total", F.sum("n").over(everywhere))
              .where(F.col("total") != F.col("n")))
    answers = (asked.where("string is not null").join(prices, "string").select("chunk", "string", F.col("cost").cast("float"))
               .unionByName(totals.select("chunk", "word", F.col("total").alias("string")), allowMissingColumns=True))
    schema = T.StructType([T.StructField(key, docs.schema[key].dataType), T.StructField("held_out", T.BooleanType())]
                          + [T.StructField(c, T.LongType()) for c in ("n_tokens", "n_known", "train_tokens")]
                          + [T.StructField(c, T.DoubleType()) for c in ("base_score", "score")])
    rare = math.log10(n + v + 1)

    def rate(table, answers):
        counted = Counter()
        for held, texts in texts_of(table.to_batches(max_chunksize=2_000)):
            for mine, t in zip(held, texts, strict=True):
                if not mine:
                    counted.update(t.split())
        known = answers.select(["word", "string"]).filter(answers["word"].is_valid())
        counted = dict(counted)
        for part in known.to_batches(max_chunksize=50_000):
            counted.update(zip(part["word"].to_pylist(), part["string"].to_pylist(), strict=True))
        tree = answers.select(["string", "cost"]).filter(answers["word"].is_null())
        code = tree["string"].to_numpy()
        order = np.argsort(code)
        code, cost = code[order], tree["cost"].to_numpy()[order]
        del tree, order
        parts = []
        for _, texts in texts_of(table.to_batches(max_chunksize=2_000)):
            tokens = [t.split() for t in texts]
            n_tokens = np.array([len(t) + 1 for t in tokens])
            row = np.repeat(np.arange(len(texts)), n_tokens - 1)
            times = np.fromiter(map(counted.get, chain.from_iterable(tokens), repeat(0)), np.int64, len(row))
            known_here = np.bincount(row, times > 0, len(texts)).astype(np.int64) + (ends > 0)
            base = np.bincount(row, np.log10(times + 1), len(texts)) + math.log10(ends + 1) - rare * n_tokens
            # Sorted byte strings are looked up once each; their text's number rides in the low bits.
            size = np.array([len(t) + 1 for t in texts])
            keys = np.sort(byte_strings(texts, depth).view(np.uint64) << np.uint64(ROW_BITS)
                           | np.repeat(np.arange(len(texts), dtype=np.uint64), size))
            strings, row = keys >> np.uint64(ROW_BITS), (keys & np.uint64((1 << ROW_BITS) - 1)).astype(np.int64)
            first = np.flatnonzero(np.diff(strings, prepend=~np.uint64(0)))
            bits = np.repeat(cost[np.searchsorted(code, strings[first].view(np.int64))], np.diff(first, append=len(strings)))
            parts.append((n_tokens, known_here, np.full(len(texts), n), base,
                          np.bincount(row, bits, len(texts)) * -math.log10(2)))
        columns = [pa.array(np.concatenate(c), pa.int64() if i < 3 else pa.float64())
                   for i, c in enumerate(zip(*parts, strict=True))]
        return pa.table([table["_key"], table["_held"], *columns], names=[f.name for f in schema])

    return parts.groupBy("_chunk").cogroup(answers.groupBy("chunk")).applyInArrow(rate, schema)
