"""Quality classifier: a factorisation machine over words and structure.

A document's features are its hashed words, intervals of structure statistics
(shares of capitals, symbols, repeated words and lines, word lengths...) and
optional metadata columns.  The model adds a weight for each feature and, for
each pair, the product of their factors; the sum-of-squares identity gives
all pairs in time linear in the features.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lifevalue.llm.text import runs, scrambled, slices, split_words, word_hashes

#: Hash values of words and metadata, structure statistics, and intervals of each.
WORDS, STATISTICS, INTERVALS = 1 << 15, 12, 16
FEATURES = WORDS + STATISTICS * INTERVALS
#: Labelled documents that the model learns from, about; their features go to the driver.
SAMPLE = 8_000
#: The fit takes at least this many steps, however few the labels.
FACTORS, STEPS, BATCH, RATE, DECAY = 8, 400, 128, 0.05, 1e-5


class QualityModel(NamedTuple):
    bias: float
    weights: np.ndarray
    factors: np.ndarray


def distinct(row: np.ndarray, hashes: np.ndarray, n: int) -> np.ndarray:
    """How many different hashes each of ``n`` texts has; 44 bits of each are compared."""
    keys = np.unique((row.astype(np.uint64) << np.uint64(44)) | (hashes >> np.uint64(20)))
    return np.bincount((keys >> np.uint64(44)).astype(np.int64), minlength=n)


def statistics(words, codes: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Structure statistics of each text, each scaled to 0 to 1."""
    n = len(words.begin) - 1
    row = np.repeat(np.arange(n), np.diff(words.begin))
    size = np.maximum(np.diff(words.begin) - 1, 1)
    count = np.diff(words.first)
    some = np.maximum(count, 1)
    per = lambda mask: np.bincount(row[mask], minlength=n)
    letter = ((codes | 32) - np.uint32(97) < 26) | (codes >= 0xC0)
    upper = (codes - np.uint32(65) < 26) | ((codes >= 0xC0) & (codes < 0xDF))
    digit = codes - np.uint32(48) < 10
    blank = (codes == 32) | (codes - np.uint32(9) < 5)
    mark = np.isin(codes, np.array([33, 34, 39, 40, 41, 44, 45, 46, 58, 59, 63], np.uint32))
    length = words.end - words.start
    same = np.zeros(len(hashes), bool)
    same[1:] = (hashes[1:] == hashes[:-1]) & (words.row[1:] == words.row[:-1])
    lines = codes == 10
    start, end = runs(~lines)
    line_row = row[start] if len(start) else start
    line_keys = word_hashes(codes, start, end) if len(start) else hashes
    n_lines = np.bincount(line_row, minlength=n)
    columns = [
        np.log2(count + 1) / 20, per(upper & letter) / np.maximum(per(letter), 1), per(digit) / size,
        per(~(letter | digit | blank | mark)) * 4 / size, per(mark) * 4 / size,
        np.bincount(words.row, length, n) / some / 16, np.bincount(words.row, same, n) / some,
        1 - distinct(words.row, hashes, n) / some,
        1 - distinct(line_row, line_keys, n) / np.maximum(n_lines, 1),
        np.log2(some / np.maximum(n_lines, 1) + 1) / 16,
        np.bincount(words.row, length == 1, n) / some, per(codes == 33) * 4 / size]
    return np.clip(np.stack(columns, axis=1), 0, 1)


def features(texts: list, metadata: list = ()) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features of each text: ``(bounds, index, value)``, rows one after another.

    Words carry their square-rooted counts, scaled so that each text's squares
    add up to 1; statistics and metadata (lists of values, null for none) carry 0.5.
    """
    words = split_words(texts)
    hashes = word_hashes(words.codes, words.start, words.end)
    keys, counts = np.unique(words.row * WORDS + (hashes % np.uint64(WORDS)).astype(np.int64), return_counts=True)
    row, index = np.divmod(keys, WORDS)
    total = np.bincount(row, counts, len(texts))
    value = np.sqrt(counts / total[row])
    places = np.minimum((np.sqrt(statistics(words, words.codes, hashes)) * INTERVALS).astype(np.int64), INTERVALS - 1)
    rows, indexes = [row], [index]
    rows.append(np.repeat(np.arange(len(texts)), STATISTICS))
    indexes.append((places + WORDS + np.arange(STATISTICS) * INTERVALS).ravel())
    for k, column in enumerate(metadata):
        at = [i for i, x in enumerate(column) if x is not None]
        named = split_words([f"{k}={str(column[i]).replace(' ', '_')}" for i in at])
        codes = word_hashes(named.codes, named.start, named.end)[named.first[:-1]] if at else np.zeros(0, np.uint64)
        rows.append(np.array(at, np.int64))
        indexes.append((scrambled(codes) % np.uint64(WORDS)).astype(np.int64))
    row, index = np.concatenate(rows), np.concatenate(indexes)
    value = np.concatenate([value, np.full(len(row) - len(value), 0.5)])
    order = np.argsort(row, kind="stable")
    return np.searchsorted(row[order], np.arange(len(texts) + 1)), index[order], value[order]


def raw_scores(model: QualityModel, bounds: np.ndarray, index: np.ndarray, value: np.ndarray):
    """Log-odds of each text, and the sums of factors that its gradient needs."""
    at = bounds[:-1]
    product = model.factors[index] * value[:, None]
    sums = np.add.reduceat(product, at)
    pairs = 0.5 * (sums ** 2 - np.add.reduceat(product ** 2, at)).sum(axis=1)
    return model.bias + np.add.reduceat(model.weights[index] * value, at) + pairs, sums


def fit(bounds: np.ndarray, index: np.ndarray, value: np.ndarray, labels: np.ndarray) -> QualityModel:
    """Minimise the logistic loss by AdaGrad over small batches, in a fixed order."""
    rng = np.random.default_rng(7)
    share = np.clip(labels.mean(), 0.01, 0.99) if len(labels) else 0.5
    weights, factors = np.zeros(FEATURES), rng.normal(0, 0.05, (FEATURES, FACTORS))
    bias, seen, seen_factors = float(np.log(share / (1 - share))), np.full(FEATURES, 1e-3), np.full(factors.shape, 1e-3)
    for _ in range(-(-STEPS * BATCH // len(labels))):
        order = rng.permutation(len(labels))
        for a in range(0, len(order), BATCH):
            rows = order[a:a + BATCH]
            size = bounds[rows + 1] - bounds[rows]
            at = np.cumsum(size) - size
            take = np.arange(size.sum()) + np.repeat(bounds[rows] - at, size)
            i, x = index[take], value[take]
            score, sums = raw_scores(QualityModel(bias, weights, factors), np.append(at, len(take)), i, x)
            error = 1 / (1 + np.exp(-score)) - labels[rows]
            each = np.repeat(error, size) * x
            slope = np.bincount(i, each, FEATURES) / len(rows) + DECAY * weights
            seen += slope ** 2
            weights = weights - RATE * slope / np.sqrt(seen)
            inner = each[:, None] * (np.repeat(sums, size, axis=0) - factors[i] * x[:, None])
            for f in range(FACTORS):
                slope = np.bincount(i, inner[:, f], FEATURES) / len(rows) + DECAY * factors[:, f]
                seen_factors[:, f] += slope ** 2
                factors[:, f] -= RATE * slope / np.sqrt(seen_factors[:, f])
            bias -= RATE * error.mean()
    return QualityModel(bias, weights.astype(np.float32), factors.astype(np.float32))


def train(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "quality",
          metadata=(), sample: int = SAMPLE) -> QualityModel:
    """Fit on about ``sample`` labelled documents, chosen by a hash of their keys.

    ``labels`` holds the key and 0 or 1 in column ``label``; rows with a null in
    either are left out, and a repeated key counts once.  Executors extract the features; the driver
    receives those of the sample alone.  Without labels every score is one half.
    """
    marked = labels.select(key, F.col(label).alias("_label")).dropna().dropDuplicates([key])
    share = min(1.0, sample / max(1, marked.count()))
    chosen = marked.where((F.xxhash64(F.col(key).cast("string")) % 1_000_003 + 1_000_003) % 1_000_003 < share * 1_000_003)
    joined = docs.select(key, text, *metadata).join(F.broadcast(chosen), key).select("_label", text, *metadata)

    def extract(batches):
        for batch in batches:
            columns = [c.to_pylist() for c in batch.columns]
            for a, b in slices(columns[1]):
                bounds, index, value = features(columns[1][a:b], [c[a:b] for c in columns[2:]])
                offsets = pa.array(bounds, pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(columns[0][a:b], pa.int32()),
                     pa.ListArray.from_arrays(offsets, pa.array(index, pa.int32())),
                     pa.ListArray.from_arrays(offsets, pa.array(value, pa.float32()))], names=["label", "index", "value"])

    rows = (joined.mapInArrow(extract, "label int, index array<int>, value array<float>")
            .orderBy("label", F.xxhash64("index")).toArrow().combine_chunks())
    if not rows.num_rows:
        return QualityModel(0.0, np.zeros(FEATURES, np.float32), np.zeros((FEATURES, FACTORS), np.float32))
    flat = lambda name: np.concatenate([c.flatten().to_numpy() for c in rows[name].chunks])
    size = np.concatenate([c.value_lengths().to_numpy() for c in rows["index"].chunks])
    return fit(np.append(0, np.cumsum(size)), flat("index"), flat("value").astype(np.float64), rows["label"].to_numpy())


def score(docs: DataFrame, model: QualityModel, key: str = "doc_id", text: str = "text", metadata=(),
          keep=()) -> DataFrame:
    """Probability that each whole text is good, as column ``quality_score``.

    Returns the key, the columns named in ``keep`` and the score.  Null and
    empty texts are scored by their structure, which the statistics describe
    as empty.  Rows are handled one by one, so repeated rows give repeated
    results; other columns are ignored.
    """
    fields = [docs.schema[c] for c in (key, *keep)]
    # A text that is kept goes to Python once.
    taken = list(dict.fromkeys((key, *keep, text, *metadata)))

    def rate(batches):
        for batch in batches:
            columns = [batch.column(taken.index(c)).to_pylist() for c in (text, *metadata)]
            scores = []
            for a, b in slices(columns[0]):
                raw, _ = raw_scores(model, *features(columns[0][a:b], [c[a:b] for c in columns[1:]]))
                scores.append(1 / (1 + np.exp(-raw.astype(np.float64))))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:len(fields)], pa.array(np.concatenate(scores) if scores else [], pa.float64())],
                names=[*(f.name for f in fields), "quality_score"])

    return docs.select(*taken).mapInArrow(rate, T.StructType([*fields, T.StructField("quality_score", T.DoubleType())]))
