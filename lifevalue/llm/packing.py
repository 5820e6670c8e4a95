"""Hierarchical packing of documents into training sequences of several lengths.

Every document becomes token ids and an end id.  Full windows of the longest
length stand alone.  What is left over goes to the shortest tier that holds
it; each tier is packed from its longest piece down, and the gap beside a
piece is filled from shorter tiers, cutting a shorter piece where none fits.
Sequences of a tier are then dealt into step groups of about equal attention
cost.

A task packs the documents it reads, in portions of a few million tokens, and
passes leftovers on to its next portion.  Nothing is shuffled, no sequence
spans two tasks, and a repeated task replaces all of its own sequences.
"""

import base64
import json
import os
import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import types as T

TIERS = (128, 256, 512, 1024)
#: Token ids that a task holds before it packs them.
PORTION = 4_000_000
#: A gap shorter than this in a sequence of the longest tier is padded instead of cutting a document.
SHORTEST_CUT = 8
#: Sequences that one training step takes from a tier.
STEP = 64
#: How byte-level vocabularies cut text before merging bytes.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Takes a whole text as one piece.
UNCUT = "(?s:.+)"
#: Runs of white space that are too long for the pattern's look-ahead.
LONG_SPACE = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{10000,}")


@lru_cache(maxsize=4)
def byte_tokenizer(path: str, pattern: str = PATTERN):
    """The encoding of a byte-level BPE vocabulary file (``tokenizers`` JSON), run by ``tiktoken``.

    It gives the same ids several times faster.  Such files write each byte as
    one printable character: printable Latin-1 bytes as themselves, the others,
    in order, from U+0100 on.  Ids follow the order of merges.  Added tokens
    keep their own ids.
    """
    import tiktoken

    with open(path, encoding="utf-8") as f:
        content = json.load(f)
    special = {t["content"]: t["id"] for t in content.get("added_tokens", ())}
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    byte = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
    ranks = {bytes(byte[c] for c in token): i for token, i in content["model"]["vocab"].items() if token not in special}
    return tiktoken.Encoding(os.path.basename(path), pat_str=pattern, mergeable_ranks=ranks, special_tokens=special)


def token_ids(path: str, text: str) -> np.ndarray:
    """Ids of a text.  Long runs of white space are coded apart, as the piece that the pattern would cut.

    That piece is the run without its last character, which goes with what
    follows; at the end of the text or before an added token it is the whole run.
    """
    encoding, parts, at = byte_tokenizer(path), [], 0
    for run in LONG_SPACE.finditer(text):
        ends = run.end() == len(text) or text.startswith(tuple(encoding.special_tokens_set), run.end())
        end = run.end() - (not ends)
        parts += [encoding.encode_to_numpy(text[at:run.start()], allowed_special="all"),
                  byte_tokenizer(path, UNCUT).encode_to_numpy(text[run.start():end])]
        at = end
    return np.concatenate([*parts, encoding.encode_to_numpy(text[at:], allowed_special="all")])


class Packer:
    """Packs pieces ``(document, start, length)`` of one task into sequences."""

    def __init__(self, tiers):
        self.tiers = sorted(tiers)
        self.pool: dict[int, list] = {}  # pieces by length
        self.lengths = 0  # bit n is set if the pool has a piece of length n

    def put(self, piece) -> None:
        self.pool.setdefault(piece[2], []).append(piece)
        self.lengths |= 1 << piece[2]

    def take(self, low: int, high: int):
        """The longest piece of ``low`` to ``high`` tokens, or none."""
        n = (self.lengths & ((1 << (high + 1)) - 1)).bit_length() - 1
        if n < max(low, 1):
            return None
        piece = self.pool[n].pop()
        if not self.pool[n]:
            self.lengths ^= 1 << n
        return piece

    def pack(self, last: bool) -> list[list]:
        """Sequences from the pool; pieces that fill none wait for more, unless this is the last call."""
        done, waiting = [], []
        for k in range(len(self.tiers) - 1, -1, -1):
            tier, below = self.tiers[k], self.tiers[k - 1] if k else 0
            while piece := self.take(below + 1, tier):
                sequence, gap = [piece], tier - piece[2]
                while gap and not (tier == self.tiers[-1] and gap < SHORTEST_CUT):
                    if more := self.take(1, gap):
                        sequence.append(more)
                        gap -= more[2]
                    elif more := self.take(1, below) or self.take(1, tier):
                        sequence.append((more[0], more[1], gap))
                        self.put((more[0], more[1] + gap, more[2] - gap))
                        gap = 0
                    else:
                        break
                if gap and not (tier == self.tiers[-1] and gap < SHORTEST_CUT):
                    waiting += sequence
                else:
                    done.append(sequence)
        if last and waiting:
            room, sequence = self.tiers[-1], []
            for doc, start, length in waiting:
                while length:
                    n = min(length, room)
                    sequence.append((doc, start, n))
                    start, length, room = start + n, length - n, room - n
                    if not room:
                        done.append(sequence)
                        room, sequence = self.tiers[-1], []
            if sequence:
                done.append(sequence)
        else:
            for piece in waiting:
                self.put(piece)
        return done


def step_groups(sequences: list[list], step: int = STEP) -> list[tuple[int, int]]:
    """``(tier, group)`` of each sequence: groups of a tier have about the same attention cost.

    The costliest sequences are dealt first, forth and back over the groups.
    """
    tier = [1 << (sum(p[2] for p in s) - 1).bit_length() for s in sequences]
    cost = [sum(p[2] ** 2 for p in s) for s in sequences]
    out = [(0, 0)] * len(sequences)
    for t in set(tier):
        own = sorted((i for i in range(len(sequences)) if tier[i] == t), key=lambda i: -cost[i])
        n = -(-len(own) // step)
        for place, i in enumerate(own):
            lap, at = divmod(place, n)
            out[i] = (t, at if lap % 2 == 0 else n - 1 - at)
    return out


def pack_documents(docs: DataFrame, tokenizer: str, tiers=TIERS, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Pack whole documents into sequences; returns one row per piece of a document.

    ``tokenizer`` is a byte-level BPE vocabulary file that executors can read;
    ``tiers`` are powers of two.  Id 0 ends each document; added tokens that a
    text holds get their own ids.  A null or empty text is a document of the end id
    alone.  Rows with equal or null keys are separate documents.  Other columns
    are ignored and an empty table gives no rows.

    Returns the key, ``start`` and ``length`` (the piece within its document),
    ``tokens`` (ids as little-endian unsigned 32-bit integers), ``doc_tokens``,
    ``sequence_id``, ``offset`` (within the sequence), ``tier`` and
    ``step_group``.  A sequence shorter than its tier is padded; that happens
    to the last of a task, and to gaps of a few tokens in the longest tier.
    """
    kind = docs.schema[key].dataType
    longest = max(tiers)
    schema = T.StructType([T.StructField(key, kind)] + [T.StructField(n, t()) for n, t in (
        ("start", T.LongType), ("length", T.LongType), ("tokens", T.BinaryType), ("doc_tokens", T.LongType),
        ("sequence_id", T.LongType), ("offset", T.LongType), ("tier", T.IntegerType), ("step_group", T.LongType))])

    def pack(batches):
        packer, base = Packer(tiers), TaskContext.get().partitionId() << 40
        held, full, tokens, made, groups = {}, [], 0, 0, 0
        serial = 0

        def rows(last):
            nonlocal made, groups, full, tokens
            sequences = full + packer.pack(last)
            full, tokens = [], 0
            dealt = step_groups(sequences)
            names = {g: base + groups + i for i, g in enumerate(dict.fromkeys(dealt))}
            groups += len(names)
            columns = [[] for _ in schema]
            for sequence, group in zip(sequences, dealt, strict=True):
                offset = 0
                for doc, start, length in sequence:
                    name, ids = held[doc]
                    row = (name, start, length, ids[start:start + length].tobytes(), len(ids), base + made, offset,
                           group[0], names[group])
                    for column, value in zip(columns, row, strict=True):
                        column.append(value)
                    offset += length
                made += 1
            kept = {piece[0] for pieces in packer.pool.values() for piece in pieces}
            for doc in [d for d in held if d not in kept]:
                del held[doc]
            for i in range(0, len(columns[0]), 20_000):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c[i:i + 20_000], f.type) for c, f in zip(columns, arrow, strict=True)], schema=arrow)

        for batch in batches:
            arrow = pa.schema([batch.schema.field(0).with_name(key)] + [
                (n, t) for n, t in (("start", pa.int64()), ("length", pa.int64()), ("tokens", pa.binary()),
                                    ("doc_tokens", pa.int64()), ("sequence_id", pa.int64()), ("offset", pa.int64()),
                                    ("tier", pa.int32()), ("step_group", pa.int64()))])
            for name, content in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                ids = np.append(token_ids(tokenizer, content.as_py() or ""), 0).astype("<u4")
                held[serial] = name, ids
                whole = len(ids) // longest * longest
                full += [[(serial, at, longest)] for at in range(0, whole, longest)]
                if len(ids) > whole:
                    packer.put((serial, whole, len(ids) - whole))
                serial, tokens = serial + 1, tokens + len(ids)
                if tokens >= PORTION:
                    yield from rows(False)
        if serial:
            yield from rows(True)

    return docs.select(key, text).mapInArrow(pack, schema)
