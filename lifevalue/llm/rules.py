"""Quality rules as a learned decision list, with DataFrame functions only.

Sequential covering learns one rule at a time.  A rule grows by the threshold
that best separates bad documents from good ones, until it covers bad ones
only; it is pruned on documents set aside; the documents it covers then leave,
and the next rule learns from the rest.  The list becomes one ordered Spark
conditional expression over text statistics that a reader can check.
"""

import math
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lifevalue.llm.tables import saved

WORD = r"[^\x20\x09-\x0D]+"
BLANKS, SYMBOLS = " \t\n\x0b\x0c\r", "#*$%&|<>"
#: Words of the windows whose repetition counts.
WINDOW = 5
#: Labelled documents to learn from, about; thresholds tried per statistic; limits of the list.
SAMPLE, THRESHOLDS, MOST_RULES, MOST_CONDITIONS = 20_000, 24, 10, 4
#: The statistics that rules may use: a name and its expression over ``text_statistics``.
FACTS = {
    "words": "double(n_words)",
    "word_length": "word_chars / greatest(n_words, 1)",
    "symbols_per_word": "n_symbols / greatest(n_words, 1)",
    "repeated_lines": "n_dup_lines / greatest(n_lines, 1)",
    "repeated_windows": "n_repeat_words / greatest(n_words, 1)",
    "different_words": "n_different / greatest(n_words, 1)",
    "capitals": "n_capitals / greatest(word_chars, 1)",
    "exclamations_per_word": "n_exclamations / greatest(n_words, 1)",
    "digits": "n_digits / greatest(word_chars, 1)",
}


class Condition(NamedTuple):
    """``fact >= threshold``, or ``fact < threshold`` if not ``above``."""

    fact: str
    threshold: float
    above: bool

    def expression(self):
        fact = F.expr(FACTS[self.fact])
        return fact >= self.threshold if self.above else fact < self.threshold


def repeated_words(hashes):
    """Words covered by windows that occur more than once, from the array of word hashes."""
    last = F.size(hashes) - WINDOW
    windows = F.when(last >= 0, F.transform(F.array(hashes), lambda h: F.transform(
        F.sequence(F.lit(0), F.greatest(last, F.lit(0))), lambda i: F.xxhash64(*[F.get(h, i + k) for k in range(WINDOW)])))[0])

    def covered(w):
        ordered = F.sort_array(F.transform(w, lambda x, i: F.struct(x.alias("x"), i.alias("i"))))
        same = lambda a, b: F.coalesce(a["x"] == b["x"], F.lit(False))
        places = F.transform(F.array(ordered), lambda s: F.sort_array(F.transform(
            F.filter(s, lambda e, k: same(e, F.get(s, k - 1)) | same(e, F.get(s, k + 1))), lambda e: e["i"])))[0]
        start = F.struct(F.lit(-WINDOW).alias("at"), F.lit(0).alias("n"))
        return F.aggregate(places, start, lambda done, i: F.struct(
            i.alias("at"), (done["n"] + F.least(F.lit(WINDOW), i - done["at"])).alias("n")))["n"]

    # Most texts repeat nothing, which a set of hashes shows without sorting.
    counted = F.transform(F.array(windows), lambda w: F.when(F.size(F.array_distinct(w)) == F.size(w), 0).otherwise(covered(w)))
    return F.coalesce(counted[0], F.lit(0))


def text_statistics(docs: DataFrame, key: str = "doc_id", text: str = "text", keep=()) -> DataFrame:
    """Statistics of every whole text, as the key, the columns in ``keep`` and counts.

    Words are runs of characters other than the blank and U+0009 to U+000D.
    ``word_chars`` counts their code points, ``n_dup_lines`` the lines with a
    word that equal an earlier line, ``n_repeat_words`` the words in windows of
    five that occur at least twice.  A null text has no words.  Repeated rows
    stay; other columns are ignored.
    """
    without = lambda t, chars: F.length(t) - F.length(F.translate(t, chars, ""))
    t = F.col("_text")
    lines = F.filter(F.split(t, "\n"), lambda line: line.rlike(WORD))
    base = docs.select(F.col(key).alias("_key"), *[F.col(c).alias(f"_keep_{c}") for c in keep],
                       F.coalesce(F.col(text), F.lit("")).alias("_text"))
    split = base.select("*", F.transform(F.regexp_extract_all(t, F.lit(WORD), F.lit(0)), lambda w: F.xxhash64(w)).alias("_hashes"),
                        lines.alias("_lines"))
    counts = {
        "n_words": F.size("_hashes"), "word_chars": F.length(t) - without(t, BLANKS), "n_symbols": without(t, SYMBOLS),
        "n_lines": F.size("_lines"), "n_dup_lines": F.size("_lines") - F.size(F.array_distinct("_lines")),
        "n_repeat_words": repeated_words(F.col("_hashes")), "n_different": F.size(F.array_distinct("_hashes")),
        "n_capitals": without(t, "ABCDEFGHIJKLMNOPQRSTUVWXYZ"), "n_exclamations": without(t, "!"),
        "n_digits": without(t, "0123456789")}
    return split.select(F.col("_key").alias(key), *[F.col(f"_keep_{c}").alias(c) for c in keep],
                        *[e.cast("long").alias(name) for name, e in counts.items()])


def gain(bad: int, good: int, all_bad: int, all_good: int) -> float:
    """How much a condition improves a rule: bad documents kept, times the bits each has gained."""
    if not bad:
        return 0.0
    return bad * (math.log2(bad / (bad + good)) - math.log2(all_bad / (all_bad + all_good)))


def learn(statistics: DataFrame, label: str = "quality", key: str = "doc_id") -> list[list[Condition]]:
    """An ordered list of rules for bad documents (label 0), each a list of conditions that must all hold.

    ``statistics`` is ``text_statistics`` of labelled documents with their
    label; rows with a null label are left out.  A third of the rows, by a hash of the key, prunes.
    Only counts reach the driver.  Without bad or good documents the list is empty.
    """
    names = list(FACTS)
    facts = statistics.where(F.col(label).isNotNull()).select(
        (F.col(label) == 0).alias("bad"), (F.pmod(F.xxhash64(key), F.lit(3)) == 0).alias("aside"),
        *[F.expr(e).alias(n) for n, e in FACTS.items()])
    steps = [(i + 0.5) / THRESHOLDS for i in range(THRESHOLDS)]
    cuts = facts.agg(*[F.array_union(F.percentile_approx(F.when(F.col("bad"), F.col(n)), steps),
                                     F.percentile_approx(F.when(~F.col("bad"), F.col(n)), steps)).alias(n) for n in names]).first()
    if any(cuts[n] is None for n in names):
        return []
    cuts = {n: sorted(set(cuts[n])) for n in names}
    place = [sum((F.col(n) >= c).cast("int") for c in cuts[n]) for n in names]
    rows = saved(facts.select("bad", "aside", F.array(*place).alias("places")), "facts")

    def holds(condition):
        at = F.get("places", F.lit(names.index(condition.fact)))
        least = cuts[condition.fact].index(condition.threshold) + 1
        return at >= least if condition.above else at < least

    def grow(rest):
        rule = []
        while len(rule) < MOST_CONDITIONS:
            found = (rest.where(~F.col("aside")).select("bad", F.posexplode("places").alias("fact", "place"))
                     .groupBy("fact", "place").agg(F.count_if("bad").alias("bad"), F.count_if(~F.col("bad")).alias("good")).collect())
            by = {(r["fact"], r["place"]): (r["bad"], r["good"]) for r in found}
            all_bad, all_good = (sum(v[i] for (f, _), v in by.items() if f == 0) for i in (0, 1))
            if not all_bad or not all_good:
                return rule
            best = (0.0, None)
            for f, name in enumerate(names):
                bad = good = 0
                for place, cut in enumerate(cuts[name]):
                    more = by.get((f, place), (0, 0))
                    bad, good = bad + more[0], good + more[1]
                    best = max(best, (gain(bad, good, all_bad, all_good), Condition(name, cut, False)),
                               (gain(all_bad - bad, all_good - good, all_bad, all_good), Condition(name, cut, True)),
                               key=lambda x: x[0])
            if best[1] is None:
                return rule
            rule.append(best[1])
            rest = rest.where(holds(best[1]))
        return rule

    rules, rest = [], rows
    while len(rules) < MOST_RULES and (rule := grow(rest)):
        every, parts = F.lit(True), []
        for i, condition in enumerate(rule):
            every = every & holds(condition)
            parts += [F.count_if(every & F.col("bad")).alias(f"bad_{i}"), F.count_if(every & ~F.col("bad")).alias(f"good_{i}")]
        seen = rest.where("aside").agg(*parts).first()
        worth = [(seen[f"bad_{i}"] - seen[f"good_{i}"]) / max(1, seen[f"bad_{i}"] + seen[f"good_{i}"]) for i in range(len(rule))]
        best = worth.index(max(worth))
        if worth[best] <= 0.5:
            break
        rules.append(rule[:best + 1])
        covered = F.lit(True)
        for condition in rules[-1]:
            covered = covered & holds(condition)
        rest = rest.where(~covered)
    return rules


def verdict(rules: list[list[Condition]]):
    """The list as one expression over ``text_statistics``: false for the first rule that holds, true if none does."""
    out = F
    for rule in rules:
        every = rule[0].expression()
        for condition in rule[1:]:
            every = every & condition.expression()
        out = out.when(every, F.lit(False))
    return out.otherwise(F.lit(True)) if rules else F.lit(True)


def train(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "quality",
          sample: int = SAMPLE) -> list[list[Condition]]:
    """Learn rules from about ``sample`` labelled documents, chosen by a hash of their keys.

    A repeated key in ``labels`` counts once; null keys and labels are left out.
    """
    marked = labels.select(F.col(key).alias("_id"), F.col(label).alias("_label")).dropna().dropDuplicates(["_id"])
    share = min(1.0, sample / max(1, marked.count()))
    chosen = marked.where(F.pmod(F.xxhash64("_id"), F.lit(1_000_003)) < share * 1_000_003)
    rows = docs.join(F.broadcast(chosen), docs[key] == chosen["_id"])
    return learn(text_statistics(rows, key, text, keep=["_label"]), "_label", key)
