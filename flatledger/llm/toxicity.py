"""Toxicity scores from a weighted lexicon.

Texts are folded first: look-alike letters of other alphabets, accents and digits
put for letters become the plain letter they imitate.  An Aho-Corasick automaton
finds all words of the lexicon in one pass, words inside a harmless phrase don't
count, and the weights found are set against the length of the text.
"""

from __future__ import annotations

import re
import unicodedata
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field
from math import exp, log1p

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flatledger.llm.common import stored
from flatledger.shipping import ship_package

#: Letters of other alphabets that look like Latin ones.
HOMOGLYPHS = {
    "а": "a", "в": "b", "с": "c", "ԁ": "d", "е": "e", "һ": "h", "і": "i", "ј": "j", "к": "k", "м": "m",
    "н": "h", "о": "o", "р": "p", "ѕ": "s", "т": "t", "у": "y", "х": "x", "ѵ": "v", "ԝ": "w",
    "α": "a", "β": "b", "ε": "e", "η": "n", "ι": "i", "κ": "k", "ν": "v", "ο": "o", "ρ": "p", "τ": "t",
    "υ": "u", "χ": "x", "ɑ": "a", "ɡ": "g", "ı": "i", "ø": "o", "đ": "d", "ł": "l", "ħ": "h",
}
#: Digits and signs put for letters.  1 stands for i and l, so l is folded to i too.
DIGITS = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "9": "g", "@": "a", "l": "i"}
WORD = re.compile(r"[^\W\d_]+")
#: An entry of the lexicon is a word, or the first letters of words with this sign.
STEM = "*"
STEM_LETTERS = range(4, 8)
#: Log odds from which a word needs no further evidence.
SURE = 5.0


def fold_table() -> dict[int, str]:
    """What each character that looks like a Latin letter or digit becomes.

    That includes full-width, circled and mathematical ones.  Accents and invisible
    characters go, so they can't split a word.
    """
    table = {}
    for code in (*range(0x80, 0x3000), *range(0xFE00, 0xFFF0), *range(0x1D400, 0x1D800), *range(0x1F100, 0x1F200)):
        if unicodedata.combining(chr(code)) or unicodedata.category(chr(code)) == "Cf" or 0xFE00 <= code <= 0xFE0F:
            table[code] = ""
            continue
        whole = unicodedata.normalize("NFKD", chr(code).lower()).lower()
        plain = "".join(c for c in whole if not unicodedata.combining(c))
        plain = "".join(HOMOGLYPHS.get(c, c) for c in plain)
        if plain.isascii() and plain.isalnum():
            table[code] = "".join(DIGITS.get(c, c) for c in plain)
    return table | {ord(a): b for a, b in DIGITS.items()}


FOLDED = fold_table()


def fold(text: str) -> str:
    """The text in plain small letters, look-alikes and digits put for letters included."""
    return text.lower().translate(FOLDED)


def entries(folded: str) -> list[str]:
    """What a lexicon could know a text by: its words and their stems."""
    words = set(WORD.findall(folded))
    return sorted(words | {w[:n] + STEM for w in words for n in STEM_LETTERS if len(w) > n})


@dataclass
class Lexicon:
    """Folded words and stems with weights, phrases that excuse the words in them, and the scale.

    The score is a logistic function of log(1 + weight / (1 + words / 100) ** power).
    """

    weights: dict[str, float]
    exceptions: set[str] = field(default_factory=set)
    power: float = 0.25
    slope: float = 4.0
    offset: float = -2.0

    def automaton(self):
        """Finds entries and phrases; the value has (length, weight, whether it's a stem) of
        each entry with that spelling, with no weight for a phrase."""
        import ahocorasick

        spelled = defaultdict(list)
        for entry, weight in self.weights.items():
            letters = entry.removesuffix(STEM)
            spelled[letters].append((len(letters), weight, entry != letters))
        for phrase in self.exceptions:
            spelled[phrase].append((len(phrase), None, False))
        found = ahocorasick.Automaton()
        for letters, values in spelled.items():
            found.add_word(letters, values)
        if len(found):
            found.make_automaton()
        return found


def weigh(text: str, automaton) -> float:
    """The weights of all lexicon entries in a folded text that no exception covers."""
    if not len(automaton):
        return 0.0
    words, excused = [], []
    for last, values in automaton.iter(text):
        end = last + 1
        inner = end < len(text) and text[end].isalpha()
        for length, weight, stem in values:
            start = end - length
            if (start and text[start - 1].isalpha()) or inner != stem:
                continue  # part of another word
            words.append((start, weight)) if weight is not None else excused.append((start, end))
    if excused:
        inside = np.zeros(len(text) + 1, dtype=np.int32)
        for start, end in excused:
            inside[start] += 1
            inside[end] -= 1
        inside = np.cumsum(inside)
        words = [w for w in words if not inside[w[0]]]
    return sum(w for *_, w in words)


def density(weight: float, n_words: int, power: float) -> float:
    return log1p(weight / (1 + n_words / 100) ** power)


def cover(harmful: list[set[str]], log_odds: dict[str, float], least: int) -> list[str]:
    """Entries that together explain the harmful texts, the most telling first.

    An entry is taken if it's in `least` texts that no earlier one explains, and
    stays if the later ones leave it as many.  Whole words that are surely telling
    are always taken, whatever stands beside them.
    """
    holders = defaultdict(set)
    for i, found in enumerate(harmful):
        for entry in found:
            holders[entry].add(i)
    sure = lambda e: log_odds[e] >= SURE and not e.endswith(STEM)
    chosen, explained = [], Counter()
    for entry in sorted(holders, key=lambda e: (-log_odds[e], e.endswith(STEM), -len(e), e)):
        if sure(entry) or sum(not explained[i] for i in holders[entry]) >= least:
            chosen.append(entry)
            explained.update(holders[entry])
    for entry in reversed(chosen.copy()):
        if not sure(entry) and sum(explained[i] == 1 for i in holders[entry]) < least:
            chosen.remove(entry)
            explained.subtract(holders[entry])
    return chosen


def learn(
    spark: SparkSession, docs: DataFrame, labels: DataFrame, max_labelled: int = 12_000, least: int = 3, min_log_odds: float = 1.5
) -> Lexicon:
    """Build a lexicon from labelled texts: `docs` has id and text, `labels` id and toxic.

    At most `max_labelled` labels are used, chosen by a hash of their ids.  A word
    or stem enters if it's far likelier in toxic texts and explains `least` of them that no
    other word does.  Two-word phrases that hold it in harmless texts only are
    exceptions.  Rows with null text or label are left out.
    """
    chosen = labels.where("toxic is not null").orderBy(F.xxhash64("id"), "id").limit(max_labelled)
    texts = docs.where("text is not null").join(F.broadcast(chosen), "id").select(F.col("id").cast("string"), "text", F.col("toxic").cast("int"))
    ship_package()

    def known_by(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [entries(fold(t.as_py())) for t in batch.column(1)]
            columns = [batch.column(0), pa.array(found, pa.list_(pa.string())), batch.column(2)]
            yield pa.RecordBatch.from_arrays(columns, names=["id", "entries", "toxic"])

    sets = texts.mapInArrow(known_by, "id string, entries array<string>, toxic int")
    sets = stored(spark, sets, "labelled-entries")
    totals = {r["toxic"]: r["n"] for r in sets.groupBy("toxic").agg(F.count(F.lit(1)).alias("n")).collect()}
    bad, good = totals.get(1, 0), totals.get(0, 0)
    counts = sets.select(F.explode("entries").alias("entry"), "toxic").groupBy("entry")
    counts = counts.agg(F.sum("toxic").alias("bad"), F.sum(1 - F.col("toxic")).alias("good")).where(F.col("bad") >= least)
    odds = F.log((F.col("bad") + 0.5) / (bad + 1)) - F.log((F.col("good") + 0.5) / (good + 1))
    telling = counts.select("entry", odds.alias("odds")).where(F.col("odds") >= min_log_odds)
    held = sets.where("toxic = 1").select("id", F.explode("entries").alias("entry")).join(telling, "entry")
    harmful, log_odds = defaultdict(set), {}
    for r in held.collect():  # of the sample's toxic texts only
        harmful[r["id"]].add(r["entry"])
        log_odds[r["entry"]] = r["odds"]
    chosen_words = cover([harmful[k] for k in sorted(harmful)], log_odds, least)
    lexicon = Lexicon({w: log_odds[w] for w in chosen_words})

    def phrases(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton, known = lexicon.automaton(), lexicon.weights.keys()
        for batch in batches:
            rows = []
            for t in batch.column(1):
                text = fold(t.as_py())
                pairs = set()
                if weigh(text, automaton):
                    spans = [m.span() for m in WORD.finditer(text)]
                    held = [not known.isdisjoint(entries(text[a:b])) for a, b in spans]
                    for i, ((a, _), (_, d)) in enumerate(zip(spans, spans[1:])):
                        if held[i] or held[i + 1]:
                            pairs.add(text[a:d])
                rows.append((sorted(pairs), weigh(text, automaton), text.count(" ") + 1))
            columns = [pa.array([r[0] for r in rows], pa.list_(pa.string())), pa.array([r[1] for r in rows], pa.float64()), pa.array([r[2] for r in rows], pa.int64())]
            yield pa.RecordBatch.from_arrays([*columns, batch.column(2)], names=["pairs", "weight", "n_words", "toxic"])

    sample = lambda: texts.mapInArrow(phrases, "pairs array<string>, weight double, n_words long, toxic int").collect()
    rows = sample()
    seen = {y: Counter(p for r in rows if r["toxic"] == y for p in r["pairs"]) for y in (0, 1)}
    lexicon.exceptions = {p for p, n in seen[0].items() if n >= least and not seen[1][p]}
    if lexicon.exceptions:
        rows = sample()  # with the weights that the exceptions leave
    fit_scale(lexicon, [(r["weight"], r["n_words"], r["toxic"]) for r in rows])
    return lexicon


def fit_scale(lexicon: Lexicon, rows: list[tuple[float, int, int]]) -> None:
    """Set how much length counts, and the logistic curve, by the least log loss."""
    y = np.array([r[2] for r in rows], dtype=float)
    if not len(y) or y.min() == y.max():
        return
    best = None
    for power in (0.1, 0.25, 0.5, 1.0):
        x = np.array([density(w, n, power) for w, n, _ in rows])
        a, b = 1.0, -1.0
        for _ in range(50):  # Newton steps with a small ridge, so that separable labels keep the curve finite
            p = 1 / (1 + np.exp(-(a * x + b)))
            g = np.array([((p - y) * x).sum() + 0.01 * a, (p - y).sum() + 0.01 * b])
            s = p * (1 - p)
            h = np.array([[(s * x * x).sum() + 0.01, (s * x).sum()], [(s * x).sum(), s.sum() + 0.01]])
            step = np.linalg.solve(h, g)
            step *= min(1.0, 2.0 / max(np.abs(step).max(), 1e-12))
            a, b = a - step[0], b - step[1]
        p = np.clip(1 / (1 + np.exp(-(a * x + b))), 1e-9, 1 - 1e-9)
        loss = -(y * np.log(p) + (1 - y) * np.log(1 - p)).mean()
        if best is None or loss < best[0]:
            best = (loss, power, float(a), float(b))
    _, lexicon.power, lexicon.slope, lexicon.offset = best


def score(docs: DataFrame, lexicon: Lexicon, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Score every whole text: doc_id, score (0 to 1) and the lexicon weight found.

    A null or empty text is scored like one without lexicon words.  Repeated rows
    each get their row.
    """
    ship_package()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = lexicon.automaton()
        for batch in batches:
            scores, weights = [], []
            for t in batch.column(1):
                folded = fold(t.as_py() or "")
                weights.append(weigh(folded, automaton))
                x = density(weights[-1], folded.count(" ") + 1, lexicon.power)
                scores.append(1 / (1 + exp(-max(-500.0, min(500.0, lexicon.slope * x + lexicon.offset)))))
            columns = [batch.column(0), pa.array(scores, pa.float64()), pa.array(weights, pa.float64())]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "score", "weight"])

    return docs.select(F.col(id).cast("long"), F.col(text)).mapInArrow(run, "doc_id long, score double, weight double")
