"""Toxicity scores from a lexicon matched with tolerance for misspellings.

Labelled documents teach a lexicon: words, and stems with many endings, found
almost only in toxic texts.  The lexicon is a trie; a Levenshtein automaton runs
over it and accepts words within one edit of a longer entry.  Each match is
weighed by its context: further matches close by speak for abuse, quotation marks
around it for a mention.  A logistic model turns the sums into a score.
"""

from __future__ import annotations

import math
import re
import zlib
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql.types import ArrayType, LongType

from gnssflow.llm.common import broadcast_up_to, read_table, stored

#: Documents from which labels are learned: the bound of the training sample.
TRAINING_DOCUMENTS = 20_000
#: Groups of word hashes by which copies are recognised, and hashes in each.
BANDS, BAND_HASHES = 4, 6
SHORTEST_STEM, FUZZY_LENGTH, WINDOW = 4, 5, 8
#: Least share of an entry's documents that are toxic, if both kinds were equally common, and how
#: far its evidence must exceed what chance gives the best of all words (as a logarithm).
LEAST_PRECISION, LEAST_EVIDENCE = 0.95, 5.0
EDGES = re.compile(r"^[\W_]+|[\W_]+$")
#: Quotation marks with those that end them; a line break ends all quotations.
QUOTES = {'"': '"', "“": "”", "«": "»", "„": "“”"}
MARKS = re.compile(r"[\"“”«»„\n]")
#: Score of texts without a match, as a logarithm of odds.  It isn't trained: many clean texts without a
#: match would lower it, and with it the scores of texts that have one, about which they say nothing.
BIAS = -3.0
#: Weights of matches and of quoted matches before training.  Misspelled matches weigh as much as exact
#: ones, since labelled texts may hold too few of them to learn a weight.
PRIOR = np.array([5.0, 1.0])


def words_of(text: str) -> list[str]:
    return [word for part in text.lower().split() if (word := EDGES.sub("", part))]


def quoted_words(text: str) -> set[int]:
    """Numbers of the words that stand in quotation marks, in one pass over the text."""
    quotes, opened, closing = [], 0, ""
    for mark in MARKS.finditer(text):
        if mark[0] == "\n":
            closing = ""
        elif closing and mark[0] in closing:
            quotes.append((opened, mark.start()))
            closing = ""
        elif not closing and mark[0] in QUOTES:
            opened, closing = mark.start(), QUOTES[mark[0]]
    if not quotes:
        return set()
    starts = [word.start() for word in re.finditer(r"\S+", text)]
    return {i for start, end in quotes for i in range(bisect_right(starts, start) - 1, bisect_right(starts, end))}


@dataclass
class Lexicon:
    """Entries mapped to whether they stand for any word they begin, and words to leave alone."""

    entries: dict[str, bool]
    known: frozenset[str] = frozenset()
    trie: list[dict[str, int]] = field(default_factory=list, repr=False)
    ends: dict[int, str] = field(default_factory=dict, repr=False)

    def __post_init__(self):
        self.trie, self.ends = [{}], {}
        for entry in sorted(self.entries):
            node = 0
            for letter in entry:
                if letter not in self.trie[node]:
                    self.trie[node][letter] = len(self.trie)
                    self.trie.append({})
                node = self.trie[node][letter]
            self.ends[node] = entry


class Matcher(dict):
    """Maps a word to 0 (no match), 1 (an entry) or 2 (a misspelled entry).

    States of the automaton are sets of (trie node, edits so far), built when first
    reached and then shared by all words.  Recent words are remembered.
    """

    def __init__(self, lexicon: Lexicon, limit: int = 100_000):
        super().__init__()
        self.lexicon, self.limit = lexicon, limit
        self.states: list[frozenset] = []
        self.codes: list[int] = []  # what a word that ends in the state is
        self.stems: list[bool] = []  # whether a word that reaches the state matches already
        self.steps: list[dict[str, int]] = []
        self.numbers: dict[frozenset, int] = {}
        self.start = self._state({(0, 0)}, set())

    def _state(self, exact: set[tuple[int, int]], edited: set[tuple[int, int]]) -> int:
        reached = exact | edited
        waiting = [node for node, edits in reached if edits == 0]
        for node in waiting:  # a letter of the entry is missing from the word
            reached |= {(child, 1) for child in self.lexicon.trie[node].values()}
        key = frozenset(x for x in reached if x[1] == 0 or (x[0], 0) not in reached)
        if key not in self.numbers:
            ends, entries = self.lexicon.ends, self.lexicon.entries
            whole = {ends[node]: edits for node, edits in key if node in ends}
            self.stems.append(any(not edits and entries[entry] for entry, edits in whole.items()))
            self.codes.append(1 if 0 in whole.values() else
                              2 if any(len(entry) >= FUZZY_LENGTH for entry in whole) else 0)
            self.numbers[key] = len(self.states)
            self.states.append(key)
            self.steps.append({})
        return self.numbers[key]

    def _step(self, state: int, letter: str) -> int:
        trie, exact, edited = self.lexicon.trie, set(), set()
        for node, edits in self.states[state]:
            if letter in trie[node]:
                (edited if edits else exact).add((trie[node][letter], edits))
            if not edits:  # the letter is extra, or stands for another
                edited |= {(node, 1), *((child, 1) for child in trie[node].values())}
        self.steps[state][letter] = self._state(exact, edited)
        return self.steps[state][letter]

    def match(self, word: str) -> int:
        state = self.start
        for letter in word:
            step = self.steps[state].get(letter)
            state = self._step(state, letter) if step is None else step
            if self.stems[state]:
                return 1
            if not self.states[state]:
                return 0
        code = self.codes[state]
        return 0 if code == 2 and (len(word) < FUZZY_LENGTH or word in self.lexicon.known) else code

    def __missing__(self, part: str) -> int:
        if len(self) >= self.limit:
            self.clear()
        self[part] = self.match(EDGES.sub("", part))
        return self[part]

    def features(self, text: str | None) -> tuple[float, float, float]:
        """Weighed exact matches, misspelled matches and quoted matches of a whole text."""
        parts = (text or "").lower().split()
        codes = list(map(self.__getitem__, parts))
        hits = [i for i, code in enumerate(codes) if code]
        if not hits:
            return 0.0, 0.0, 0.0
        # Positions by word number, since lower-casing may change lengths.
        quoted = quoted_words(text)
        sums = [0.0, 0.0, 0.0]
        for i in hits:
            near = bisect_right(hits, i + WINDOW) - bisect_right(hits, i - WINDOW - 1) - 1
            sums[2 if i in quoted else codes[i] - 1] += 1 + 0.5 * min(near, 4)
        return tuple(float(np.log1p(x)) for x in sums)


@dataclass(frozen=True)
class ToxicityModel:
    lexicon: Lexicon
    weights: np.ndarray

    def scores(self, features: np.ndarray) -> np.ndarray:
        x = np.column_stack([np.ones(len(features)), features])
        return 1 / (1 + np.exp(-np.clip(x @ self.weights, -30, 30)))


def choose_entries(stems: dict[str, tuple[int, int, bool]]) -> dict[str, bool]:
    """Lexicon entries among accepted stems: {stem: (documents, of them as whole word, accepted)}.

    From the shortest accepted stem the choice moves to longer ones while a single
    continuation keeps nearly all documents.  An entry that is nearly always the
    whole word stands for itself alone.
    """
    longer: dict[str, list[str]] = {}
    for stem in stems:
        longer.setdefault(stem[:-1], []).append(stem)
    entries = {}
    for stem, (n, _, accepted) in stems.items():
        if not accepted or stems.get(stem[:-1], (0, 0, False))[2]:
            continue
        while (best := max(longer.get(stem, []), key=lambda s: stems[s][0], default=None)) \
                and stems[best][0] >= 0.9 * n:
            stem = best
        entries[stem] = stems[stem][1] < 0.9 * stems[stem][0]
    return entries


@F.pandas_udf(ArrayType(LongType()))
def _likeness(texts: pd.Series) -> pd.Series:
    """Checksums of several groups of smallest word hashes.

    Copies with few changes nearly always share a group; texts that merely share some words rarely do.
    """
    rng = np.random.default_rng(1)
    factors, shifts = rng.integers(1, 1 << 31, (2, BANDS * BAND_HASHES, 1), dtype=np.uint64)

    def bands(text: str | None) -> list[int]:
        words = np.array([zlib.crc32(w.encode("utf-8", "surrogatepass")) for w in set(words_of(text or ""))] or [0],
                         dtype=np.uint64)
        least = ((words * factors + shifts) % np.uint64((1 << 31) - 1)).min(axis=1).reshape(BANDS, BAND_HASHES)
        return [zlib.crc32(band.tobytes()) << 31 | zlib.adler32(band.tobytes()) >> 1 for band in least]

    return texts.map(bands)


def fit_toxicity(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Learn from ``docs`` (doc_id, text) and ``labels`` (doc_id, toxic 0 or 1).

    At most ``TRAINING_DOCUMENTS`` labelled documents are used, chosen by a hash of
    their id.  Without labels of both kinds nothing is learned and scores are low.
    """
    sample = labels.where(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull()) \
        .groupBy("doc_id").agg(F.max("toxic").alias("toxic")) \
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_DOCUMENTS)
    sample = docs.sparkSession.createDataFrame(sample.collect(), "doc_id long, toxic int")
    # Copies of one text are no independent evidence, so most of them are left out.
    training = docs.select("doc_id", F.col("text").cast("string").alias("text")) \
        .join(F.broadcast(sample), "doc_id") \
        .select("text", "toxic", _likeness("text").alias("likeness")) \
        .select("text", "toxic", *(F.get("likeness", F.lit(i)).alias(f"likeness_{i}") for i in range(BANDS)))
    for i in range(BANDS):  # of copies, a hash of the text decides which one stays
        training = training.groupBy(f"likeness_{i}", "toxic") \
            .agg(F.min_by(F.struct(*[c for c in training.columns if c not in (f"likeness_{i}", "toxic")]),
                          F.xxhash64("text")).alias("first")).select("first.*", "toxic")
    training = stored(training.select("text", "toxic"), "training-documents")
    totals = dict(training.groupBy("toxic").count().collect())
    toxic, clean = totals.get(1, 0), totals.get(0, 0)

    def count_words(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            counts = Counter((word, label) for text, label in zip(batch["text"], batch["toxic"])
                             for word in set(words_of(text or "")))
            yield pd.DataFrame([(w, n * label, n * (1 - label)) for (w, label), n in counts.items()],
                               columns=["word", "toxic", "clean"])

    words = training.mapInPandas(count_words, "word string, toxic long, clean long") \
        .groupBy("word").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    words = stored(words, "training-words")
    overall = words.agg(F.count(F.lit(1)).alias("n"), F.sum("toxic").alias("toxic"),
                        F.sum("clean").alias("clean")).first()
    rate = F.col("toxic") / max(toxic, 1)
    precise = rate / (rate + F.col("clean") / max(clean, 1)) >= LEAST_PRECISION
    # Log-likelihood ratio of a stem's own share of toxic documents against the share of all words.
    share = F.col("toxic") / (F.col("toxic") + F.col("clean"))
    usual = (overall["toxic"] or 1) / ((overall["toxic"] or 1) + (overall["clean"] or 1))
    evidence = F.col("toxic") * F.ln(share / usual) + F.when(
        F.col("clean") > 0, F.col("clean") * F.ln((1 - share) / (1 - usual))).otherwise(0.0)
    convincing = evidence >= math.log(overall["n"] + 1) + LEAST_EVIDENCE
    lengths = F.sequence(F.least(F.lit(SHORTEST_STEM), F.length("word")), F.length("word"))
    stems = words.where(F.length("word") > 0) \
        .select("word", "toxic", "clean", F.explode(lengths).alias("n")) \
        .groupBy(F.expr("left(word, n)").alias("stem")) \
        .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"),
             F.sum(F.when(F.length("word") == F.col("n"), F.col("toxic")).otherwise(0)).alias("whole")) \
        .where((F.col("toxic") > 0) & precise & convincing).orderBy("stem").collect()
    entries = choose_entries({r.stem: (r.toxic, r.whole, True) for r in stems}) if clean else {}
    lexicon = Lexicon(entries)

    def misspelled(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        matcher = Matcher(lexicon)
        for batch in batches:
            found = {word for text in batch["text"] for word in set(words_of(text or "")) if matcher[word] == 2}
            yield pd.DataFrame({"word": sorted(found)}, dtype="object")

    # Words of clean texts are no misspellings; all labelled texts count here, not just the sample.  However
    # many texts there are, only so many words lie within one edit of the lexicon.
    clean_ids = stored(labels.where(F.col("toxic").isin(0, 1)).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
                       .where("toxic = 0").select("doc_id"), "clean-labels")
    known = docs.select("doc_id", F.col("text").cast("string").alias("text")) \
        .join(broadcast_up_to(clean_ids), "doc_id").select("text").mapInPandas(misspelled, "word string") \
        .distinct().collect() if entries else []
    lexicon = Lexicon(entries, frozenset(r.word for r in known))

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        matcher = Matcher(lexicon)
        for batch in batches:
            rows = [matcher.features(text) for text in batch["text"]]
            yield pd.DataFrame(rows, columns=["a", "b", "c"]).assign(toxic=batch["toxic"].to_numpy())

    found = training.mapInPandas(measure, "a double, b double, c double, toxic int") \
        .groupBy("a", "b", "c", "toxic").count().toPandas()
    weights = PRIOR.copy()
    if len(found) and toxic and clean:
        x = np.column_stack([found["a"] + found["b"], found["c"]])
        y, n = found["toxic"].to_numpy(float), found["count"].to_numpy(float)

        def loss(w: np.ndarray) -> float:  # with a normal prior around PRIOR
            return n @ np.logaddexp(0, (1 - 2 * y) * (BIAS + x @ w)) + ((w - PRIOR) ** 2).sum() / 2

        for _ in range(50):  # Newton's method; a step that overshoots is halved
            p = 1 / (1 + np.exp(-np.clip(BIAS + x @ weights, -30, 30)))
            slope = x.T @ (n * (y - p)) - (weights - PRIOR)
            step = np.linalg.solve((x.T * (n * p * (1 - p))) @ x + np.eye(2), slope)
            while np.abs(step).max() > 1e-6 and loss(weights + step) > loss(weights):
                step = step / 2
            weights = weights + step
    matches, quoted = weights
    return ToxicityModel(lexicon, np.array([BIAS, matches, matches, quoted]))


def score_toxicity(docs: DataFrame, model: ToxicityModel, score: str = "score") -> DataFrame:
    """Add a toxicity score from 0 to 1 for the whole text of every row.

    Null and empty texts score as texts without a match.  A column that is already
    named like the score is replaced.
    """
    @F.pandas_udf("double")
    def rate(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        matcher = Matcher(model.lexicon)
        for texts in batches:
            features = np.array([matcher.features(text) for text in texts]).reshape(-1, 3)
            yield pd.Series(model.scores(features))

    return docs.withColumn(score, rate(F.col("text").cast("string")))


def held_out(doc_id: Column) -> Column:
    """Documents whose labels are kept for testing: a fifth, by a checksum of the id."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def training_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "labels").where(~held_out(F.col("doc_id")))


def score_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score all documents with a model that has not seen the held-out labels."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    model = fit_toxicity(docs, training_labels(spark, tables_dir))
    return score_toxicity(docs, model).select(
        "doc_id", F.coalesce(held_out(F.col("doc_id")), F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"))
