"""Language identification by prediction by partial matching (PPM).

Each language has a tree of byte contexts of up to four bytes with counts of the bytes that
followed them.  A text's code length under a language is the sum, over its bytes, of what it
costs to predict the byte from the longest known context, including an escape to the next
shorter one wherever the byte hasn't followed.  The language that codes the text
shortest is the answer.  Counts are frozen after training, so the costs of all contexts are
tabled beforehand and texts are walked many places at once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from gnssflow.llm.common import broadcast_up_to, read_table, stored

LONGEST_CONTEXT = 4
#: Different texts of each language that a model learns from at most, chosen by a hash of the text.
TRAINING_TEXTS = 1000
#: How often a context must occur in the training texts to have a node.
LEAST_OCCURRENCES = 16
#: Costs are whole numbers of this part of a bit, so sums don't depend on their order.
BIT = 512
#: Bytes that are looked at together, and the length of the stretches into which they are cut.
WALK_BYTES, STRETCH = 1 << 21, 256
UNKNOWN = "und"
#: Stands before each text, so that its first bytes have a context too.
START = b"\n" * LONGEST_CONTEXT


def text_bytes(texts: pd.Series) -> list[bytes]:
    return [START + text.lower().encode() if text else START for text in texts]


def context_counts(texts: DataFrame) -> DataFrame:
    """How often each string of up to five bytes occurs per language: lang, size, bytes, count.

    ``bytes`` holds the string as a number, its last byte lowest.
    """
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for lang, rows in batch.groupby("lang"):
                data = np.frombuffer(b"".join(text_bytes(rows["text"])), np.uint8).astype(np.int64)
                for size in range(1, LONGEST_CONTEXT + 2):
                    strings = sum(data[i:len(data) - size + 1 + i] << 8 * (size - 1 - i) for i in range(size))
                    found, counts = np.unique(strings, return_counts=True)
                    yield pd.DataFrame({"lang": lang, "size": size, "bytes": found, "count": counts})

    return texts.select("lang", "text").mapInPandas(count, "lang string, size int, bytes long, count long") \
        .groupBy("lang", "size", "bytes").agg(F.sum("count").alias("count"))


class ContextTrees:
    """Costs of each byte after each context, in every language.

    Node 0 is the empty context.  ``symbols`` maps a byte to its column; bytes that no
    training text holds share column 0.  ``following`` has the longest known context after a node and
    a byte, ``costs`` the code lengths per language.
    """

    def __init__(self, langs: list[str], counts: pd.DataFrame):
        self.langs = langs
        sizes = {size: rows for size, rows in counts.groupby("size")}
        known = np.unique(sizes[1]["bytes"].to_numpy())
        self.symbols = np.zeros(256, dtype=np.int64)
        self.symbols[known] = np.arange(1, len(known) + 1)
        width = len(known) + 1
        contexts = [np.zeros(1, dtype=np.int64)]  # of each size, in order
        for size in range(1, LONGEST_CONTEXT + 1):
            total = sizes[size].groupby("bytes")["count"].sum()
            contexts.append(total.index[total >= LEAST_OCCURRENCES].to_numpy())
        first = np.cumsum([0] + [len(c) for c in contexts])  # number of the first node of each size
        self.following = np.zeros((first[-1], width), dtype=np.int32)
        self.costs = np.empty((len(langs), first[-1], width), dtype=np.uint16)
        exact = np.full((len(langs), 1, width), 8.0)  # without any context, each byte costs eight bits
        for size, strings in enumerate(contexts):
            # What a context lacks is taken from the one without its first byte.
            if size:
                parents = np.searchsorted(contexts[size - 1], strings & ((1 << 8 * (size - 1)) - 1))
                self.following[first[size]:first[size + 1]] = self.following[first[size - 1] + parents]
                exact = exact[:, parents]
            after = sizes.get(size + 1, sizes[1].iloc[:0])
            after = after[np.isin(after["bytes"].to_numpy() >> 8, strings)]
            rows = np.searchsorted(strings, after["bytes"].to_numpy() >> 8)
            columns = self.symbols[after["bytes"].to_numpy() & 255]
            seen = np.zeros(exact.shape)
            seen[after["lang"].map(langs.index).to_numpy(dtype=np.int64), rows, columns] = after["count"]
            total, kinds = seen.sum(axis=2, keepdims=True), (seen > 0).sum(axis=2, keepdims=True)
            with np.errstate(divide="ignore", invalid="ignore"):
                escape = np.where(total > 0, np.log2((total + kinds) / kinds), 0)
                exact = np.where(seen > 0, np.log2((total + kinds) / seen), exact + escape)
            self.costs[:, first[size]:first[size + 1]] = np.minimum(np.rint(exact * BIT), 65535)
            if size < LONGEST_CONTEXT:
                longer = contexts[size + 1]
                rows = np.searchsorted(strings, longer >> 8)
                self.following[first[size] + rows, self.symbols[longer & 255]] = first[size + 1] + np.arange(len(longer))

    def code_lengths(self, texts: list[bytes]) -> np.ndarray:
        """Summed costs of each text that ``text_bytes`` gave: one row per text, one column per language."""
        out, waiting, first = np.zeros((len(texts), len(self.langs)), dtype=np.int64), 0, 0
        for i, text in enumerate(texts):
            waiting += len(text)
            if waiting >= WALK_BYTES or i + 1 == len(texts):
                self._walk(texts[first:i + 1], out[first:i + 1])
                waiting, first = 0, i + 1
        return out

    def _walk(self, texts: list[bytes], out: np.ndarray) -> None:
        data = b"".join(texts)
        # A context depends on the last bytes alone, so a stretch can start a few bytes early at the root.
        stretches = -(-len(data) // STRETCH)
        columns = self.symbols[np.frombuffer(START + data + bytes(stretches * STRETCH - len(data)), np.uint8)]
        windows = np.lib.stride_tricks.sliding_window_view(columns, STRETCH + LONGEST_CONTEXT)[::STRETCH]
        steps, width = np.ascontiguousarray(windows.T), self.following.shape[1]
        node = np.zeros(stretches, dtype=np.int64)
        places = np.empty((STRETCH, stretches), dtype=np.int64)
        following = self.following.ravel()
        for i, column in enumerate(steps):
            place = node * width + column
            if i >= LONGEST_CONTEXT:
                places[i - LONGEST_CONTEXT] = place
            node = following.take(place)
        places = places.T.ravel()[:len(data)]
        ends = np.cumsum([len(text) for text in texts])
        # The bytes put before a text cost nothing.
        starts = np.concatenate([[0], ends[:-1]])
        inside = np.ones(len(data), dtype=bool)
        inside[(starts[:, None] + np.arange(len(START))).ravel()] = False
        for lang, costs in enumerate(self.costs):
            out[:, lang] = np.add.reduceat(costs.ravel().take(places) * inside, starts, dtype=np.int64)


def fit_languages(docs: DataFrame) -> ContextTrees | None:
    """Learn the context trees of every language in ``docs`` (text, lang); None if there is none.

    Copies of a text count once, and at most ``TRAINING_TEXTS`` texts of a language are used.
    """
    hashed = docs.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")) \
        .select("lang", "text", F.xxhash64("text").alias("hash"))
    order = Window.partitionBy("lang").orderBy("hash")
    chosen = stored(hashed.groupBy("lang", "hash").agg(F.lit(1)).withColumn("place", F.row_number().over(order))
                    .where(F.col("place") <= TRAINING_TEXTS).select("lang", "hash"), "training-texts")
    texts = hashed.join(broadcast_up_to(chosen), ["lang", "hash"]).dropDuplicates(["lang", "hash"])
    counts = context_counts(texts).toArrow().to_pandas()  # as Arrow, since there are over a million rows
    return ContextTrees(sorted(counts["lang"].unique()), counts) if len(counts) else None


def identify_language(docs: DataFrame, model: ContextTrees | None) -> DataFrame:
    """Add ``lang_pred`` and ``score`` for the whole text of every row.

    The score is the language's probability if all were equally likely before.  Ties go to
    the first language in order.  Texts that are null or have no letter get ``und`` and 0, and so does
    every text without a model.  Columns already named so are replaced.
    """
    if model is None:
        return docs.withColumns({"lang_pred": F.lit(UNKNOWN), "score": F.lit(0.0)})
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang string, score double")
    def identify(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        trees = shared.value
        for texts in batches:
            lengths = trees.code_lengths(text_bytes(texts))
            best = lengths.argmin(axis=1)
            bits = (lengths - lengths.min(axis=1, keepdims=True)) / BIT
            yield pd.DataFrame({"lang": np.array(trees.langs, dtype=object)[best],
                                "score": 1 / np.exp2(-np.minimum(bits, 1000)).sum(axis=1)})

    text = F.col("text").cast("string")
    known = F.coalesce(text.rlike(r"\p{L}"), F.lit(False))
    found = identify(text)
    return docs.withColumns({"lang_pred": F.when(known, found["lang"]).otherwise(UNKNOWN),
                             "score": F.when(known, found["score"]).otherwise(0.0)})


def held_out(doc_id: Column) -> Column:
    """Documents whose language is kept for testing: a quarter, by a checksum of the id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def identify_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Identify the language of all documents with a model that hasn't seen the held-out ones."""
    docs = read_table(spark, tables_dir, "documents")
    model = fit_languages(docs.where(~held_out(F.col("doc_id"))))
    return identify_language(docs.select("doc_id", "text"), model) \
        .select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")
