"""Exact ranked search of texts with sparse ball trees.

A document is a vector of term impacts, which rise with a term's occurrences and
fall with the document's length.  An item is a vector of term weights, and a
document's score is their inner product, in whole numbers throughout.

Documents are put into ball trees.  A node's ball has a centre and, along each term, a radius:
how far the impact of any of its documents exceeds the centre there.  Weights aren't negative, so no document of the
node can score more than centre and radius together do, which takes whole numbers and no rounding.  A search
opens the most promising node first and ends where nothing left can reach the scores found so
far, so the result is that of scoring every document.
"""

from __future__ import annotations

import heapq
import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window, functions as F
from pyspark.sql import types as T

from gnssflow.llm.common import read_table, stored
from gnssflow.llm.terms import LETTERS_AND_DIGITS, term_lists

TOP = 10
#: Bytes of item texts searched in one pass over the documents; more items take more passes.
ITEM_BYTES = 1 << 20
#: Numbers in a tree's table of documents by terms, which bounds its memory.
TREE_CELLS = 1 << 21
#: Children of a node.
FAN = 8


def count_terms(text: bytes | None) -> Counter:
    counts: Counter = Counter()
    for terms in term_lists(text, LETTERS_AND_DIGITS):
        counts.update(terms)
    return counts


def document_vectors(docs: DataFrame, numbers: dict[bytes, int]) -> DataFrame:
    """Length and term counts of every document: doc_id, n, terms, counts.

    ``n`` counts all terms of the whole text, the arrays hold only those in ``numbers``.
    """
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text in batch["text"]:
                counts = count_terms(text)
                known = counts.keys() & numbers.keys()
                rows.append((counts.total(), [numbers[t] for t in known], [counts[t] for t in known]))
            yield pd.DataFrame(rows, columns=["n", "terms", "counts"]).assign(doc_id=batch["doc_id"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text")) \
        .mapInPandas(count, "doc_id long, n long, terms array<int>, counts array<long>")


class BallTree:
    """Balls of up to eight smaller balls or documents each.

    ``levels`` starts with the documents' impacts, one row each; every further level has
    centre plus radius, the largest impact by term, of the nodes one level up.
    """

    def __init__(self, impacts: np.ndarray):
        self.levels = [impacts]
        while len(self.levels[-1]) > 1:
            below = self.levels[-1]
            self.levels.append(np.maximum.reduceat(below, np.arange(0, len(below), FAN)))

    def bounds(self, level: int, first: int, last: int, terms: np.ndarray, weights: np.ndarray) -> list[int]:
        """The most that documents of some nodes can score; for level 0 their scores."""
        return (self.levels[level][first:last].take(terms, axis=1) @ weights).tolist()

    def search(self, doc_ids: np.ndarray, terms: np.ndarray, weights: np.ndarray, best: list[tuple[int, int]],
               top: int) -> None:
        """Add documents to ``best``, a heap of the ``top`` highest (score, -doc_id) above 0."""
        level = len(self.levels) - 1
        nodes = [(-bound, level, 0) for bound in self.bounds(level, 0, 1, terms, weights)]
        while nodes:
            bound, level, node = heapq.heappop(nodes)
            least = best[0][0] if len(best) == top else 1
            if -bound < least:
                return
            if level:
                first = FAN * node
                for i, score in enumerate(self.bounds(level - 1, first, first + FAN, terms, weights)):
                    if score >= least:
                        heapq.heappush(nodes, (-score, level - 1, first + i))
            elif len(best) < top:
                heapq.heappush(best, (-bound, -int(doc_ids[node])))
            else:
                heapq.heappushpop(best, (-bound, -int(doc_ids[node])))


def impact_table(rows: pd.DataFrame, width: int, documents: int, all_terms: int) -> np.ndarray:
    """Impacts of the counted terms, one row per document and one column per term."""
    sizes = rows["terms"].map(len).to_numpy()
    counts = np.concatenate(rows["counts"].to_numpy()).astype(np.int64)
    discount = 25 + 75 * rows["n"].to_numpy(np.int64) * documents // all_terms
    table = np.zeros((len(rows), width), dtype=np.int32)  # impacts stay below a million
    table[np.repeat(np.arange(len(rows)), sizes), np.concatenate(rows["terms"].to_numpy())] = \
        1_000_000_000 * counts // (1000 * counts + 8 * np.repeat(discount, sizes))
    return table


def _search_items(docs: DataFrame, items: list[tuple[int, bytes]], top: int) -> DataFrame:
    """The best documents of each (number, text) in ``items``: item, doc_id, score; more than ``top`` each."""
    wanted = [(item, count_terms(text)) for item, text in items]
    numbers = {term: i for i, term in enumerate(sorted(set().union(*(c for _, c in wanted))))}
    vectors = stored(document_vectors(docs, numbers), "term-counts")
    documents, all_terms = vectors.agg(F.count_if(F.col("n") > 0), F.sum("n")).first()
    holding = dict(vectors.select(F.explode("terms").alias("t")).groupBy("t").count().collect())
    queries = []
    for item, counts in wanted:
        terms = np.array([numbers[t] for t in counts], dtype=np.int64)
        weights = np.array([n * math.floor(1000 * math.log((2 * documents + 2) / (2 * holding.get(numbers[t], 0) + 1)))
                            for t, n in counts.items()], dtype=np.int64)
        queries.append((item, terms, weights))
    tree_rows = max(FAN, TREE_CELLS // max(1, len(numbers)))

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        best: list[list[tuple[int, int]]] = [[] for _ in queries]
        for batch in batches:
            # Documents with few terms share balls, which can then be left out as a whole.
            batch = batch.iloc[np.argsort(-batch["terms"].map(len).to_numpy(), kind="stable")]
            for first in range(0, len(batch), tree_rows):
                rows = batch.iloc[first:first + tree_rows]
                tree, doc_ids = BallTree(impact_table(rows, len(numbers), documents, all_terms)), rows["doc_id"].to_numpy()
                for (_, terms, weights), found in zip(queries, best):
                    tree.search(doc_ids, terms, weights, found, top)
        yield pd.DataFrame([(item, -doc_id, score) for (item, _, _), found in zip(queries, best)
                            for score, doc_id in found], columns=["item", "doc_id", "score"])

    return vectors.where(F.size("terms") > 0).mapInPandas(search, "item int, doc_id long, score long")


def search_texts(docs: DataFrame, items: DataFrame, top: int = TOP) -> DataFrame:
    """The ``top`` documents for each item: item_id, rank, doc_id, score.

    ``docs`` has doc_id and text, ``items`` item_id and text.  Only scores above 0 count,
    and equal ones go by ascending doc_id.  Null and empty texts have no terms.  Repeated items
    count once; different texts of one item_id make one item together.  Repeated documents are
    ranked one by one.
    """
    spark = docs.sparkSession
    texts = items.select("item_id", F.col("text").cast("string").alias("text")).distinct().groupBy("item_id") \
        .agg(F.concat_ws(" ", F.array_sort(F.collect_list("text"))).cast("binary").alias("text"))
    texts = stored(texts, "search-items")
    passes = math.ceil((texts.agg(F.sum(F.octet_length("text"))).first()[0] or 1) / ITEM_BYTES)
    kind = T.StructType([T.StructField("item", T.IntegerType()), texts.schema["item_id"]])
    results = None
    for number in range(passes):
        rows = texts.where(F.pmod(F.xxhash64("item_id"), F.lit(passes)) == number).collect()
        found = _search_items(docs, [(i, r.text) for i, r in enumerate(rows)], top)
        order = Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")
        ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
        ids = spark.createDataFrame([(i, r.item_id) for i, r in enumerate(rows)], kind)
        ranked = ranked.join(F.broadcast(ids), "item").select("item_id", "rank", "doc_id", "score")
        results = ranked if results is None else results.union(ranked)
    return results


def search_benchmark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return search_texts(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
