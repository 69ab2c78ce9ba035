"""How far the vocabulary of each source departs from that of its language.

Terms are counted by a digest of eight bytes, so strings stay in the files that the
counting tasks wrote.  Only digests that enough documents hold are looked up there again:
their smallest and largest term tell whether different terms share the digest, and such
digests are split by the terms themselves.  Otherwise text comes back just for the terms that
are reported.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from gnssflow.llm.common import broadcast_up_to, read_table, stored
from gnssflow.llm.terms import LETTERS, term_lists

LEAST_DOCUMENTS = 30
TOP_TERMS = 50
SCALE = 1_000_000_000
#: Added to every count, so that a term that a source lacks still has a share.
PSEUDO_COUNT = 5
#: Terms that a task holds before it writes their counts.
TASK_TERMS = 600_000
#: Numbers in a table of sources by terms.
TABLE_CELLS = 1 << 22


def count_terms(docs: DataFrame) -> DataFrame:
    """Counts of terms by language and source: lang, source, term, count, docs.

    A term has a row for each time that a task wrote its counts, to be added up.
    """
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts, holding = defaultdict(Counter), defaultdict(Counter)

        def write() -> Iterator[pd.DataFrame]:
            for (lang, source), terms in counts.items():
                yield pd.DataFrame({"lang": lang, "source": source, "term": list(terms), "count": list(terms.values()),
                                    "docs": [holding[lang, source][t] for t in terms]})
            counts.clear()
            holding.clear()

        for batch in batches:
            for text, *group in zip(batch["text"], batch["lang"], batch["source"]):
                seen, total = set(), counts[tuple(group)]
                for terms in term_lists(text, LETTERS):
                    total.update(terms)
                    seen.update(terms)
                holding[tuple(group)].update(seen)
                if sum(map(len, counts.values())) > TASK_TERMS:
                    yield from write()
        yield from write()

    return docs.select("lang", "source", F.col("text").cast("binary").alias("text")) \
        .mapInPandas(count, "lang string, source string, term binary, count long, docs long") \
        .withColumn("term", F.col("term").cast("string"))


def share(count: str, total: str, terms: str) -> Column:
    """A term's smoothed share of its group, in billionths from 1; exact for counts of any size."""
    return F.expr(f"1 + (cast({SCALE} as decimal(10, 0)) * ({count} + {PSEUDO_COUNT})"
                  f" div cast({total} + {PSEUDO_COUNT} * {terms} as decimal(20, 0)))")


def frequent_terms(docs: DataFrame, least_documents: int,
                   digest: Callable[..., Column]) -> tuple[DataFrame, DataFrame]:
    """Counts of the terms that at least ``least_documents`` documents of a language hold.

    Returns (digest, split, lang, source, count, lang_count) and (digest, split, term).
    ``split`` is the term itself where different ones share a digest, else empty.
    """
    # Hardly any value repeats in these columns, so a dictionary would only cost time.
    plain = {f"parquet.enable.dictionary#{column}": "false" for column in ("digest", "term")}
    counts = stored(count_terms(docs).withColumn("digest", digest("lang", "term")), "term-counts", **plain)
    enough = F.sum("docs") >= least_documents
    kept = stored(counts.groupBy("digest").agg(enough.alias("kept")).where("kept").select("digest"), "kept-terms")
    found = counts.join(broadcast_up_to(kept), "digest")
    names = stored(found.select("digest", "term").distinct().groupBy("digest").agg(
        F.min("term").alias("least"), F.max("term").alias("most")), "term-names")
    shared = stored(names.where("least <> most").select("digest", F.lit(True).alias("shared")), "shared-digests")
    texts, split = names.where("least = most").select("digest", F.lit("").alias("split"), F.col("least").alias("term")), F.lit("")
    if not shared.isEmpty():
        found = found.join(broadcast_up_to(shared), "digest", "left")
        split = F.when(F.col("shared"), F.col("term")).otherwise("")
        texts = texts.union(found.where("shared").select("digest", "term", "term").distinct())
    groups = stored(found.groupBy("digest", split.alias("split"), "lang", "source")
                    .agg(F.sum("count").alias("count"), F.sum("docs").alias("docs")), "source-terms")
    terms = groups.groupBy("digest", "split", "lang").agg(F.sum("count").alias("lang_count"), enough.alias("kept")) \
        .where("kept").drop("kept")
    return stored(groups.drop("docs").join(terms, ["digest", "split", "lang"]), "frequent-terms"), texts


def pair_distances(terms: DataFrame, groups: DataFrame) -> DataFrame:
    """Summed differences between the shares of each two sources of a language: lang, source, item, value.

    ``terms`` has a share ``p`` for each term that a source holds.  A task compares all sources
    over the terms that it has, and these sums are added up.  The sources go to every task; they are
    few, since the result has a row for each two of them.
    """
    sources: dict[str, dict[str, int]] = defaultdict(dict)
    for row in groups.select("lang", "source", share("0", "total", "terms").alias("p")).collect():
        sources[row.lang][row.source] = row.p

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for lang, rows in batch.groupby("lang"):
                names = list(sources[lang])
                place = {name: i for i, name in enumerate(names)}
                absent = np.array(list(sources[lang].values()), dtype=np.int64)
                width, total = max(1, TABLE_CELLS // len(names)), np.zeros((len(names),) * 2, dtype=np.int64)
                for first in range(0, len(rows), width):
                    held = rows["held"].iloc[first:first + width]
                    table = np.repeat(absent[:, None], len(held), axis=1)
                    for column, shares in enumerate(held):
                        for one in shares:
                            table[place[one["source"]], column] = one["p"]
                    for i, row in enumerate(table):
                        total[i] += np.abs(table - row).sum(axis=1)
                for i, name in enumerate(names):
                    yield pd.DataFrame({"lang": lang, "source": name, "item": names, "value": total[i]})

    held = terms.groupBy("lang", "digest", "split").agg(F.collect_list(F.struct("source", "p")).alias("held"))
    return held.select("lang", "held").mapInPandas(compare, "lang string, source string, item string, value long") \
        .groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))


def divergence(docs: DataFrame, least_documents: int = LEAST_DOCUMENTS, top: int = TOP_TERMS,
               digest: Callable[..., Column] = F.xxhash64) -> DataFrame:
    """Compare the sources of each language with one another and with the language.

    ``docs`` has text, lang and source; null in any of them counts as empty, and repeated rows
    count each time.  Returns lang, source, part, item, value and rank.  Part ``pair`` has every other
    source of the language with the summed difference of shares, part ``term`` the ``top`` terms
    whose share in the source exceeds that in the language the most.  Only terms in at least
    ``least_documents`` documents of the language count.
    """
    docs = docs.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("text", "lang", "source")))
    terms, texts = frequent_terms(docs, least_documents, digest)
    totals = terms.groupBy("lang", "source").agg(F.sum("count").alias("total"))
    langs = terms.select("lang", "digest", "split", "lang_count").distinct() \
        .groupBy("lang").agg(F.count(F.lit(1)).alias("terms"), F.sum("lang_count").alias("lang_total"))
    groups = stored(docs.select("lang", "source").distinct().join(totals, ["lang", "source"], "left")
                    .join(langs, "lang", "left").na.fill(0), "source-totals")
    # A language without frequent terms has no shares, and its sources don't differ.
    with_terms = groups.where("terms > 0")
    terms = stored(terms.join(with_terms, ["lang", "source"]).select(
        "lang", "source", "digest", "split", share("count", "total", "terms").alias("p"),
        share("lang_count", "lang_total", "terms").alias("q")), "term-shares")

    others = groups.select("lang", F.col("source").alias("item"))
    pairs = groups.select("lang", "source").join(others, "lang").where("source <> item") \
        .join(pair_distances(terms, with_terms), ["lang", "source", "item"], "left").na.fill(0, "value")
    by_group = Window.partitionBy("lang", "source")
    leading = terms.where("p > q").withColumn("value", F.expr("p - q")) \
        .withColumn("place", F.rank().over(by_group.orderBy(F.desc("value")))).where(F.col("place") <= top)
    leading = leading.join(texts, ["digest", "split"]).withColumnRenamed("term", "item")

    def ranked(rows: DataFrame, part: str) -> DataFrame:
        order = by_group.orderBy(F.desc("value"), "item")
        return rows.select("lang", "source", F.lit(part).alias("part"), "item", F.col("value").cast("long").alias("value"),
                           F.row_number().over(order).alias("rank"))

    return ranked(pairs, "pair").union(ranked(leading, "term").where(F.col("rank") <= top))


def compare_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each source's vocabulary differs from the language's and from other sources'."""
    return divergence(read_table(spark, tables_dir, "documents"))
