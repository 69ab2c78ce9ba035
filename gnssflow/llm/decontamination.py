"""Benchmark passages in training documents, found with a positional inverted index.

The index lists where each benchmark word stands in the documents.  Every window of
consecutive benchmark words is looked up by its two rarest words: their lists, shifted by the
words' places in the item, must meet.  What remains is compared word by word with the
document.  Built-in functions only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from gnssflow.llm.common import ascii_lower, broadcast_up_to, read_table, stored

WINDOW = 10
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def padded_words(text: Column) -> Column:
    """Lower-case words of a text between an empty string on either side.

    Anything but ASCII letters, digits and non-ASCII characters separates words.
    """
    return F.split(F.concat(F.lit(" "), ascii_lower(F.coalesce(text, F.lit(""))), F.lit(" ")), SEPARATORS)


def build_index(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Positional index (term, doc_id, pos) of the words of ``items`` in ``docs``, stored.

    Terms are 64-bit hashes; positions count words from 1.
    """
    terms = stored(items.select(F.explode("words").alias("word")).distinct()
                   .select(F.xxhash64("word").alias("term")), "benchmark-terms")
    return stored(docs.select("doc_id", F.posexplode(padded_words(F.col("text"))).alias("pos", "word"))
                  .select(F.xxhash64("word").alias("term"), "doc_id", "pos")
                  .join(broadcast_up_to(terms), "term"), "positional-index")


def rarest_terms(index: DataFrame, items: DataFrame, window: int) -> DataFrame:
    """The two rarest words of every window: (term, item, place, first, second).

    ``first`` and ``second`` are the places of the pair in the item, ``place`` that of the
    term.  Windows with a word that no document has are left out.
    """
    counts = index.groupBy("term").agg(F.count(F.lit(1)).alias("n"))
    places = items.select("item", F.posexplode("words").alias("place", "word")) \
        .select("item", "place", F.xxhash64("word").alias("term")).join(counts, "term", "left")
    by_item = places.groupBy("item").agg(F.array_sort(F.collect_list(F.struct(
        "place", F.coalesce("n", F.lit(0)).alias("n"), "term"))).alias("places"))
    size = F.size("places")
    starts = F.sequence(F.lit(1), F.greatest(size - window + 1, F.lit(1)))
    ranked = F.array_sort(F.transform(F.slice("places", F.col("start"), window),
                                      lambda p: F.struct(p["n"], p["place"], p["term"])))
    pairs = by_item.withColumn("start", F.explode(starts)).select("item", ranked.alias("r")) \
        .where(F.col("r")[0]["n"] > 0) \
        .select("item", F.col("r")[0].alias("a"), F.get("r", F.lit(1)).alias("b")) \
        .withColumn("b", F.coalesce("b", "a")).distinct()
    return pairs.select("item", F.col("a.place").alias("first"), F.col("b.place").alias("second"),
                        F.explode(F.array("a", "b")).alias("t")) \
        .select(F.col("t.term").alias("term"), "item", F.col("t.place").alias("place"), "first", "second") \
        .distinct()


def find_passages(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, slack: int = 0) -> DataFrame:
    """Benchmark passages in every document.

    ``docs`` has doc_id and text, ``benchmark`` item_id and text.  Adds to doc_id the number of
    words and ``passages``: an array of (item_id, start, length), where ``window`` consecutive
    words of an item begin at word ``start`` (from 1) of the document.  An item with fewer words
    is one window; one without words never matches.  With ``slack``, a window also matches if all
    its words stand, in any order, within that many words of their places around its rarest word.
    Null texts have no words; repeated rows are answered one by one; other columns are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    words = padded_words(F.col("text").cast("string"))
    items = benchmark.select("item_id", F.slice(words, 2, F.size(words) - 2).alias("words")) \
        .where(F.size("words") > 0).distinct() \
        .withColumn("item", F.xxhash64(F.col("item_id").cast("string"), "words"))
    items = stored(items, "benchmark-items")
    index = build_index(docs, items)
    rarest = stored(rarest_terms(index, items, window), "rarest-terms")
    # A place in a document minus the place in the item is the same for all words of a passage.
    shifted = index.join(broadcast_up_to(rarest), "term") \
        .select("doc_id", "item", (F.col("pos") - F.col("place")).alias("shift"), "first", "second", "place")
    met = F.max(F.col("place") == F.col("first")) & (F.max(F.col("place") == F.col("second")) | F.lit(slack > 0))
    found = shifted.groupBy("doc_id", "item", "shift", "first", "second").agg(met.alias("met")).where("met") \
        .select("doc_id", "item", "shift").distinct()
    found = stored(found.join(items, "item").groupBy("doc_id").agg(
        F.collect_list(F.struct("item_id", "shift", "words")).alias("found")), "passages")

    def passages(candidate: Column) -> Column:
        item, shift = candidate["words"], candidate["shift"]
        length = F.least(F.size(item), F.lit(window))

        def stands_at(start: Column) -> Column:  # counted from 0 in the item
            ours = F.slice(item, start + 1, length)
            exact = (shift + start >= 1) & (F.slice("words", F.greatest(shift + start + 1, F.lit(1)), length) == ours)
            if not slack:
                return exact
            around = F.slice("words", F.greatest(shift + start + 1 - slack, F.lit(1)), length + 2 * slack)
            return exact | (F.size(F.array_except(ours, around)) == 0)

        starts = F.filter(F.sequence(F.lit(0), F.size(item) - length), stands_at)
        return F.transform(starts, lambda s: F.struct(candidate["item_id"].alias("item_id"),
                                                      (shift + s).alias("start"), length.alias("length")))

    return docs.join(broadcast_up_to(found, 50_000), "doc_id", "left") \
        .select("doc_id", "found", padded_words(F.col("text")).alias("words")) \
        .select("doc_id", (F.size("words") - 2).cast("long").alias("n_words"),
                F.when(F.col("found").isNotNull(), F.flatten(F.transform("found", passages))).alias("passages"))


def contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Per document: its words, how many lie in benchmark passages, and from which items."""
    places = F.array_distinct(F.flatten(F.transform(
        "passages", lambda p: F.sequence(p["start"], p["start"] + p["length"] - 1))))
    item_ids = F.array_sort(F.array_distinct(F.transform("passages", lambda p: p["item_id"].cast("string"))))
    count = [F.coalesce(F.when(F.col("passages").isNotNull(), F.size(x)), F.lit(0)).cast("long")
             for x in (places, item_ids)]
    return find_passages(docs, benchmark).select(
        "doc_id", "n_words", count[0].alias("n_hit"), count[1].alias("n_items"),
        F.sha2(F.coalesce(F.array_join(item_ids, ","), F.lit("")), 256).alias("items_sha256")) \
        .withColumn("contaminated", F.col("n_hit") > 0)


def decontaminate_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark contamination of all documents."""
    return contamination(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
