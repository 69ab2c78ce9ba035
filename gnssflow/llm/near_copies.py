"""Near-duplicate documents: MinHash bands, odd sketches and a check on full shingle sets.

MinHash samples of each document form bands, whose values put similar documents into
common buckets, and an odd sketch: a bitmap in which each sample flips one bit.  The number of
bits in which two sketches differ estimates high similarities closely, so few pairs reach
the exact check on whole shingle sets.

Buckets are not expanded into all their pairs.  Every document is first linked to the
most central document of its buckets; only documents that stay in another component than
the bulk of their bucket are then compared with the rest of it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from gnssflow.llm.common import broadcast_up_to, read_table, stored
from gnssflow.llm.components import connected_components

WORDS = 5
PERCENT = 75
SAMPLES, BANDS, BAND_ROWS = 256, 32, 4
SKETCH_BITS = 1024
#: How far an estimate may fall below the threshold before a pair is given up: about four
#: standard deviations at this number of samples and bits.
MARGIN = 0.15
MOST_DIFFERING = int(SKETCH_BITS / 2 * (1 - np.exp(-4 * SAMPLES * (1 - PERCENT / 100 + MARGIN) / SKETCH_BITS)))
CHUNK_BYTES = 1 << 21
#: Documents of one bucket group that are compared in one task, on either side.
BLOCK = 2048

_rng = np.random.Generator(np.random.PCG64(20240229))
_BYTES = _rng.integers(1, 1 << 64, 256, dtype=np.uint64) | np.uint64(1)
_PLACES = _rng.integers(1, 1 << 64, WORDS + 1, dtype=np.uint64) | np.uint64(1)
_FACTORS = _rng.integers(1, 1 << 32, SAMPLES, dtype=np.uint32) | np.uint32(1)
_MASKS = _rng.integers(0, 1 << 32, SAMPLES, dtype=np.uint32)
_BASE = np.uint64(0x9E3779B97F4A7C15)
_BLANK = np.zeros(256, dtype=bool)
_BLANK[[9, 10, 11, 12, 13, 32]] = True


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingle_sets(texts: list[str | None]) -> list[np.ndarray]:
    """Sorted 64-bit hashes of each text's distinct shingles of five words.

    Words are runs of anything but ASCII white space, with A-Z in lower case.  A shorter text
    has its whole word sequence as one shingle; a text without words has none.
    """
    data = [(text or "").encode("utf-8", "surrogatepass").lower() + b" " for text in texts]
    joined = np.frombuffer(b"".join(data), np.uint8)
    inside = ~_BLANK[joined]
    edge = np.flatnonzero(np.diff(inside, prepend=False, append=False))
    starts, lengths = edge[::2], edge[1::2] - edge[::2]
    if not len(starts):
        return [np.empty(0, np.uint64) for _ in texts]
    first = np.cumsum(lengths) - lengths
    powers = np.full(int(lengths.max()), _BASE)
    powers[0] = 1
    powers = np.cumprod(powers)
    at = np.arange(int(lengths.sum())) - np.repeat(first, lengths)
    words = _mix(np.add.reduceat(_BYTES[joined[inside]] * powers[at], first))
    ends = np.searchsorted(starts, np.cumsum([len(d) for d in data]))
    n = max(0, len(words) - WORDS + 1)
    shingles = np.zeros(n, np.uint64)
    for k in range(WORDS):
        shingles += words[k:k + n] * _PLACES[k]
    shingles, sets, begin = _mix(shingles), [], 0
    for end in ends:
        if end - begin >= WORDS:
            sets.append(np.unique(shingles[begin:end - WORDS + 1]))
        elif end > begin:
            short = np.append(words[begin:end] * _PLACES[:end - begin], _PLACES[WORDS])
            sets.append(_mix(short.sum(dtype=np.uint64, keepdims=True)))
        else:
            sets.append(np.empty(0, np.uint64))
        begin = end
    return sets


def chunks(texts: pd.Series) -> Iterator[slice]:
    """Slices of a batch with about ``CHUNK_BYTES`` of text each."""
    begin = size = 0
    for i, text in enumerate(texts):
        size += len(text or "")
        if size >= CHUNK_BYTES:
            yield slice(begin, i + 1)
            begin, size = i + 1, 0
    if begin < len(texts):
        yield slice(begin, len(texts))


def signatures(sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Band values and odd sketches, as rows of 64-bit integers, of non-empty sets."""
    values = np.concatenate(sets)
    values = (values ^ (values >> np.uint64(32))).astype(np.uint32)
    lengths = np.array([len(s) for s in sets])
    first = np.cumsum(lengths) - lengths
    samples = np.empty((SAMPLES, len(sets)), np.uint32)
    for k in range(SAMPLES):
        samples[k] = np.minimum.reduceat((values ^ _MASKS[k]) * _FACTORS[k], first)
    wide = samples.astype(np.uint64)
    number = np.arange(BANDS, dtype=np.uint64)[:, None]
    bands = number * _BASE
    for row in wide[:BANDS * BAND_ROWS].reshape(BANDS, BAND_ROWS, -1).transpose(1, 0, 2):
        bands = _mix(bands ^ row) + number
    bit = _mix(wide + np.arange(SAMPLES, dtype=np.uint64)[:, None] * _BASE) % np.uint64(SKETCH_BITS)
    cell = bit.astype(np.int64) + np.arange(len(sets)) * SKETCH_BITS
    odd = np.bincount(cell.ravel(), minlength=len(sets) * SKETCH_BITS) & 1
    sketch = np.packbits(odd.astype(np.uint8).reshape(len(sets), -1), axis=1).view("<i8")
    return bands.T.astype(np.int64), sketch


def sign_documents(docs: DataFrame) -> DataFrame:
    """Signature of every row: doc_id, n_shingles, a 128-bit digest of its set, bands, sketch."""
    def sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for part in chunks(batch["text"]):
                sets = shingle_sets(batch["text"].iloc[part].tolist())
                filled = [i for i, s in enumerate(sets) if len(s)]
                bands, sketches = np.empty((2, len(sets)), dtype=object)
                if filled:
                    for i, band, sketch in zip(filled, *signatures([sets[i] for i in filled])):
                        bands[i], sketches[i] = band, sketch
                digests = [(int(s.sum(dtype=np.uint64).astype(np.int64)),
                            int(_mix(s * _BASE).sum(dtype=np.uint64).astype(np.int64))) for s in sets]
                yield pd.DataFrame({
                    "doc_id": batch["doc_id"].iloc[part].to_numpy(),
                    "n_shingles": [len(s) for s in sets], "set_a": [a for a, _ in digests],
                    "set_b": [b for _, b in digests], "bands": bands, "sketch": sketches})

    return docs.where(F.col("doc_id").isNotNull()) \
        .select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInPandas(
            sign, "doc_id long, n_shingles long, set_a long, set_b long, bands array<long>, sketch array<long>")


def likely_similar(one: Column, other: Column) -> Column:
    """Whether two odd sketches may belong to documents of the required similarity."""
    differing = sum((F.bit_count(one[i].bitwiseXOR(other[i])) for i in range(SKETCH_BITS // 64)), F.lit(0))
    return differing <= MOST_DIFFERING


def stored_sets(ids: DataFrame, docs: DataFrame) -> DataFrame:
    """Shingle sets (doc_id, shingles as bytes) of the documents in ``ids``."""
    def build(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for part in chunks(batch["text"]):
                yield pd.DataFrame({"doc_id": batch["doc_id"].iloc[part].to_numpy(), "shingles": [
                    s.tobytes() for s in shingle_sets(batch["text"].iloc[part].tolist())]})

    ids = broadcast_up_to(stored(ids, "paired"))
    return stored(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).join(ids, "doc_id")
                  .mapInPandas(build, "doc_id long, shingles binary"), "shingles")


def similar(one: np.ndarray, other: np.ndarray) -> bool:
    """Whether two shingle sets reach the similarity."""
    common = len(np.intersect1d(one, other, assume_unique=True))
    return 100 * common >= PERCENT * (len(one) + len(other) - common)


def confirm(pairs: DataFrame, docs: DataFrame) -> DataFrame:
    """The pairs (a, b) of documents whose full shingle sets reach the similarity."""
    pairs = stored(pairs, "pairs")
    ids = pairs.select(F.col("a").alias("doc_id")).union(pairs.select("b")).distinct()

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            linked = [similar(np.frombuffer(one, np.uint64), np.frombuffer(other, np.uint64))
                      for one, other in zip(batch["one"], batch["other"])]
            yield batch.loc[linked, ["a", "b"]]

    sets = stored_sets(ids, docs)
    return pairs.join(sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("one")), "a") \
        .join(sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("other")), "b") \
        .mapInPandas(compare, "a long, b long")


def link_parts(split: DataFrame, docs: DataFrame) -> DataFrame:
    """Links (a, b) between components whose documents share buckets.

    ``split`` has main, node, part and sketch: documents that share buckets with component ``main``,
    and their own component.  Those outside it are compared with all others of the same main
    component, in blocks.  Pairs stay inside a block; only links that join components leave it.
    """
    counts = stored(split.groupBy("main").agg(
        F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("blocks"),
        F.ceil(F.sum(F.when(F.col("part") != F.col("main"), 1).otherwise(0)) / BLOCK).cast("int").alias("minor_blocks")),
        "bucket-groups")
    rows = split.join(stored_sets(split.select(F.col("node").alias("doc_id")).distinct(), docs)
                      .withColumnRenamed("doc_id", "node"), "node").join(counts, "main")
    place = F.xxhash64("node")
    every = rows.withColumn("i", F.pmod(place, F.col("blocks")).cast("int")) \
        .withColumn("j", F.explode(F.sequence(F.lit(0), F.col("minor_blocks") - 1)))
    minor = rows.where("part <> main").withColumn("j", F.pmod(place, F.col("minor_blocks")).cast("int")) \
        .withColumn("i", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))

    def compare(some: pd.DataFrame, others: pd.DataFrame) -> pd.DataFrame:
        links, root = [], {}

        def find(part: int) -> int:
            while part in root:
                part = root[part]
            return part

        if len(some) and len(others):
            sketches = np.stack(others["sketch"]).view(np.uint64)
            parts, sets = others["part"].tolist(), [np.frombuffer(x, np.uint64) for x in others["shingles"]]
            for part, sketch, shingles in zip(some["part"].tolist(), some["sketch"], some["shingles"]):
                own = np.frombuffer(shingles, np.uint64)
                differing = np.bitwise_count(sketches ^ np.asarray(sketch).view(np.uint64)).sum(axis=1, dtype=int)
                near = np.flatnonzero(differing <= MOST_DIFFERING)
                for k in near[np.argsort(differing[near], kind="stable")]:
                    a, b = find(part), find(parts[k])
                    if a != b and similar(own, sets[k]):
                        root[max(a, b)] = min(a, b)
                        links.append((part, parts[k]))
        return pd.DataFrame(links, columns=["a", "b"], dtype="int64")

    columns = ["main", "i", "j", "part", "sketch", "shingles"]
    return minor.select(columns).toDF(*columns).groupBy("main", "i", "j").cogroup(
        every.select(columns).groupBy("main", "i", "j")).applyInPandas(compare, "a long, b long")


def near_copies(docs: DataFrame) -> DataFrame:
    """Component of every document of ``docs`` (doc_id, text) under links of similar texts.

    Two documents are linked if at least 75 % of the shingles that either has are in both.
    Returns doc_id, n_shingles, component_id (the smallest doc_id of the component) and kept
    (whether the document is that one).  Texts without words are linked with nothing.  Rows
    without a doc_id are left out; rows that share a doc_id count as one document.
    """
    signed = stored(sign_documents(docs), "signatures")
    # Equal sets are one node, the smallest doc_id.
    nodes = stored(signed.where("n_shingles > 0").groupBy("set_a", "set_b").agg(
        F.min("doc_id").alias("node"), F.min_by(F.struct("bands", "sketch"), "doc_id").alias("s"))
        .select("set_a", "set_b", "node", "s.*"), "nodes")
    posted = nodes.select("node", F.explode("bands").alias("bucket"))
    crowded = posted.groupBy("bucket").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    posted = stored(posted.join(crowded, "bucket"), "buckets")
    # The document that shares buckets with most others is the most central one.
    weight = posted.groupBy("node").agg(F.sum("n").alias("weight"))
    centre = posted.join(weight, "node").groupBy("bucket").agg(
        F.max_by("node", F.struct("weight", -F.col("node"))).alias("centre"))
    sketches = nodes.select("node", "sketch")
    near_centre = posted.join(centre, "bucket").where("node <> centre") \
        .select(F.col("node").alias("a"), F.col("centre").alias("b")).distinct() \
        .join(sketches.select(F.col("node").alias("a"), F.col("sketch").alias("x")), "a") \
        .join(sketches.select(F.col("node").alias("b"), F.col("sketch").alias("y")), "b") \
        .where(likely_similar(F.col("x"), F.col("y"))).select("a", "b")
    first = stored(connected_components(confirm(near_centre, docs)), "components")

    # Buckets that still hold several components: compare their smaller parts with the whole bucket.
    component = F.coalesce("component", "node")
    parts = posted.join(first, "node", "left").select("bucket", "node", component.alias("part"))
    main = parts.groupBy("bucket", "part").agg(F.count(F.lit(1)).alias("n")).groupBy("bucket") \
        .agg(F.max_by("part", F.struct("n", "part")).alias("main"), F.count(F.lit(1)).alias("parts")) \
        .where("parts > 1")
    split = parts.join(main, "bucket").groupBy("main", "node", "part").agg(F.count(F.lit(1)).alias("buckets"))
    joined = link_parts(stored(split.join(sketches, "node"), "split-buckets"), docs)
    second = connected_components(joined).select(F.col("node").alias("component"),
                                                 F.col("component").alias("final"))
    merged = nodes.select("set_a", "set_b", "node").join(first, "node", "left") \
        .withColumn("component", component).join(second, "component", "left") \
        .select("set_a", "set_b", F.coalesce("final", "component").alias("component_id"))
    own = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
    return signed.select("doc_id", "n_shingles", "set_a", "set_b") \
        .join(merged, ["set_a", "set_b"], "left") \
        .select("doc_id", "n_shingles", own.alias("component_id"), (F.col("doc_id") == own).alias("kept"))


def near_copies_in_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate components of all documents."""
    return near_copies(read_table(spark, tables_dir, "documents"))
