"""Token-id files: a tokenized corpus in compressed, checksummed blocks.

Each row of the stored table is one block: the ids of whole documents in order
of their id, coded by ``id_coder``, beside the documents' ids and lengths.
Blocks are decoded on their own, so a reader can start anywhere, and damage stays
within one block.  Parquet carries the blocks, so any store that Spark reaches will do.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from gnssflow.llm.common import read_table
from gnssflow.llm.id_coder import decode_block, encode_block
from gnssflow.llm.word_ids import END_ID, default_tokenizer, shared_word_ids
from gnssflow.session import new_run_dir

BLOCK_TOKENS = 1 << 20
BLOCK_SCHEMA = "part int, block int, doc_ids array<long>, lengths array<long>, ids binary"


def encode_documents(docs: DataFrame, tokenizer_path: str,
                     block_tokens: int = BLOCK_TOKENS) -> DataFrame:
    """Blocks of the token ids of ``docs`` (doc_id, text), in ascending doc_id order.

    A block closes with the document that fills it.  ``part`` and ``block``
    order the blocks.  Null texts hold only the end id.
    """
    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words, end = shared_word_ids(tokenizer_path), END_ID.to_bytes(4, "little")
        part, block = TaskContext.get().partitionId(), 0
        doc_ids, texts, waiting = [], [], 0

        def close() -> pd.DataFrame:
            lengths = [len(ids) // 4 for ids in texts]
            data = encode_block(np.frombuffer(b"".join(texts), "<u4"))
            return pd.DataFrame({"part": [part], "block": [block], "doc_ids": [doc_ids],
                                 "lengths": [lengths], "ids": [data]})

        for batch in batches:
            for doc_id, ids in zip(batch["doc_id"], words.encode_all(batch["text"])):
                doc_ids.append(None if pd.isna(doc_id) else int(doc_id))
                texts.append(ids + end)
                waiting += len(texts[-1]) // 4
                if waiting >= block_tokens:
                    yield close()
                    doc_ids, texts, waiting, block = [], [], 0, block + 1
        if texts:
            yield close()

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")) \
        .repartitionByRange("doc_id").sortWithinPartitions("doc_id") \
        .mapInPandas(encode, BLOCK_SCHEMA)


def write_token_files(docs: DataFrame, path: str, tokenizer_path: str | None = None) -> None:
    """Tokenize ``docs`` and write the blocks to a new folder."""
    encode_documents(docs, tokenizer_path or default_tokenizer()).write.parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Documents of token files: doc_id, the ids before it in all files, and its own ids.

    Ids come as little-endian uint32 bytes.  A damaged block raises ValueError.
    """
    blocks = spark.read.schema(BLOCK_SCHEMA).parquet(path)
    sizes = blocks.select("part", "block", F.aggregate("lengths", F.lit(0).cast("long"),
                                                       lambda a, n: a + n).alias("n"))
    before = [Window.unboundedPreceding, -1]
    parts = sizes.groupBy("part").agg(F.sum("n").alias("n")).select(
        "part", F.coalesce(F.sum("n").over(Window.orderBy("part").rowsBetween(*before)),
                           F.lit(0)).alias("part_start"))
    starts = sizes.select("part", "block", F.coalesce(F.sum("n").over(
        Window.partitionBy("part").orderBy("block").rowsBetween(*before)),
        F.lit(0)).alias("in_part")).join(parts, "part") \
        .select("part", "block", (F.col("part_start") + F.col("in_part")).alias("block_start"))

    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples(index=False):
                ids = decode_block(row.ids).tobytes()
                ends = np.cumsum(row.lengths)
                begins = ends - row.lengths
                yield pd.DataFrame({"doc_id": pd.array(row.doc_ids, dtype="Int64"), "start": row.block_start + begins,
                                    "ids": [ids[4 * a:4 * b] for a, b in zip(begins, ends)]})

    # The starts are joined to the compressed blocks, so decoded ids stay where they are.
    return blocks.join(starts, ["part", "block"]).mapInPandas(decode, "doc_id long, start long, ids binary")


def tokenize_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as token-id files, read them back, and digest what was read."""
    path = new_run_dir(spark, "token-files")
    write_token_files(read_table(spark, tables_dir, "documents"), path)
    return read_token_files(spark, path).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"))
