"""Store a corpus as Huffman-encoded token ids in independently decodable blocks.

A token file directory contains three Parquet tables:

`code`    `(token_id, count, n_bits)`. The code lengths fully determine the canonical code.
`blocks`  `(shard, offset, doc_ids, sizes, checkpoints, payload)`: consecutive documents and their
          token counts. `offset` is the block's token offset within the shard. Each document is
          byte-aligned in `payload`, and `checkpoints` holds the bit offsets of its first token and
          every 128th token after that.
`shards`  `(shard, start)`: the total token count of all preceding shards. It is written last.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from wedgework.llm.chunks import iter_chunks, map_chunks, sum_chunks
from wedgework.llm.frames import doc_key, short_lived_shuffles
from wedgework.llm.kernels.huffman import HuffmanCode, code_lengths
from wedgework.llm.kernels.tokenizing import PackedTokenEncoder
from wedgework.plans.scratch import discard, materialize

CHECKPOINT_INTERVAL = 128

# Larger tokenization batches have a lower proportion of distinct words.
_TOKENIZED_BYTES = 48 << 20
_BLOCKS_SCHEMA = (
    "shard int, offset bigint, doc_ids array<bigint>, sizes array<bigint>, "
    "checkpoints array<bigint>, payload binary"
)


def write_token_files(
    docs: DataFrame,
    output_dir: str,
    tokenizer_path: str,
    *,
    end_id: int,
    max_code_bits: int = 20,
    block_ids: int = 1 << 18,
) -> None:
    """Encode the texts of `docs`, each followed by `end_id`, and write them to a new `output_dir`.

    `tokenizer_path` points to a `tokenizers` JSON file on the driver. Documents are stored in
    ascending `doc_id` order, and a block ends with the document that brings it to at least
    `block_ids` tokens. The Huffman code is built from token counts over all documents.

    Null text is treated as empty and stored as just `end_id`. Duplicate rows are preserved. Null
    ids sort first, and different texts with the same id are ordered by hash. Other columns are
    ignored. Texts are never truncated, and empty input produces files with no blocks.
    """
    spark = docs.sparkSession
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    vocab_size = (
        max(end_id, *Tokenizer.from_str(tokenizer_json).get_vocab().values()) + 1
    )
    dtype = np.dtype("<u2" if vocab_size <= 1 << 16 else "<u4")
    tokenized = materialize(
        _tokenize(docs, tokenizer_json, end_id, dtype), compression="zstd"
    )

    counts = _count_token_ids(tokenized, vocab_size, dtype)
    lengths = code_lengths(counts, max_code_bits)
    code_table = pa.table(
        {"token_id": np.arange(vocab_size), "count": counts, "n_bits": lengths}
    )
    spark.createDataFrame(code_table).where("count > 0").coalesce(1).write.parquet(
        f"{output_dir}/code"
    )

    # Encode documents before sorting to minimize the shuffle size.
    sort_cols = ("doc_id", "doc_key", "serial")
    encoded = _huffman_encode(
        tokenized, HuffmanCode(lengths, CHECKPOINT_INTERVAL), dtype
    )
    sorted_docs = encoded.repartitionByRange(*sort_cols).sortWithinPartitions(
        *sort_cols
    )
    with short_lived_shuffles(spark):
        _pack_blocks(sorted_docs, block_ids).write.parquet(f"{output_dir}/blocks")
    discard(tokenized)

    # There is one shard per partition, so this unpartitioned window covers only a few rows.
    preceding_shards = Window.orderBy("shard").rowsBetween(
        Window.unboundedPreceding, -1
    )
    (
        _read_blocks(spark, output_dir)
        .select("shard", F.explode("sizes").alias("size"))
        .groupBy("shard")
        .agg(F.sum("size").alias("size"))
        .select(
            "shard",
            F.coalesce(F.sum("size").over(preceding_shards), F.lit(0)).alias("start"),
        )
        .write.parquet(f"{output_dir}/shards")
    )


def read_token_files(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return `(doc_id, start, n_tokens, ids)` for each document written by `write_token_files`.

    `start` is the document's token offset within the corpus. `ids` holds its token ids, including
    the end id, as little-endian unsigned 32-bit integers.
    """
    code_table = spark.read.parquet(f"{input_dir}/code").toArrow()
    lengths = np.bincount(code_table["token_id"], code_table["n_bits"]).astype(np.int64)
    code = HuffmanCode(lengths, CHECKPOINT_INTERVAL)

    def decode_blocks(chunk: pa.RecordBatch) -> dict:
        starts, ids = [], []
        for block in chunk.to_struct_array():
            sizes, checkpoints = (
                block[key].values.to_numpy() for key in ("sizes", "checkpoints")
            )
            decoded = code.decode(block["payload"].as_py(), checkpoints, sizes).astype(
                "<u4"
            )
            doc_offsets = np.cumsum(sizes) - sizes
            starts.append(block["start"].as_py() + doc_offsets)
            ids.extend(
                doc_tokens.tobytes()
                for doc_tokens in np.split(decoded, doc_offsets[1:])
            )
        return {
            "doc_id": chunk["doc_ids"].flatten(),
            "start": np.concatenate(starts),
            "n_tokens": chunk["sizes"].flatten(),
            "ids": ids,
        }

    shards = spark.read.schema("shard int, start bigint").parquet(f"{input_dir}/shards")
    blocks = (
        _read_blocks(spark, input_dir)
        .join(F.broadcast(shards), "shard")
        .withColumn("start", F.expr("start + offset"))
    )
    schema = "doc_id bigint, start bigint, n_tokens bigint, ids binary"
    return map_chunks(blocks, decode_blocks, schema)


def _read_blocks(spark: SparkSession, input_dir: str) -> DataFrame:
    return spark.read.schema(_BLOCKS_SCHEMA).parquet(f"{input_dir}/blocks")


def _tokenize(
    docs: DataFrame, tokenizer_json: str, end_id: int, dtype: np.dtype
) -> DataFrame:
    """Return `(doc_id, doc_key, ids, serial)`; `serial` lets duplicates span range partitions."""
    tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = None
        end_token = np.array([end_id], dtype).tobytes()
        for chunk in iter_chunks(batches, _TOKENIZED_BYTES):
            encoder = encoder or PackedTokenEncoder(tokenizer_broadcast.value, dtype)
            ids = pc.binary_join_element_wise(
                encoder.pack(chunk["text"]), end_token, b""
            )
            yield chunk.drop_columns("text").append_column("ids", ids)

    return (
        docs.select(F.col("doc_id").cast("bigint"), doc_key(), "text")
        .mapInArrow(tokenize, "doc_id bigint, doc_key bigint, ids binary")
        .withColumn("serial", F.monotonically_increasing_id())
    )


def _unpack_ids(ids: pa.Array, dtype: np.dtype) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated token ids of a batch and the token count of each document."""
    buffers = ids.to_pylist()
    sizes = np.fromiter(map(len, buffers), np.int64) // dtype.itemsize
    return np.frombuffer(b"".join(buffers), dtype).astype(np.int64), sizes


def _count_token_ids(
    tokenized: DataFrame, vocab_size: int, dtype: np.dtype
) -> np.ndarray:
    def count_ids(chunk: pa.RecordBatch) -> np.ndarray:
        return np.bincount(_unpack_ids(chunk["ids"], dtype)[0], minlength=vocab_size)

    return sum_chunks(tokenized.select("ids"), count_ids, (vocab_size,))


def _huffman_encode(
    tokenized: DataFrame, code: HuffmanCode, dtype: np.dtype
) -> DataFrame:
    def encode_documents(chunk: pa.RecordBatch) -> dict:
        ids, sizes = _unpack_ids(chunk["ids"], dtype)
        streams, checkpoints = code.encode(ids, sizes)
        sort_keys = {name: chunk[name] for name in ("doc_id", "doc_key", "serial")}
        return {
            **sort_keys,
            "size": sizes,
            "checkpoints": checkpoints,
            "stream": streams,
        }

    return map_chunks(
        tokenized,
        encode_documents,
        "doc_id bigint, doc_key bigint, serial bigint, "
        "size bigint, checkpoints array<bigint>, stream binary",
    )


def _pack_blocks(encoded: DataFrame, block_ids: int) -> DataFrame:
    """Pack sorted, encoded documents into blocks, with one shard per partition."""
    schema = to_arrow_schema(StructType.fromDDL(_BLOCKS_SCHEMA))

    def pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        docs = itertools.chain.from_iterable(
            chunk.to_pylist() for chunk in iter_chunks(batches)
        )
        offset = 0
        for block_docs in _batch_by_token_count(docs, block_ids):
            payload, checkpoints = bytearray(), []
            for doc in block_docs:
                checkpoints += [
                    8 * len(payload) + bit_offset for bit_offset in doc["checkpoints"]
                ]
                payload += doc["stream"]
            block = {
                "shard": block_docs[0]["shard"],
                "offset": offset,
                "doc_ids": [doc["doc_id"] for doc in block_docs],
                "sizes": [doc["size"] for doc in block_docs],
                "checkpoints": checkpoints,
                "payload": bytes(payload),
            }
            offset += sum(block["sizes"])
            yield pa.RecordBatch.from_pylist([block], schema)

    return encoded.withColumn("shard", F.spark_partition_id()).mapInArrow(
        pack_blocks, _BLOCKS_SCHEMA
    )


def _batch_by_token_count(
    docs: Iterable[dict], target_tokens: int
) -> Iterator[list[dict]]:
    """Yield batches of consecutive documents, ending each once it reaches `target_tokens`."""
    batch, n_tokens = [], 0
    for doc in docs:
        batch.append(doc)
        n_tokens += doc["size"]
        if n_tokens >= target_tokens:
            yield batch
            batch, n_tokens = [], 0
    if batch:
        yield batch
