"""Read and write token ids as ORC files sorted by ``doc_id``.

ORC stores the token ids of all documents in a stripe as one run-length encoded integer stream, bit-packed to the width
the vocabulary needs. Each stripe can be read by a separate task. Within a stripe, a row index with min/max statistics
and a Bloom filter on ``doc_id`` lets lookups skip row groups that cannot contain the requested documents.
"""

from collections.abc import Collection
from zlib import crc32

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracemill.llm.batches import BatchIterator, Ragged, map_batches
from tracemill.llm.bpe import ID_TYPE, encode_documents
from tracemill.llm.corpus import texts
from tracemill.operators.running import running_sum
from tracemill.operators.slices import scan_in_slices

STRIPE_BYTES = 16 << 20
INDEX_STRIDE = 1000

_SCHEMA = "doc_id long, n_tokens long, ids array<int>"
_SLICE_ROWS = 200


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_path: str,
    end_id: int,
    stripe_bytes: int = STRIPE_BYTES,
    index_stride: int = INDEX_STRIDE,
) -> None:
    """Encode each full text, append ``end_id``, and write a new directory sorted by ``doc_id`` across files and rows.

    Sorting happens before encoding because texts are smaller than their token ids. A null or empty text encodes to
    just ``end_id``. Null document ids sort first, ties are broken by a hash of the text, and duplicate rows are
    preserved. Other columns are ignored. If ``path`` already exists, the write fails without modifying it.
    """
    sorted_df = texts(docs).orderBy("doc_id", F.xxhash64("text"))
    options = {
        "compression": "zstd",
        "orc.write.format": "0.12",
        "orc.stripe.size": stripe_bytes,
        "orc.rows.between.memory.checks": index_stride,
        "orc.create.index": True,
        "orc.row.index.stride": index_stride,
        "orc.bloom.filter.columns": "doc_id",
        "orc.bloom.filter.fpp": 0.01,
    }
    encode_documents(sorted_df, tokenizer_path, end_id).write.options(**options).orc(
        path
    )


def read_token_files(
    spark: SparkSession, path: str, doc_ids: Collection[int] | None = None
) -> DataFrame:
    """Read ``doc_id``, ``n_tokens`` and ``ids``. Any ``doc_id`` filter, including ``doc_ids``, uses the ORC indexes."""
    tokens_df = spark.read.schema(_SCHEMA).orc(path)
    return (
        tokens_df
        if doc_ids is None
        else tokens_df.filter(F.col("doc_id").isin(list(doc_ids)))
    )


def index_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Scan all token ids and return each document's global ``start`` offset, ``n_tokens`` and ``ids_crc32``."""
    # Each task reads its file split sequentially, so these three fields give the storage order even with duplicate ids.
    position = F.struct(
        "_metadata.file_name",
        "_metadata.file_block_start",
        F.monotonically_increasing_id().alias("row"),
    )
    tokens_df = read_token_files(spark, path).select(
        "doc_id", position.alias("place"), "ids"
    )
    schema = (
        tokens_df.drop("ids").schema.add("n_tokens", "long").add("ids_crc32", "long")
    )
    checksums_df = map_batches(tokens_df, _checksum_batches, schema)
    offsets_df = scan_in_slices(
        checksums_df,
        [],
        ["doc_id", "place"],
        {"end": running_sum("n_tokens")},
        _SLICE_ROWS,
    )
    return offsets_df.select(
        "doc_id",
        (F.col("end") - F.col("n_tokens")).alias("start"),
        "n_tokens",
        "ids_crc32",
    )


def _checksum_batches(batches: BatchIterator) -> BatchIterator:
    for batch in batches:
        token_ids = Ragged.of_lists(batch["ids"])
        checksums = pa.array(
            [crc32(row.astype(ID_TYPE)) for row in token_ids.rows()], pa.int64()
        )
        batch_with_counts = batch.drop_columns("ids").append_column(
            "n_tokens", pa.array(token_ids.lengths)
        )
        yield batch_with_counts.append_column("ids_crc32", checksums)
