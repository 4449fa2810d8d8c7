"""Near-duplicate detection using SimHash fingerprints and a Gray-order index."""

from functools import partial
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tracemill.llm.batches import map_texts
from tracemill.llm.corpus import texts
from tracemill.llm.gray_index import FINGERPRINT_BITS, SEGMENT_SIZE, find_spanning_edges
from tracemill.llm.selection import (
    document_key,
    select_group_representatives,
    filter_kept_documents,
)
from tracemill.operators.graphs import connected_components
from tracemill.scratch import materialise

SHINGLE_WORDS = 4
MAX_HAMMING_DISTANCE = 4

_HASH_SEED = 42
_SHINGLE_BATCH_SIZE = 60_000


def fingerprints(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, tag: Column | None = None
) -> DataFrame:
    """Return each row's ``doc_id`` and ``fingerprint``: the bits set in more than half of its XXH64 shingle hashes.

    Text is split on ASCII whitespace and A-Z are lowercased. Shingles are not deduplicated. A text with fewer than
    ``shingle_words`` words forms a single shingle. A text that is null or has no words gets fingerprint 0.
    """
    return map_texts(
        texts(docs, tag), partial(_fingerprint_batch, shingle_words), "fingerprint long"
    )


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_HAMMING_DISTANCE,
    segment_size: int = SEGMENT_SIZE,
    tag: Column | None = None,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint``, ``component_id``, ``group_size`` and a ``kept`` flag for every row.

    Rows are connected if their fingerprints are within Hamming distance ``max_distance``. ``component_id`` is the
    smallest id in the connected component, and exactly one row with that id is kept. Identical fingerprints are
    indexed once, so exact duplicates add no indexing work.

    Null and empty texts have fingerprint 0 and are matched like any other text. Duplicate rows are counted
    separately. ``component_id`` is null only if all ids in the component are. Columns not used by ``tag`` are ignored.
    """
    fingerprints_df = materialise(fingerprints(docs, shingle_words, tag))
    components_df = connected_components(
        find_spanning_edges(fingerprints_df, max_distance, segment_size)
    )
    component_lookup_df = materialise(
        components_df.withColumnRenamed("node", "fingerprint")
    )
    clustered_df = fingerprints_df.join(
        component_lookup_df, "fingerprint", "left"
    ).select(
        *fingerprints_df.columns,
        F.coalesce("component", "fingerprint").alias("component"),
    )
    return (
        select_group_representatives(clustered_df, "component", largest=False)
        .drop("component")
        .withColumnRenamed("keep_id", "component_id")
    )


def drop_near_duplicates(docs: DataFrame, **options) -> DataFrame:
    """Return the rows that ``find_near_duplicates`` marks as kept, preserving all columns."""
    return filter_kept_documents(
        docs, find_near_duplicates(docs, tag=document_key(), **options), once=True
    )


def _fingerprint_batch(shingle_words: int, batch: pa.RecordBatch) -> list[np.ndarray]:
    encoded_texts = batch["text"].cast(pa.large_binary()).to_pylist()
    majority_bits = np.array(
        [_compute_majority_bits(text, shingle_words) for text in encoded_texts]
    )
    return [np.packbits(majority_bits).view(np.int64)]


def _compute_majority_bits(text: bytes, shingle_words: int) -> np.ndarray:
    words = text.lower().split()
    shingles = zip(
        *(
            islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        )
    )
    hashes = map(xxh64_intdigest, map(b" ".join, shingles), repeat(_HASH_SEED))
    bit_counts = np.zeros(FINGERPRINT_BITS, np.int64)
    n_shingles = 0
    while len(
        hash_batch := np.fromiter(islice(hashes, _SHINGLE_BATCH_SIZE), np.uint64)
    ):
        bit_counts += (
            np.unpackbits(hash_batch.view(np.uint8))
            .reshape(-1, FINGERPRINT_BITS)
            .sum(axis=0, dtype=np.uint16)
        )
        n_shingles += len(hash_batch)
    return 2 * bit_counts > n_shingles
