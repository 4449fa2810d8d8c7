"""Helpers for processing Arrow record batches inside a Spark task."""

import ctypes
import os
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial
from itertools import pairwise
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

SLICE_BYTES = 4 << 20
SPACE = ord(" ")

BatchIterator = Iterator[pa.RecordBatch]


class Ragged(NamedTuple):
    """Variable-length rows stored in one flat array: row i is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_bytes(cls, strings: pa.Array) -> "Ragged":
        """Return a view of the bytes of a string or binary array, which must not contain nulls."""
        large_binary = strings.cast(pa.large_binary())
        _, offsets, data = large_binary.buffers()
        offsets = np.frombuffer(
            offsets, np.int64, len(large_binary) + 1, 8 * large_binary.offset
        )
        return cls(
            np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    @classmethod
    def of_lists(cls, lists: pa.Array) -> "Ragged":
        """Convert a numeric list array, treating null lists as empty."""
        return cls(
            lists.flatten().to_numpy(),
            lengths_to_offsets(lists.value_lengths().fill_null(0).to_numpy()),
        )

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def rows(self) -> Iterator[np.ndarray]:
        return (self.values[start:end] for start, end in pairwise(self.offsets))

    def to_binary(self) -> pa.Array:
        offsets = self.offsets.astype(np.int64) * self.values.itemsize
        buffers = [
            None,
            pa.py_buffer(offsets),
            pa.py_buffer(np.ascontiguousarray(self.values)),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)

    def to_lists(self) -> pa.Array:
        return pa.ListArray.from_arrays(
            pa.array(self.offsets, pa.int32()), pa.array(self.values)
        )

    def take(self, indices: np.ndarray) -> "Ragged":
        selected = Ragged.of_bytes(self.to_binary().take(indices))
        return Ragged(
            selected.values.view(self.values.dtype),
            selected.offsets // self.values.itemsize,
        )


class Words(NamedTuple):
    """Texts split into dictionary-encoded words, so that expensive work runs once per ``distinct`` word.

    Word i of the batch starts at byte ``starts[i]`` and equals ``distinct[codes[i]]``. Text j contains the words from
    index ``per_text[j]`` up to, but excluding, ``per_text[j + 1]``.
    """

    distinct: pa.Array
    codes: np.ndarray
    starts: np.ndarray
    per_text: np.ndarray

    @classmethod
    def cut(cls, texts: Ragged, is_word_start: np.ndarray) -> "Words":
        """Split before each byte flagged in ``is_word_start`` and at text boundaries, preserving every byte."""
        is_boundary = np.append(is_word_start, True)
        is_boundary[texts.offsets] = True
        offsets = np.flatnonzero(is_boundary)
        encoded = Ragged(texts.values, offsets).to_binary().dictionary_encode()
        return cls(
            encoded.dictionary,
            encoded.indices.to_numpy(),
            offsets[:-1],
            np.searchsorted(offsets, texts.offsets),
        )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def positions_within_rows(lengths: np.ndarray) -> np.ndarray:
    """Return each element's zero-based index within its row, given the row lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash each unsigned 64-bit value to 64 well-mixed bits with the SplitMix64 output function."""
    mixed = values + np.uint64(0x9E3779B97F4A7C15)
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(multiplier)
    return mixed ^ (mixed >> np.uint64(31))


def slice_text_batches(
    batches: Iterable[pa.RecordBatch], slice_bytes: int = SLICE_BYTES
) -> BatchIterator:
    """Split batches into slices of at most ``slice_bytes`` of ``text``, not counting each slice's first row."""
    for batch in batches:
        if batch.num_rows:
            end_offsets = Ragged.of_bytes(batch["text"]).offsets[1:]
            split_indices = np.flatnonzero(np.diff(end_offsets // slice_bytes)) + 1
            for start, end in pairwise([0, *split_indices, batch.num_rows]):
                yield batch.slice(start, end - start)


def map_batches(
    df: DataFrame,
    function: Callable[[BatchIterator], BatchIterator],
    schema: StructType | str,
) -> DataFrame:
    """Apply ``function`` with ``mapInArrow``, making this package importable on local workers."""
    _configure_local_worker_path(df.sparkSession)
    return df.mapInArrow(partial(_run_and_release, function), schema)


def map_texts(
    df: DataFrame,
    function: Callable[[pa.RecordBatch], Sequence],
    output_ddl: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Replace ``text`` with the columns declared in ``output_ddl``, computed by ``function`` for each batch slice."""
    passthrough_schema = df.drop("text").schema
    schema = StructType([*passthrough_schema, *StructType.fromDDL(output_ddl)])

    def transform_batches(batches: BatchIterator) -> BatchIterator:
        for batch in slice_text_batches(batches, slice_bytes):
            yield pa.record_batch(
                [*batch.select(passthrough_schema.names).columns, *function(batch)],
                names=schema.names,
            )

    return map_batches(df, transform_batches, schema)


def release_freed_memory() -> None:
    """Release freed memory to the OS, since the Arrow and libc allocators cannot reuse each other's free memory."""
    pa.default_memory_pool().release_unused()
    if os.name == "posix" and (
        malloc_trim := getattr(ctypes.pythonapi, "malloc_trim", None)
    ):
        malloc_trim(0)


def _run_and_release(
    function: Callable[[BatchIterator], BatchIterator], batches: BatchIterator
) -> BatchIterator:
    """Run ``function``, then release memory so a reused worker does not carry its peak usage into the next task."""
    yield from function(batches)
    release_freed_memory()


def _configure_local_worker_path(spark: SparkSession) -> None:
    """Add the package root to the workers' ``PYTHONPATH`` in local mode, as they do not inherit ``sys.path``.

    On a cluster, the package must be installed or shipped with ``--py-files``.
    """
    sc = spark.sparkContext
    package_root = str(Path(__file__).resolve().parents[2])
    paths = [
        path for path in sc.environment.get("PYTHONPATH", "").split(os.pathsep) if path
    ]
    if sc.master.startswith("local") and package_root not in paths:
        sc.environment["PYTHONPATH"] = os.pathsep.join([*paths, package_root])
