"""Pack documents into training sequences using cutting-stock column generation.

Each document fills as many full sequences as possible, leaving at most one remainder, its *tail*. The linear program
sees only the histogram of tail lengths. Its rounded patterns are converted to rank ranges (*runs*), and each tail is
assigned to a sequence by its rank.
"""

from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tracemill.llm.batches import lengths_to_offsets
from tracemill.llm.bpe import ID_TYPE, encode_documents
from tracemill.llm.cutting_stock import solve_cutting_stock
from tracemill.operators.running import running_count, running_sum
from tracemill.operators.slices import scan_in_slices
from tracemill.scratch import materialise

SEQUENCE_TOKENS = 2048
SIZE_CLASSES = 256
MAX_PADDING_RATIO = 0.005

_SLICE_ROWS = 200
_RUN_COLUMNS = ("size", "first_rank", "end_rank", "first_sequence", "per_sequence")


def pack_documents(
    docs_df: DataFrame,
    tokenizer_path: str,
    end_id: int,
    sequence_tokens: int = SEQUENCE_TOKENS,
    **plan_options
) -> DataFrame:
    """Encode and pack all documents, with each token in exactly one piece. ``plan_options`` go to ``plan_pieces``.

    Returns one row per piece: ``doc_id``, ``doc_tokens``, its ``start`` and ``length`` in the document, its
    ``sequence_id`` and ``offset``, and its ``ids`` as little-endian unsigned 32-bit integers. A null or empty text
    encodes to just ``end_id``. Rows with a null or duplicate id are packed normally. Extra columns are ignored.
    """
    encoded_df = encode_documents(docs_df, tokenizer_path, end_id, packed=True)
    materialised_df = materialise(
        encoded_df.withColumn("row", F.monotonically_increasing_id()),
        compression="zstd",
    )
    plan_df = plan_pieces(materialised_df.drop("ids"), sequence_tokens, **plan_options)
    byte_offset, byte_length = (
        ID_TYPE.itemsize * F.col(name).cast("int") for name in ("start", "length")
    )
    # The plan is much smaller than the token ids, so a shuffle hash join on it streams the ids without sorting them.
    return materialised_df.join(plan_df.hint("shuffle_hash"), "row").select(
        "doc_id",
        F.col("n_tokens").alias("doc_tokens"),
        *("start", "length", "sequence_id", "offset"),
        F.substring("ids", byte_offset + 1, byte_length).alias("ids"),
    )


def plan_pieces(
    lengths_df: DataFrame,
    sequence_tokens: int = SEQUENCE_TOKENS,
    size_classes: int = SIZE_CLASSES,
    max_padding: float = MAX_PADDING_RATIO,
) -> DataFrame:
    """Assign documents, given as ``doc_id``, ``n_tokens`` and a unique ``row``, to sequences numbered from 0.

    Tails are rounded up to one of ``size_classes`` sizes to bound the linear program, and its patterns never split
    them. If lengths pack poorly, the least full patterns are dropped until padding is at most the fraction
    ``max_padding`` of all tokens. Their tails are concatenated and chunked instead, splitting each at most once.
    """
    class_width = -(-sequence_tokens // size_classes)
    tail_length = F.col("n_tokens") % sequence_tokens
    tails_df = lengths_df.withColumns(
        {
            "length": tail_length,
            "start": F.col("n_tokens") - tail_length,
            "size": F.ceil(tail_length / class_width),
        }
    )
    runs_df, n_pattern_sequences, n_full_sequences = _plan_pattern_runs(
        tails_df, sequence_tokens, class_width, max_padding
    )
    running_aggs = {"rank": running_count(), "body_end": running_sum("start")}
    ranked_df = scan_in_slices(
        tails_df, [], ["length", "doc_id", "row"], running_aggs, _SLICE_ROWS
    )

    # Safe to broadcast: the run count is bounded by the size classes and patterns, regardless of the document count.
    join_condition = (ranked_df["size"] == runs_df["size"]) & F.col("rank").between(
        F.col("first_rank"), F.col("end_rank") - 1
    )
    sequence_id = F.col("first_sequence") + _int_div(
        F.col("rank") - F.col("first_rank"), F.col("per_sequence")
    )
    assignments_df = materialise(
        ranked_df.join(F.broadcast(runs_df), join_condition, "left").select(
            ranked_df["*"], sequence_id.alias("sequence_id")
        )
    )

    matched_df = assignments_df.filter(F.col("sequence_id").isNotNull()).select(
        "row", "start", "length", "sequence_id"
    )
    unmatched_df = assignments_df.filter(
        F.col("sequence_id").isNull() & (F.col("length") > 0)
    )
    pieces_df = matched_df.unionByName(
        _plan_full_sequences(assignments_df, sequence_tokens, n_pattern_sequences)
    ).unionByName(
        _concat_and_chunk_tails(
            unmatched_df, sequence_tokens, n_pattern_sequences + n_full_sequences
        )
    )
    sequence_window = Window.partitionBy("sequence_id").orderBy(F.desc("length"), "row")
    return pieces_df.withColumn(
        "offset", F.sum("length").over(sequence_window) - F.col("length")
    )


def assemble_sequences(
    pieces_df: DataFrame, pad_id: int, sequence_tokens: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Return each ``sequence_id`` with its ``ids``, unpadded ``n_tokens``, and piece ``offsets`` and ``doc_ids``.

    Sequences are padded to ``sequence_tokens`` with ``pad_id``, unless their length is a power of two.
    """
    grouped_df = pieces_df.groupBy("sequence_id").agg(
        F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
            "pieces"
        ),
        F.sum("length").alias("n_tokens"),
    )
    pad_length = F.when(F.bit_count("n_tokens") == 1, 0).otherwise(
        sequence_tokens - F.col("n_tokens")
    )
    padding = F.unhex(
        F.repeat(
            F.lit(np.array(pad_id, ID_TYPE).tobytes().hex()), pad_length.cast("int")
        )
    )
    unpadded_ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    return grouped_df.select(
        "sequence_id",
        F.concat(unpadded_ids, padding).alias("ids"),
        "n_tokens",
        F.col("pieces.offset").alias("offsets"),
        F.col("pieces.doc_id").alias("doc_ids"),
    )


def _plan_pattern_runs(
    tails_df: DataFrame, sequence_tokens: int, class_width: int, max_padding: float
) -> tuple[DataFrame, int, int]:
    """Return the rank ranges of each pattern, the number of pattern sequences and the number of full sequences."""
    capacity = sequence_tokens // class_width
    histogram = np.zeros((capacity + 2, 3), np.int64)
    for size, *totals in (
        tails_df.groupBy("size")
        .agg(F.count("*"), F.sum("length"), F.sum("start"))
        .collect()
    ):
        histogram[size] = totals
    counts, tail_tokens, body_tokens = histogram.T
    sizes = np.arange(1, capacity + 1)
    mean_lengths = tail_tokens[sizes] / np.maximum(counts[sizes], 1)
    cuts = sorted(
        solve_cutting_stock(sizes, counts[sizes], capacity),
        key=lambda cut: -cut.pattern @ mean_lengths,
    )
    cumulative_padding = np.cumsum(
        [cut.bins * (sequence_tokens - cut.pattern @ mean_lengths) for cut in cuts]
    )

    runs = []
    next_rank = lengths_to_offsets(counts) + 1
    n_sequences = 0
    for pattern, n_bins in compress(
        cuts, cumulative_padding <= max_padding * (tail_tokens + body_tokens).sum()
    ):
        for size, pieces_per_bin in zip(sizes[pattern > 0], pattern[pattern > 0]):
            runs.append(
                (
                    size,
                    next_rank[size],
                    next_rank[size] + pieces_per_bin * n_bins,
                    n_sequences,
                    pieces_per_bin,
                )
            )
            next_rank[size] += pieces_per_bin * n_bins
        n_sequences += n_bins
    runs_table = pa.table(
        list(np.array(runs, np.int64).reshape(-1, len(_RUN_COLUMNS)).T),
        names=_RUN_COLUMNS,
    )
    return (
        tails_df.sparkSession.createDataFrame(runs_table),
        n_sequences,
        int(body_tokens.sum()) // sequence_tokens,
    )


def _plan_full_sequences(
    docs_df: DataFrame, sequence_tokens: int, first_sequence_id: int
) -> DataFrame:
    """Return the pieces that each fill an entire sequence."""
    starts = F.sequence(
        F.lit(0), F.col("start") - sequence_tokens, F.lit(sequence_tokens)
    )
    exploded_df = docs_df.filter(F.col("start") > 0).select(
        "row",
        (F.col("body_end") - F.col("start")).alias("before"),
        F.explode(starts).alias("start"),
    )
    sequence_id = first_sequence_id + _int_div(
        F.col("before") + F.col("start"), F.lit(sequence_tokens)
    )
    return exploded_df.select(
        "row",
        "start",
        F.lit(sequence_tokens).alias("length"),
        sequence_id.alias("sequence_id"),
    )


def _concat_and_chunk_tails(
    tails_df: DataFrame, sequence_tokens: int, first_sequence_id: int
) -> DataFrame:
    """Concatenate the tails in rank order and split them at sequence boundaries."""
    cumulative_df = scan_in_slices(
        tails_df, [], ["rank"], {"end": running_sum("length")}, _SLICE_ROWS
    )
    global_offset = F.col("end") - F.col("length")
    sequence_id = first_sequence_id + _int_div(global_offset, F.lit(sequence_tokens))
    first_length = F.least("length", sequence_tokens - global_offset % sequence_tokens)
    chunks = [
        (F.col("start"), first_length, sequence_id),
        (
            F.col("start") + first_length,
            F.col("length") - first_length,
            sequence_id + 1,
        ),
    ]
    field_names = ("start", "length", "sequence_id")
    pieces = F.array(
        *(
            F.struct(*(value.alias(name) for name, value in zip(field_names, chunk)))
            for chunk in chunks
        )
    )
    return cumulative_df.select("row", F.inline(pieces)).filter(F.col("length") > 0)


def _int_div(dividend: Column, divisor: Column) -> Column:
    return F.call_function("div", dividend, divisor)
