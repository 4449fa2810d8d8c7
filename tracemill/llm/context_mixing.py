"""A byte-level language model using logistic context mixing (Mahoney, "Adaptive Weighing of Context Models", 2005).

Every bit of a text is predicted in three stages:

1. *Predictors.* Several contexts, such as the last three bytes or the current word prefix, each keep their own exact
   counts. Each outputs the log odds of the bit, and a confidence level based on the context's frequency.
2. *Mixer.* The log odds are combined in a weighted sum. A gate selects the weight set from the bit position and the
   confidence of the longest contexts.
3. *Calibration.* An adaptive map corrects the mixed log odds, given their value and the preceding bits of the byte.

Counts are additive, so Spark aggregates them over all training texts. The mixer and the calibration map are trained
online on the same texts, in shards whose parameters are averaged. A fitted model is frozen, so a text's score does not
depend on the other texts being scored.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tracemill.llm.batches import (
    SPACE,
    BatchIterator,
    Ragged,
    map_batches,
    slice_text_batches,
)
from tracemill.llm.unigram import tokenize
from tracemill.scratch import materialise

ORDERS = (1, 2, 3, 4, 5)
MAX_BROADCAST_SLOTS = 1 << 19
MAX_BROADCAST_WINDOWS = 1 << 20
EXAMPLES_PER_SHARD = 1 << 18
BATCH_COLUMNS = "n_bytes long, common_bits double, rare_windows array<long>"

# Sentinels that never occur in a word: left padding for the initial context, and the end-of-text marker.
_BEFORE_TEXT, _END = "\t", "\n"
_MAX_ORDER = 7
_PRIOR_COUNT = 0.3
_CONFIDENCE_THRESHOLDS = (1, 4, 32)
_GATING_INPUTS = 3
_LOG_ODDS_SCALE = 1024
_CALIBRATION_STEPS = 24
_COUNT_BUFFER_SIZE = 1 << 21
_KEY_BATCH_SIZE = 1 << 16
_HASH_BITS = 21
# Each context has one slot for the high nibble, plus one low-nibble slot per high-nibble value.
_SLOTS_PER_CONTEXT = 17
_WINDOW_BATCH_SIZE = 4096
_BYTES_PER_UPDATE = 256
# A slot predicts the four bits of a nibble with a binary tree in which node n has children 2n and 2n + 1.
_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1)
_BIT_PREFIXES = (256 + np.arange(256)[:, None]) >> np.arange(8, 0, -1)
_NIBBLE_TREE_NODES = (
    16 + np.stack(np.divmod(np.arange(256), 16), axis=1)[:, :, None]
) >> np.arange(4, 0, -1)


@dataclass(frozen=True)
class ContextIndexer:
    """Maps *windows* to slot keys. A window packs a target byte and its preceding bytes into a big-endian integer."""

    orders: tuple[int, ...]

    def windows(self, tokens: pa.ListArray) -> Ragged:
        """Return one window per byte of each text, encoded as space-separated tokens plus an end-of-text marker."""
        padding = _BEFORE_TEXT * _MAX_ORDER
        stream = Ragged.of_bytes(
            pc.binary_join_element_wise(padding, pc.binary_join(tokens, " "), _END, "")
        )
        sliding_view = np.ndarray(
            len(stream.values) - _MAX_ORDER, ">u8", stream.values, strides=1
        )
        windows = (sliding_view & _low_byte_mask(max(self.orders) + 1))[
            stream.values[_MAX_ORDER:] != ord(_BEFORE_TEXT)
        ]
        return Ragged(
            windows, stream.offsets - _MAX_ORDER * np.arange(len(stream.offsets))
        )

    def slots(self, windows: np.ndarray) -> np.ndarray:
        """Return slot keys indexed by predictor, window and nibble.

        Each key encodes its full context. The last predictor uses the current word prefix.
        """
        preceding = windows >> np.uint64(8)
        in_word = np.ones(len(windows), bool)
        word_prefix = np.zeros_like(windows)
        for lag in range(max(self.orders)):
            byte = preceding & np.uint64(0xFF << 8 * lag)
            in_word &= byte != SPACE << 8 * lag
            word_prefix |= byte * in_word
        contexts = np.stack(
            [*(preceding & _low_byte_mask(order) for order in self.orders), word_prefix]
        )
        high_slots = (
            contexts.view(np.int64) << 8
            | _SLOTS_PER_CONTEXT * np.arange(len(contexts))[:, None]
        )
        return np.stack(
            [high_slots, high_slots + 1 + (_get_target_byte(windows) >> 4)], axis=2
        )


class Lookup(NamedTuple):
    """A lookup table of sorted ``keys`` and their ``values``. A trailing zero entry is the default for missing keys.

    ``guesses`` holds the index of the most frequent key in each hash bucket. A miss falls back to binary search.
    """

    keys: np.ndarray
    values: np.ndarray
    guesses: np.ndarray

    @classmethod
    def of(
        cls, keys: np.ndarray, values: np.ndarray, frequencies: np.ndarray
    ) -> "Lookup":
        key_order = np.argsort(keys)
        default_row = np.zeros((1, *values.shape[1:]), values.dtype)
        frequency_order = np.argsort(frequencies[key_order])
        hash_index = np.zeros(1 << _HASH_BITS, np.int32)
        hash_index[_fibonacci_hash(keys[key_order[frequency_order]])] = frequency_order
        return cls(
            np.append(keys[key_order], 0),
            np.concatenate([values[key_order], default_row]),
            hash_index,
        )

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Return the index of each key, or -1 if it is missing."""
        sorted_keys = self.keys[:-1]
        flat_keys = keys.ravel()
        indices = np.full(keys.size, -1)
        for start in range(0, keys.size if len(sorted_keys) else 0, _KEY_BATCH_SIZE):
            batch_keys = flat_keys[start : start + _KEY_BATCH_SIZE]
            batch_indices = self.guesses.take(_fibonacci_hash(batch_keys))
            misses = np.flatnonzero(sorted_keys.take(batch_indices) != batch_keys)
            candidates = np.searchsorted(sorted_keys, batch_keys[misses]).clip(
                max=len(sorted_keys) - 1
            )
            batch_indices[misses] = np.where(
                sorted_keys[candidates] == batch_keys[misses], candidates, -1
            )
            indices[start : start + _KEY_BATCH_SIZE] = batch_indices
        return indices.reshape(keys.shape)


class ContextCounts(NamedTuple):
    """The training ``windows`` with their frequencies ``n``, and the 16 nibble counts for each of their slots.

    The ``common`` slots are broadcast, which keeps hot keys out of the shuffle. The ``rare`` slots grow with the
    corpus, so they stay in a DataFrame and are joined.
    """

    contexts: ContextIndexer
    windows: DataFrame
    common: Broadcast
    rare: DataFrame

    def map_windows(
        self, windows: DataFrame, func: Callable, column_ddl: str
    ) -> DataFrame:
        """Add the column ``column_ddl`` to distinct ``windows``, computed by ``func(slot_counts, target_bytes)``."""
        contexts, common = self.contexts, self.common
        emit_slots = partial(_emit_rare_slots, contexts, common)
        matched_slots = map_batches(
            windows.select("window"), emit_slots, "window long, place int, slot long"
        ).join(self.rare, "slot")
        rare_counts = matched_slots.groupBy("window").agg(
            F.collect_list(F.struct("place", "counts")).alias("rare")
        )
        schema = StructType([*windows.schema, *StructType.fromDDL(column_ddl)])

        def append_column(batches: BatchIterator) -> BatchIterator:
            for batch in _slice_batches(batches):
                new_column = func(
                    _lookup_slot_counts(contexts, common.value, batch),
                    _get_target_byte(_get_windows(batch)),
                )
                yield pa.record_batch(
                    [*batch.select(schema.names[:-1]).columns, new_column],
                    names=schema.names,
                )

        return map_batches(
            windows.join(rare_counts, "window", "left"), append_column, schema
        )


class Mixer:
    """The gated mixing weights and the calibration map.

    Input predictions come from ``_predict_node_log_odds`` and are indexed by predictor, byte and bit.
    """

    def __init__(self, n_inputs: int):
        self.weights = np.full(
            (n_inputs, 8 * 4**_GATING_INPUTS), 1 / n_inputs, np.float32
        )
        self.corrections = np.zeros(256 * _CALIBRATION_STEPS, np.float32)

    def bits(self, predictions: np.ndarray, byte: np.ndarray) -> np.ndarray:
        """Return the cost (log loss) of each byte in bits."""
        *_, mixed_log_odds, calibration_bin = self._mix(predictions, byte)
        error_log_odds = (mixed_log_odds + self.corrections[calibration_bin]) * (
            1 - 2 * _BITS.astype(np.float32)
        )[byte]
        return (
            np.maximum(error_log_odds, 0) + np.log1p(np.exp(-abs(error_log_odds)))
        ).sum(axis=1, dtype=float) / np.log(2)

    def learn(
        self,
        predictions: np.ndarray,
        byte: np.ndarray,
        sample_weights: np.ndarray,
        learning_rate: float = 0.1,
    ) -> np.ndarray:
        """Train the mixing weights and the calibration map with one pass of mini-batch AdaGrad.

        Bytes are weighted by ``sample_weights``. Returns the summed squared gradients of the mixing weights, followed
        by those of the calibration map.
        """
        weight_accumulators = np.ones(self.weights.shape)
        calibration_accumulator = np.ones(self.corrections.shape)
        for start in range(0, len(byte), _BYTES_PER_UPDATE):
            batch = slice(start, start + _BYTES_PER_UPDATE)
            inputs, gate, mixed_log_odds, calibration_bin = self._mix(
                predictions[:, batch], byte[batch]
            )
            error = (_BITS[byte[batch]] - _sigmoid(mixed_log_odds)) * sample_weights[
                batch, None
            ]
            calibrated_error = (
                _BITS[byte[batch]]
                - _sigmoid(mixed_log_odds + self.corrections[calibration_bin])
            ) * sample_weights[batch, None]
            for weights, accumulator, gradient in zip(
                self.weights, weight_accumulators, inputs * error
            ):
                _apply_adagrad_step(weights, accumulator, gate, gradient, learning_rate)
            _apply_adagrad_step(
                self.corrections,
                calibration_accumulator,
                calibration_bin,
                calibrated_error,
                learning_rate,
            )
        return np.append(weight_accumulators, calibration_accumulator) - 1

    def _mix(self, predictions: np.ndarray, byte: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return the input log odds, the gate index, the mixed log odds and their calibration bin."""
        gate = np.arange(8, dtype=np.int16)
        for prediction in predictions[-_GATING_INPUTS:]:
            gate = gate << 2 | prediction & 3
        inputs, gate = (predictions & ~3) * np.float32(
            1 / _LOG_ODDS_SCALE
        ), gate.astype(np.intp)
        mixed_log_odds = sum(
            weights[gate] * log_odds for weights, log_odds in zip(self.weights, inputs)
        )
        log_odds_bin = np.clip(
            mixed_log_odds + _CALIBRATION_STEPS // 2, 0, _CALIBRATION_STEPS - 1
        ).astype(np.intp)
        return (
            inputs,
            gate,
            mixed_log_odds,
            (_BIT_PREFIXES * _CALIBRATION_STEPS)[byte] + log_odds_bin,
        )


@dataclass(frozen=True)
class MixingModel:
    """A fitted model. ``score`` and ``bits`` take in-memory input and run a Spark job per call."""

    contexts: ContextIndexer
    table: ContextCounts
    mixer: Mixer

    def costs(self, windows: DataFrame) -> DataFrame:
        """Add a ``bits`` column to distinct ``windows`` with the cost of each target byte."""
        return self.table.map_windows(
            windows, partial(_compute_bit_cost, self.mixer), "bits double"
        )

    def score(self, tokens: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
        """Return the number of modelled bytes in each text and their total cost in bits."""
        windows = self.contexts.windows(tokens)
        return windows.lengths, np.add.reduceat(
            self.bits(windows.values), windows.offsets[:-1]
        )

    def bits(self, windows: np.ndarray) -> np.ndarray:
        """Return the cost of each window's target byte. Duplicate windows are scored once."""
        distinct_windows, inverse_indices = np.unique(
            windows.view(np.int64), return_inverse=True
        )
        windows_df = self.table.windows.sparkSession.createDataFrame(
            pa.table({"window": distinct_windows})
        )
        return (
            self.costs(windows_df)
            .toArrow()
            .sort_by("window")["bits"]
            .to_numpy()[inverse_indices]
        )


class WindowCosts(NamedTuple):
    """The cost in ``bits`` of every window in a corpus. ``common`` windows are broadcast; ``rare`` ones are joined."""

    common: Broadcast
    rare: DataFrame


def fit_mixing_model(
    training_docs: DataFrame,
    orders: Sequence[int] = ORDERS,
    common_slots: int = MAX_BROADCAST_SLOTS,
    examples_per_shard: int = EXAMPLES_PER_SHARD,
) -> MixingModel:
    """Fit a model on every byte of the ``text`` column of ``training_docs``.

    The contexts are the last ``orders`` bytes and the current word prefix, and their counts never collide. At most
    ``common_slots`` of the most frequent slots are broadcast; this does not affect the results. The mixer is trained
    in as many shards of about ``examples_per_shard`` examples as the corpus needs. Training uses leave-one-out counts,
    since the mixer would otherwise overfit to contexts that occur only at the byte being predicted.
    """
    if not orders or not 0 <= min(orders) <= max(orders) <= _MAX_ORDER:
        raise ValueError(f"orders must be from 0 to {_MAX_ORDER}, not {orders}")
    contexts = ContextIndexer(tuple(sorted(set(orders))))
    context_counts = _count_contexts(training_docs, contexts, common_slots)
    return MixingModel(
        contexts, context_counts, _fit_mixer(context_counts, examples_per_shard)
    )


def compute_window_costs(
    model: MixingModel,
    unseen_docs: DataFrame,
    max_broadcast_windows: int = MAX_BROADCAST_WINDOWS,
) -> WindowCosts:
    """Score each distinct window of the training texts and ``unseen_docs`` once.

    At most ``max_broadcast_windows`` of the most frequent windows are broadcast.
    """
    windows = _merge_window_counts(
        model.table.windows.unionByName(_count_windows(unseen_docs, model.contexts))
    )
    common, rare = _split_by_frequency(
        materialise(model.costs(windows)), max_broadcast_windows
    )
    lookup = Lookup.of(
        common["window"].to_numpy(), common["bits"].to_numpy(), common["n"].to_numpy()
    )
    return WindowCosts(unseen_docs.sparkSession.sparkContext.broadcast(lookup), rare)


def score_common_windows(
    contexts: ContextIndexer, common: Lookup, tokens: pa.ListArray
) -> list:
    """Return the ``BATCH_COLUMNS`` of each text: modelled byte count, cost of common windows, and rare windows."""
    windows, offsets = contexts.windows(tokens)
    lookup_indices = common.find(windows.view(np.int64))
    rare_positions = np.flatnonzero(lookup_indices < 0)
    rare_windows = Ragged(
        windows[rare_positions].view(np.int64), np.searchsorted(rare_positions, offsets)
    ).to_lists()
    return [
        np.diff(offsets),
        np.add.reduceat(common.values.take(lookup_indices), offsets[:-1]),
        rare_windows,
    ]


def finalise_scores(partial_scores: DataFrame, costs: WindowCosts) -> DataFrame:
    """Join the costs of the rare windows and reduce ``BATCH_COLUMNS`` to ``n_bytes`` and ``bits``."""
    indexed_scores = materialise(
        partial_scores.withColumn("row", F.monotonically_increasing_id())
    )
    rare_costs = indexed_scores.select(
        "row", F.explode("rare_windows").alias("window")
    ).join(costs.rare, "window")
    rare_totals = rare_costs.groupBy("row").agg(F.sum("bits").alias("rare_bits"))
    total_bits = F.col("common_bits") + F.coalesce("rare_bits", F.lit(0.0))
    passthrough_columns = partial_scores.drop("common_bits", "rare_windows").columns
    return (
        indexed_scores.drop("rare_windows")
        .join(rare_totals, "row", "left")
        .select(*passthrough_columns, total_bits.alias("bits"))
    )


def _count_windows(docs: DataFrame, contexts: ContextIndexer) -> DataFrame:
    """Return partial counts ``n`` per ``window``, pre-aggregated over several batches within each task."""

    def merge_counts(
        partial_counts: list[tuple[np.ndarray, np.ndarray]],
    ) -> pa.RecordBatch:
        windows, counts = map(np.concatenate, zip(*partial_counts))
        order = np.argsort(windows, kind="stable")
        group_starts = np.flatnonzero(np.append(True, np.diff(windows[order]) != 0))
        return pa.record_batch(
            {
                "window": windows[order[group_starts]],
                "n": np.add.reduceat(counts[order], group_starts),
            }
        )

    def count_partition(batches: BatchIterator) -> BatchIterator:
        buffer = []
        for batch in slice_text_batches(batches):
            buffer.append(
                np.unique(
                    contexts.windows(tokenize(batch["text"])).values.view(np.int64),
                    return_counts=True,
                )
            )
            if sum(len(counts) for _, counts in buffer) >= _COUNT_BUFFER_SIZE:
                yield merge_counts(buffer)
                buffer = []
        if buffer:
            yield merge_counts(buffer)

    return map_batches(docs.select("text"), count_partition, "window long, n long")


def _merge_window_counts(partial_counts: DataFrame) -> DataFrame:
    return materialise(partial_counts.groupBy("window").agg(F.sum("n").alias("n")))


def _count_contexts(
    training_docs: DataFrame, contexts: ContextIndexer, common_slots: int
) -> ContextCounts:
    windows = _merge_window_counts(_count_windows(training_docs, contexts))
    nibble_counts = map_batches(
        windows,
        partial(_emit_nibble_counts, contexts),
        "slot long, nibble byte, n long",
    )
    counts = F.array(
        *(
            F.sum(F.when(F.col("nibble") == nibble, F.col("n")).otherwise(0))
            for nibble in range(16)
        )
    )
    slot_counts = nibble_counts.groupBy("slot").agg(
        counts.cast("array<float>").alias("counts"), F.sum("n").alias("n")
    )
    common, rare = _split_by_frequency(materialise(slot_counts), common_slots)
    common_counts = pc.list_flatten(common["counts"]).to_numpy().reshape(-1, 16)
    lookup = Lookup.of(common["slot"].to_numpy(), common_counts, common["n"].to_numpy())
    return ContextCounts(
        contexts,
        windows,
        training_docs.sparkSession.sparkContext.broadcast(lookup),
        rare,
    )


def _split_by_frequency(df: DataFrame, limit: int) -> tuple[pa.Table, DataFrame]:
    """Collect at most ``limit`` rows with the highest ``n`` to the driver, and return the rest as a DataFrame."""
    frequency_bin = F.floor(4 * F.log2("n"))
    histogram = sorted(df.groupBy(frequency_bin).count().collect(), reverse=True)
    bins, bin_sizes = np.array(histogram, np.int64).reshape(-1, 2).T
    is_common = frequency_bin > int(bins[np.cumsum(bin_sizes) > limit].max(initial=-1))
    return df.filter(is_common).toArrow(), df.filter(~is_common)


def _emit_nibble_counts(
    contexts: ContextIndexer, batches: BatchIterator
) -> BatchIterator:
    for batch in _slice_batches(batches):
        windows = _get_windows(batch)
        columns = (
            contexts.slots(windows),
            _split_nibbles(_get_target_byte(windows)).astype(np.int8),
            batch["n"].to_numpy()[:, None],
        )
        yield pa.record_batch(
            [column.ravel() for column in np.broadcast_arrays(*columns)],
            ["slot", "nibble", "n"],
        )


def _emit_rare_slots(
    contexts: ContextIndexer, common: Broadcast, batches: BatchIterator
) -> BatchIterator:
    for batch in _slice_batches(batches):
        slots = contexts.slots(_get_windows(batch))
        predictor, row, nibble = missing = np.nonzero(common.value.find(slots) < 0)
        slot_positions = (2 * predictor + nibble).astype(np.int32)
        yield pa.record_batch(
            {
                "window": batch["window"].take(row),
                "place": slot_positions,
                "slot": slots[missing],
            }
        )


def _lookup_slot_counts(
    contexts: ContextIndexer, common: Lookup, batch: pa.RecordBatch
) -> np.ndarray:
    """Return each slot's 16 counts, indexed by predictor, window and nibble. Slots unseen in training get zeros."""
    counts = common.values[common.find(contexts.slots(_get_windows(batch)))]
    row_indices = np.repeat(
        np.arange(batch.num_rows), batch["rare"].value_lengths().fill_null(0).to_numpy()
    )
    slot_positions, rare_counts = batch["rare"].flatten().flatten()
    predictor, nibble = np.divmod(slot_positions.to_numpy(), 2)
    counts[predictor, row_indices, nibble] = (
        rare_counts.flatten().to_numpy().reshape(-1, 16)
    )
    return counts


def _fit_mixer(context_counts: ContextCounts, examples_per_shard: int) -> Mixer:
    """Train one mixer per shard and average their parameters.

    Each parameter is weighted by the shard's summed squared gradients for it, so a rarely used gate is not diluted by
    shards that never updated it.
    """
    n_inputs = len(context_counts.contexts.orders) + 1

    def train_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by([("lot", "ascending"), ("window", "ascending")])
        shard_mixer = Mixer(n_inputs)
        squared_gradients = shard_mixer.learn(
            _unpack_predictions(shard),
            _get_target_byte(_get_windows(shard)),
            shard["times"].to_numpy(),
        )
        updated_indices = np.flatnonzero(squared_gradients)
        params = np.append(shard_mixer.weights, shard_mixer.corrections)
        return pa.table(
            {
                "place": updated_indices,
                "value": params[updated_indices],
                "evidence": squared_gradients[updated_indices],
            }
        )

    shards = _build_mixer_examples(context_counts, examples_per_shard).groupBy("shard")
    shard_params = shards.applyInArrow(
        train_shard, "place long, value float, evidence double"
    )
    weighted_mean = F.sum(F.col("value") * F.col("evidence")) / F.sum("evidence")
    averaged_params = (
        shard_params.groupBy("place").agg(weighted_mean.alias("value")).toArrow()
    )
    mixer = Mixer(n_inputs)
    params = np.append(mixer.weights, mixer.corrections)
    params[averaged_params["place"].to_numpy()] = averaged_params["value"].to_numpy()
    mixer.weights, mixer.corrections = (
        params[: mixer.weights.size].reshape(n_inputs, -1),
        params[mixer.weights.size :],
    )
    return mixer


def _build_mixer_examples(
    context_counts: ContextCounts, examples_per_shard: int
) -> DataFrame:
    """Build weighted examples from all training bytes, hash-partitioned into shards with a deterministic sort key.

    An example represents ``times`` identical windows. A frequent window is split into examples weighted at most the
    mean frequency, so that it appears throughout every shard.
    """
    n_distinct, n_total = context_counts.windows.agg(
        F.count("*"), F.coalesce(F.sum("n"), F.lit(0))
    ).first()
    n_splits = F.ceil(
        F.col("n") / max(n_total / max(n_distinct, examples_per_shard), 1)
    )
    n_examples = context_counts.windows.agg(F.sum(n_splits)).first()[0] or 0
    predictions = context_counts.map_windows(
        context_counts.windows, _predict_leave_one_out, "predictions binary"
    )
    examples = predictions.withColumn("part", F.explode(F.sequence(F.lit(1), n_splits)))
    shuffle_key = F.xxhash64("window", "part")
    sample_weight = F.col("n") / n_splits
    shard_id = F.pmod(shuffle_key, F.lit(n_examples // examples_per_shard + 1))
    return examples.select(
        "window",
        "predictions",
        sample_weight.alias("times"),
        shuffle_key.alias("lot"),
        shard_id.alias("shard"),
    )


def _predict_node_log_odds(slot_counts: np.ndarray) -> np.ndarray:
    """Convert 16 nibble counts to each tree node's fixed-point log odds of a 1, with confidence in the low two bits."""
    level_counts, predictions = slot_counts.T, np.zeros(
        (16, len(slot_counts)), np.int16
    )
    for first_node in (8, 4, 2, 1):
        zeros = level_counts[0::2]
        ones = level_counts[1::2]
        level_counts = zeros + ones
        log_odds = np.rint(
            np.log((ones + _PRIOR_COUNT) / (zeros + _PRIOR_COUNT)).clip(-16, 16)
            * (_LOG_ODDS_SCALE // 4)
        )
        confidence = sum(
            (level_counts >= threshold).view(np.int8)
            for threshold in _CONFIDENCE_THRESHOLDS
        )
        predictions[first_node : 2 * first_node] = 4 * log_odds + confidence
    return predictions.T


def _predict_bits(counts: np.ndarray, byte: np.ndarray) -> np.ndarray:
    predictions = _predict_node_log_odds(counts.reshape(-1, 16)).reshape(counts.shape)
    return np.take_along_axis(
        predictions, _NIBBLE_TREE_NODES[byte][None], axis=3
    ).reshape(len(counts), -1, 8)


def _predict_leave_one_out(counts: np.ndarray, byte: np.ndarray) -> pa.Array:
    """Predict each window with one of its occurrences removed from the counts, packed for ``_unpack_predictions``."""
    leave_one_out_counts = np.maximum(
        counts - (_split_nibbles(byte)[..., None] == np.arange(16)), 0
    )
    window_predictions = _predict_bits(leave_one_out_counts, byte).swapaxes(0, 1)
    return (
        Ragged(window_predictions.ravel(), np.arange(len(byte) + 1) * 8 * len(counts))
        .to_binary()
        .cast(pa.binary())
    )


def _unpack_predictions(table: pa.Table) -> np.ndarray:
    packed = Ragged.of_bytes(table["predictions"].combine_chunks()).values
    return packed.view(np.int16).reshape(table.num_rows, -1, 8).swapaxes(0, 1)


def _compute_bit_cost(mixer: Mixer, counts: np.ndarray, byte: np.ndarray) -> np.ndarray:
    return mixer.bits(_predict_bits(counts, byte), byte)


def _apply_adagrad_step(
    params: np.ndarray,
    accumulator: np.ndarray,
    indices: np.ndarray,
    gradient: np.ndarray,
    learning_rate: float,
) -> None:
    accumulator += np.bincount(
        indices.ravel(), np.square(gradient).ravel(), len(params)
    )
    params += learning_rate * np.clip(
        np.bincount(indices.ravel(), gradient.ravel(), len(params))
        / np.sqrt(accumulator),
        -1,
        1,
    )


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def _get_target_byte(windows: np.ndarray) -> np.ndarray:
    return (windows & np.uint64(0xFF)).view(np.int64)


def _fibonacci_hash(keys: np.ndarray) -> np.ndarray:
    return (
        keys.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        >> np.uint64(64 - _HASH_BITS)
    ).view(np.int64)


def _split_nibbles(byte: np.ndarray) -> np.ndarray:
    return np.stack(np.divmod(byte, 16), axis=1)


def _get_windows(batch: pa.RecordBatch | pa.Table) -> np.ndarray:
    return batch["window"].to_numpy().view(np.uint64)


def _low_byte_mask(n_bytes: int) -> np.uint64:
    return np.uint64((1 << 8 * n_bytes) - 1)


def _slice_batches(batches: BatchIterator) -> BatchIterator:
    return (
        batch.slice(start, _WINDOW_BATCH_SIZE)
        for batch in batches
        for start in range(0, len(batch), _WINDOW_BATCH_SIZE)
    )
