"""Skew-aware windows and joins by key.

Spark sends all rows of a window partition to one task, and its skew handling does not apply to windows
or joins against an aggregate. ``KeyGroups`` detects hot keys up front. Non-hot keys use a plain window
or join, which costs a single shuffle; hot keys are sliced or salted. Results are the same
either way::

    tasks = KeyGroups.measure(["job_id", "task_index"], events)
    numbered = tasks.scan(events, ["time_us"], seq=running_count(), before=previous("time_us"))
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field, replace
from functools import lru_cache, wraps

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tracemill.operators.running import RunningColumn
from tracemill.operators.slices import scan_in_slices, scan_unsliced
from tracemill.scratch import materialise, get_scratch_root
from tracemill.session import run_concurrently, get_shuffle_partitions

HOT_KEY_ROWS_CONF = "spark.tracemill.hotKeyRows"

_DEFAULT_HOT_KEY_ROWS = 250_000
_HOT_KEY_PARTITIONS = 2
_SAMPLES_PER_HOT_KEY = 200
_SLICES_PER_HOT_KEY = 4
_MAX_SALTS = 1024
# Tables smaller than this times the hot-key threshold (8 MB by default) fit in one task and are not sampled.
_STORED_ROW_BYTES = 32
_SAMPLE_CACHE_SIZE = 256


@dataclass(frozen=True)
class KeyGroups:
    """A grouping by ``keys``, with the hashes of its hot keys in ``hot``."""

    keys: tuple[str, ...]
    hot: frozenset[int]
    subkeys: tuple[str, ...] = ()
    only_hot_rows: bool = False

    @classmethod
    def measure(cls, keys: Sequence[str], *tables: DataFrame) -> "KeyGroups":
        """Detect hot keys in the stored source tables of later operations, reading only ``keys``.

        A key is hot if it has over ``spark.tracemill.hotKeyRows`` rows and would fill two average
        shuffle partitions. Empty ``keys`` puts all rows in one group. Splitting hot keys needs the shared
        scratch directory, so it is required here at any data size, not only once a key becomes hot.
        """
        spark = tables[0].sparkSession
        get_scratch_root(spark)
        min_rows = _get_hot_key_threshold(spark)
        large_tables = [
            table
            for table in tables
            if _estimate_size_bytes(table) > min_rows * _STORED_ROW_BYTES
        ]
        hot_key_sets = run_concurrently(
            spark, lambda table: _get_hot_keys(table, keys, min_rows), large_tables
        )
        return cls(tuple(keys), frozenset().union(*hot_key_sets))

    @property
    def columns(self) -> list[str]:
        return [*self.keys, *self.subkeys]

    def within(self, *subkeys: str) -> "KeyGroups":
        """Return these groups subdivided by ``subkeys``."""
        return replace(self, subkeys=self.subkeys + subkeys)

    def refined(self, subkeys: Sequence[str], *tables: DataFrame) -> "KeyGroups":
        """Like ``within``, but detect hot keys again, since the finer groups may no longer be skewed."""
        return (
            self.measure([*self.columns, *subkeys], *tables)
            if self.hot
            else self.within(*subkeys)
        )

    def colocate(self, df: DataFrame) -> DataFrame:
        """Repartition by key once for all downstream aggregations and windows, unless there are hot keys.

        Use this for aggregations that barely reduce their input, such as dropping a few duplicates, where
        map-side aggregation would only add a second shuffle. With hot keys they still aggregate map-side first.
        """
        return df.repartition(*self.keys) if self.keys and not self.hot else df

    def scan(
        self, df: DataFrame, order: Sequence[Column | str], **columns: RunningColumn
    ) -> DataFrame:
        """Add running columns over each group's rows in ascending ``order``, nulls first.

        As in any window, the order of tied rows is non-deterministic.
        """
        if not self.hot:
            return scan_unsliced(df, self.columns, order, columns)
        rows_per_slice = max(
            _get_hot_key_threshold(df.sparkSession) // _SLICES_PER_HOT_KEY, 1
        )
        hot_result = scan_in_slices(
            df.filter(self.is_hot()), self.columns, order, columns, rows_per_slice
        )
        return scan_unsliced(
            df.filter(~self.is_hot()), self.columns, order, columns
        ).unionByName(hot_result)

    def totals(self, df: DataFrame, **aggregates: Column) -> DataFrame:
        """Add per-key aggregates to every row, ignoring subkeys."""
        window_exprs = {
            name: expr.over(Window.partitionBy(*self.keys))
            for name, expr in aggregates.items()
        }
        if not self.hot:
            return df.withColumns(window_exprs)
        df = materialise(df)
        hot_df = df.filter(self.is_hot())
        totals = hot_df.groupBy(*self.keys).agg(
            *(expr.alias(name) for name, expr in aggregates.items())
        )
        # Safe to broadcast: there is one row per hot key, and fewer hot keys than shuffle partitions.
        hot_result = hot_df.drop(*aggregates).join(F.broadcast(totals), list(self.keys))
        return (
            df.filter(~self.is_hot()).withColumns(window_exprs).unionByName(hot_result)
        )

    def join(self, df: DataFrame, lookup: DataFrame, how: str = "inner") -> DataFrame:
        """Join on the group columns; ``how`` must be an inner or any left join.

        Rows with a hot key are salted by a hash of their content, and the matching ``lookup`` rows are
        replicated once per salt. Both sides are then plain shuffles, so Spark's own skew handling
        can split any remaining skew caused by identical rows.
        """
        if not self.hot:
            return df.join(lookup, self.columns, how)
        num_salts = F.when(
            self.is_hot(), min(get_shuffle_partitions(df.sparkSession), _MAX_SALTS)
        ).otherwise(1)
        # Salts must be deterministic across task retries, and a recomputed double may differ in its last bit.
        hash_cols = [name for name, dtype in df.dtypes if "double" not in dtype]
        salted = df.withColumn(
            "_salt", F.pmod(_hash_keys(hash_cols), num_salts).cast("int")
        )
        replicated = lookup.withColumn(
            "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
        )
        return salted.join(replicated, [*self.columns, "_salt"], how).drop("_salt")

    def is_hot(self) -> Column:
        return (
            F.lit(True) if self.only_hot_rows else _hash_keys(self.keys).isin(*self.hot)
        )


def key_by_key(transformation: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a function of ``(groups, frames...)`` whose result for a key depends only on that key's rows.

    If there are hot keys, the function runs once for them and once for the rest. Non-hot keys then
    keep the same query plan at every step as they would have without skew.
    """

    @wraps(transformation)
    def wrapper(groups: KeyGroups, *args, **kwargs) -> DataFrame:
        def apply_to_subset(predicate: Column, subset_groups: KeyGroups) -> DataFrame:
            filtered_args = (
                arg.filter(predicate) if isinstance(arg, DataFrame) else arg
                for arg in args
            )
            return transformation(subset_groups, *filtered_args, **kwargs)

        if not groups.hot or groups.only_hot_rows:
            return transformation(groups, *args, **kwargs)
        non_hot_result = apply_to_subset(
            ~groups.is_hot(), replace(groups, hot=frozenset())
        )
        return non_hot_result.unionByName(
            apply_to_subset(groups.is_hot(), replace(groups, only_hot_rows=True))
        )

    return wrapper


def _get_hot_key_threshold(spark: SparkSession) -> int:
    return int(spark.conf.get(HOT_KEY_ROWS_CONF, str(_DEFAULT_HOT_KEY_ROWS)))


def _hash_keys(columns: Sequence[str]) -> Column:
    return F.xxhash64(F.lit(0), *columns)


@dataclass(frozen=True)
class _HotKeyCacheKey:
    """Cache key for a set of columns of a stored table. A stale hit can affect performance, but never results."""

    rows: DataFrame = field(compare=False)
    plan_hash: int
    stored_bytes: int


def _get_hot_keys(
    table: DataFrame, keys: Sequence[str], min_rows: int
) -> frozenset[int]:
    """Return the hot-key hashes. They are cached across the jobs of a run, so a table is sampled once per key set."""
    keys_df = table.select(*keys).dropna() if keys else table.select()
    cache_key = _HotKeyCacheKey(
        keys_df, keys_df.semanticHash(), _estimate_size_bytes(table)
    )
    return _sample_hot_keys(
        cache_key, min_rows, get_shuffle_partitions(table.sparkSession)
    )


@lru_cache(_SAMPLE_CACHE_SIZE)
def _sample_hot_keys(
    columns: _HotKeyCacheKey, min_rows: int, partitions: int
) -> frozenset[int]:
    """Detect hot keys from a sample. There are fewer of them than shuffle partitions, regardless of table size."""
    fraction = min(1.0, _SAMPLES_PER_HOT_KEY / min_rows)
    key_counts = (
        columns.rows.sample(fraction=fraction, seed=1)
        .rollup(_hash_keys(columns.rows.columns).alias("key"))
        .count()
    )
    top_counts = (
        key_counts.filter(F.col("count") > min_rows * fraction)
        .orderBy(F.desc("count"))
        .take(partitions + 1)
    )
    counts_by_key = dict(top_counts)
    total = counts_by_key.pop(None, 0)
    return frozenset(
        key
        for key, count in counts_by_key.items()
        if count * partitions >= _HOT_KEY_PARTITIONS * total
    )


def _estimate_size_bytes(table: DataFrame) -> int:
    """Return the optimiser's size estimate, which Spark uses for broadcast decisions. Does not trigger a job."""
    return int(table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
