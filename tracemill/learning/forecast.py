"""Machine load forecasting."""

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from tracemill.functions.clock import has_finite_duration, period_index, period_start
from tracemill.functions.statistics import sum_where, has_multiple_values
from tracemill.model.load import mean_window_load
from tracemill.schema import CPU, FIVE_MINUTES
from tracemill.scratch import materialise
from tracemill.sources.logs import DataRoot, read_log

_RIDGE_PENALTY = 1e-6
_MAX_MACHINE_CAPACITY = 1.0


def learn_machine_load_forecast(spark: SparkSession, data_root: DataRoot) -> DataFrame:
    """Forecast each machine's CPU load five minutes ahead, holding out the last quarter of the time range.

    A single linear model is trained for all machines. It predicts the change in load from the previous window,
    based on how that window's load differs from the load still running at its end and from recent averages.
    """
    examples = materialise(
        _examples(_aggregate_window_loads(read_log(spark, data_root, "task_usage")))
    )
    min_window_no, max_window_no = examples.agg(
        F.min("window_no"), F.max("window_no")
    ).first()
    is_held_out = (F.col("window_no") - F.lit(min_window_no)) * 4 >= (
        F.lit(max_window_no) - F.lit(min_window_no)
    ) * 3
    examples = examples.withColumns(
        {"held_out": is_held_out, "features": array_to_vector("pulls")}
    )

    training = examples.filter(~F.col("held_out"))
    if training.agg(has_multiple_values("change")).first()[0]:
        regression = LinearRegression(
            labelCol="change",
            weightCol="weight",
            solver="normal",
            regParam=_RIDGE_PENALTY,
        )
        scored = regression.fit(training).transform(examples)
    else:
        scored = examples.withColumn("prediction", F.lit(0.0))
    return scored.select(
        "machine_id",
        (F.col("window_no") * FIVE_MINUTES).alias("window_start_us"),
        "held_out",
        "cpu_load",
        F.greatest(F.col("last_load") + F.col("prediction"), F.lit(0.0)).alias(
            "forecast"
        ),
    )


def _aggregate_window_loads(task_usage: DataFrame) -> DataFrame:
    """Compute ``cpu_load`` per machine and window, and the CPU rate of tasks still ``running`` at the window's end."""
    reaches_window_end = (
        F.col("end_us") - period_start("start_us", FIVE_MINUTES) >= FIVE_MINUTES
    )
    return (
        task_usage.filter(has_finite_duration() & F.col(CPU.usage).isNotNull())
        .groupBy(
            "machine_id", period_index("start_us", FIVE_MINUTES).alias("window_no")
        )
        .agg(
            mean_window_load(CPU.usage).alias("cpu_load"),
            sum_where(reaches_window_end, CPU.usage).alias("running"),
        )
    )


def _examples(loads: DataFrame) -> DataFrame:
    """Build an example for each window that directly follows a measured one, with label ``change`` and features ``pulls``."""
    # Partition size is bounded: a machine has at most 288 windows per day, regardless of its raw row count.
    machine_window = Window.partitionBy("machine_id").orderBy("window_no")
    reference_loads = {
        "last_running": F.lag("running").over(machine_window),
        "steady_running": F.min("running").over(machine_window.rowsBetween(-2, -1)),
        "quarter_level": _trimmed_mean_load(machine_window.rowsBetween(-3, -1)),
        "hour_level": _trimmed_mean_load(machine_window.rowsBetween(-12, -1)),
    }
    lag_columns = {
        "last_load": F.lag("cpu_load").over(machine_window),
        "last_window_no": F.lag("window_no").over(machine_window),
    }
    windows = loads.withColumns(reference_loads | lag_columns).filter(
        F.col("last_window_no") == F.col("window_no") - 1
    )

    # A load above the maximum machine capacity indicates either many tasks whose spikes average out, or bad data.
    # Scale down its features and weight so that such a machine neither distorts the fit nor gets overcorrected forecasts.
    damping = F.greatest("hour_level", F.lit(_MAX_MACHINE_CAPACITY))
    return windows.select(
        "machine_id",
        "window_no",
        "cpu_load",
        "last_load",
        (F.col("cpu_load") - F.col("last_load")).alias("change"),
        F.array(
            [(F.col(name) - F.col("last_load")) / damping for name in reference_loads]
        ).alias("pulls"),
        F.pow(F.greatest(damping, "cpu_load", "last_load", *reference_loads), -2).alias(
            "weight"
        ),
    )


def _trimmed_mean_load(frame: WindowSpec) -> Column:
    """Return the frame's mean load excluding its minimum and maximum, or the minimum if it has fewer than three values."""
    total, max_load, min_load, count = (
        agg_func("cpu_load").over(frame) for agg_func in (F.sum, F.max, F.min, F.count)
    )
    return F.when(count > 2, (total - max_load - min_load) / (count - 2)).otherwise(
        min_load
    )
