"""End-to-end pipeline from raw CSV shards to the stored results of the eight standard analyses."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from tracemill.ingest.bulk import load_warehouse
from tracemill.plans import capacity, classes, pressure, recovery, requests, spread
from tracemill.plans.analysis import Analysis
from tracemill.scratch import new_scratch_path
from tracemill.session import run_concurrently
from tracemill.sources.logs import DataRoot

STANDARD_ANALYSES = (
    capacity.CPU_DISTRIBUTION,
    capacity.POWER_LOST,
    classes.CLASS_DISTRIBUTION,
    classes.EVICTION_PROBABILITY,
    spread.JOB_SPREAD,
    requests.USAGE_PER_REQUEST,
    pressure.EVICTIONS_BY_UTILISATION,
    recovery.FAILURE_RECOVERY,
)
VARIANTS = (
    capacity.POWER_LOST_AS_WRITTEN,
    classes.CLASS_DISTRIBUTION_AS_WRITTEN,
    classes.EVICTION_PROBABILITY_AS_WRITTEN,
    spread.JOB_SPREAD_AS_WRITTEN,
    requests.USAGE_PER_REQUEST_ROUNDED,
    requests.USAGE_PER_REQUEST_EXACT,
    pressure.EVICTIONS_BY_UTILISATION_AS_WRITTEN,
    recovery.FAILURE_RECOVERY_AS_WRITTEN,
)
ANALYSES = {analysis.name: analysis for analysis in STANDARD_ANALYSES + VARIANTS}

# The key columns of the results. Each result has at most one label and one numeric key.
_LABEL_COLUMNS = ("entity", "resource")
_NUMERIC_KEYS = ("cpus", "scheduling_class", "machines", "requested", "utilisation")


def run_all_analyses(
    spark: SparkSession,
    data_root: DataRoot,
    result_root: str | None = None,
    analyses: Sequence[str] | None = None,
    warehouse_root: str | None = None,
    catalog_file: str | None = None,
) -> DataFrame:
    """Ingest the raw shards, run the analyses and return the stored results in long format.

    ``analyses`` selects analyses by name and defaults to the standard eight. Only the required logs are
    loaded, and malformed lines are quarantined in the warehouse. Each result is replaced atomically, so
    an interrupted run is safe to retry. ``catalog_file`` is the path to a CSV file of log schemas.
    """
    if analyses is not None and not (analyses and set(analyses) <= set(ANALYSES)):
        raise ValueError(f"choose analyses among {', '.join(ANALYSES)}")
    selected_analyses = (
        STANDARD_ANALYSES if analyses is None else {ANALYSES[name] for name in analyses}
    )
    required_logs = sorted(
        {log_name for analysis in selected_analyses for log_name in analysis.logs}
    )
    warehouse = load_warehouse(
        spark, data_root, warehouse_root, required_logs, catalog_file=catalog_file
    )
    output_root = result_root or new_scratch_path(spark, "results")

    def run_analysis(analysis: Analysis) -> DataFrame:
        return _to_long_format(
            analysis.name, analysis.run(spark, warehouse.root, output_root)
        )

    return reduce(
        DataFrame.unionByName, run_concurrently(spark, run_analysis, selected_analyses)
    )


def _to_long_format(name: str, result: DataFrame) -> DataFrame:
    """Unpivot to one row per input row and non-key column, with the key columns as ``label`` and ``x``."""
    label_col = next(
        (column for column in result.columns if column in _LABEL_COLUMNS), "NULL"
    )
    x_col = next(
        (column for column in result.columns if column in _NUMERIC_KEYS), "NULL"
    )
    measures = ", ".join(
        f"'{column}', double({column})"
        for column in result.columns
        if column not in (label_col, x_col)
    )
    return result.selectExpr(
        f"'{name}' AS analysis",
        f"string({label_col}) AS label",
        f"double({x_col}) AS x",
        f"explode(map({measures})) AS (measure, amount)",
    )
