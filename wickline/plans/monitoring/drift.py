"""Detect distribution drift between live prices and the archive that the models were trained on.

Each price column gets a two-sample Kolmogorov-Smirnov (KS) test at the 5% significance level (Smirnov, 1948).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wickline.domain import PRICES, SERIES_KEY
from wickline.functions.numbers import is_finite, parse_number
from wickline.operators.lookup import Lookup
from wickline.operators.scans import overall, running, with_window_aggregates
from wickline.session import checkpoint, resolve_output_folder
from wickline.sources.csv_files import publish_report
from wickline.sources.inputs import load_layer, require_columns

CRITICAL_COEFFICIENT = 1.358
RETRAIN_DRIFT_FRACTION = 0.5

_TEST_KEYS = [*SERIES_KEY, "column_name"]

# Slices are narrow enough to split a stablecoin's prices. Each group of slices spans a price range of about 0.25%.
_SLICES_PER_DOUBLING = 1 << 20
_SLICES_PER_GROUP = 1 << 12
_MIN_EXPONENT = -1075

# Series up to this many rows sort each price column in a single task. Larger series are partitioned into slices.
_ROWS_PER_TASK = 1 << 20

# A grid of 100 quantiles with a relative rank error of 1/2000 keeps the estimate within 0.011 of the exact statistic.
_GRID_POINTS = 100
_SKETCH_ACCURACY = 2_000


def _union_samples(reference: DataFrame, current: DataFrame) -> DataFrame:
    """Union both samples with an ``is_current`` flag, keeping only rows whose prices are all finite."""
    tagged_reference = reference.select(
        *SERIES_KEY, *PRICES, F.lit(False).alias("is_current")
    )
    return tagged_reference.union(
        current.select(*SERIES_KEY, *PRICES, F.lit(True))
    ).filter(is_finite(*PRICES))


def _unpivot_prices(rows: DataFrame) -> DataFrame:
    """Unpivot the four prices to ``column_name`` and ``value``. Unlike ``unpivot``, this lets Spark reuse a shuffle."""
    price_structs = [
        F.struct(F.lit(name).alias("column_name"), F.col(name).alias("value"))
        for name in PRICES
    ]
    return rows.select("*", F.inline(F.array(*price_structs))).drop(*PRICES)


def _value_slice(value: Column) -> Column:
    """Map a value to an order-preserving, log-scale slice id. Each slice spans about a millionth of the value."""
    magnitude = F.floor((F.log2(F.abs(value)) - _MIN_EXPONENT) * _SLICES_PER_DOUBLING)
    return F.when(value > 0, magnitude).when(value < 0, -magnitude).otherwise(0)


def _with_drift_flag(
    ks_results: DataFrame, statistic_col: str, min_distance: float
) -> DataFrame:
    n = F.col("n_reference").cast("double")
    m = F.col("n_current").cast("double")
    threshold = F.greatest(
        CRITICAL_COEFFICIENT * F.sqrt((n + m) / (n * m)), F.lit(min_distance)
    )
    return ks_results.withColumn("drifted", F.col(statistic_col) > threshold)


def compute_exact_drift(
    reference: DataFrame, current: DataFrame, min_distance: float = 0.0
) -> DataFrame:
    """Compute the exact KS statistic per series and price column, for series present in both samples.

    A typical series needs one shuffle. Only series too large for a single task incur the overhead of slicing.
    Large samples make tiny shifts significant, so drift also requires the statistic to exceed ``min_distance``.
    """
    samples = _union_samples(reference, current).withColumn(
        "series", F.xxhash64(*SERIES_KEY)
    )
    skewed_keys = checkpoint(
        samples.groupBy("series")
        .count()
        .filter(F.col("count") > _ROWS_PER_TASK)
        .drop("count")
    )
    if skewed_keys.isEmpty():
        ks_results = _compute_ks_statistics(_compute_cumulative_counts(samples))
    else:
        skewed_lookup = Lookup(skewed_keys, ["series"])
        regular, skewed = (
            skewed_lookup.join(samples, "close", how)
            for how in ("left_anti", "left_semi")
        )
        ks_results = _compute_ks_statistics(_compute_cumulative_counts(regular)).union(
            _compute_ks_statistics(_sliced_curves(skewed))
        )
    return _with_drift_flag(ks_results, "ks_statistic", min_distance)


def _compute_cumulative_counts(samples: DataFrame) -> DataFrame:
    """Compute both samples' sizes and inclusive cumulative counts at each value, per series and price column."""
    value_window = Window.partitionBy(*_TEST_KEYS).orderBy("value")
    is_current = F.col("is_current")
    cumulative_window = value_window.rangeBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_window = value_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    counts = {
        "reference_below": F.count_if(~is_current).over(cumulative_window),
        "current_below": F.count_if(is_current).over(cumulative_window),
        "n_reference": F.count_if(~is_current).over(full_window),
        "n_current": F.count_if(is_current).over(full_window),
    }
    return _unpivot_prices(samples).withColumns(counts)


def _sliced_curves(samples: DataFrame) -> DataFrame:
    """Like :func:`_compute_cumulative_counts`, for series of any size. Equal values are counted before the shuffle."""
    grouped = _unpivot_prices(samples).groupBy(*_TEST_KEYS, "value")
    current_count = F.count_if("is_current")
    counts = grouped.agg(
        (F.count("*") - current_count).alias("in_reference"),
        current_count.alias("in_current"),
    )
    return with_window_aggregates(
        counts,
        _TEST_KEYS,
        ["value"],
        _value_slice(F.col("value")),
        _SLICES_PER_GROUP,
        reference_below=running(F.sum, "in_reference"),
        current_below=running(F.sum, "in_current"),
        n_reference=overall(F.sum, "in_reference"),
        n_current=overall(F.sum, "in_current"),
    )


def _compute_ks_statistics(cumulative_counts: DataFrame) -> DataFrame:
    cdf_diff = F.abs(
        F.col("reference_below") / F.col("n_reference")
        - F.col("current_below") / F.col("n_current")
    )
    comparable = cumulative_counts.filter(
        (F.col("n_reference") > 0) & (F.col("n_current") > 0)
    )
    return comparable.groupBy(*_TEST_KEYS, "n_reference", "n_current").agg(
        F.max(cdf_diff).alias("ks_statistic")
    )


def estimate_drift(
    reference: DataFrame, current: DataFrame, min_distance: float = 0.0
) -> DataFrame:
    """Estimate the KS statistic from quantile sketches of the two samples. Only the sketches are shuffled."""
    grid = [point / _GRID_POINTS for point in range(1, _GRID_POINTS + 1)]
    quantiles = [
        F.percentile_approx(name, grid, _SKETCH_ACCURACY).alias(name) for name in PRICES
    ]
    sketches = (
        _union_samples(reference, current)
        .groupBy(*SERIES_KEY, "is_current")
        .agg(F.count("*").alias("n"), *quantiles)
    )
    is_current = F.col("is_current")
    rank_diff = F.sum(F.when(is_current, -1).otherwise(1)).over(
        Window.partitionBy(*_TEST_KEYS).orderBy("value")
    )
    ks_results = (
        _unpivot_prices(sketches)
        .withColumn("value", F.explode("value"))
        .withColumn("lead", rank_diff)
        .groupBy(*_TEST_KEYS)
        .agg(
            F.max(F.when(~is_current, F.col("n"))).alias("n_reference"),
            F.max(F.when(is_current, F.col("n"))).alias("n_current"),
            (F.max(F.abs("lead")) / _GRID_POINTS).alias("ks_estimate"),
        )
    )
    return _with_drift_flag(ks_results.dropna(), "ks_estimate", min_distance)


def summarize(ks_results: DataFrame) -> DataFrame:
    """Count the drifted price columns per series and flag the series that need retraining."""
    drift_share = F.count_if("drifted") / len(PRICES)
    return ks_results.groupBy(*SERIES_KEY).agg(
        F.count_if("drifted").cast("int").alias("drifted_columns"),
        drift_share.alias("drift_share"),
        F.max("ks_statistic").alias("max_statistic"),
        (drift_share >= RETRAIN_DRIFT_FRACTION).alias("retrain"),
    )


def read_sample(spark: SparkSession, location: str) -> DataFrame:
    """Read candles from CSV (e.g. the clean layer) or Parquet. Data without series columns is treated as one series."""
    csv_reader = spark.read.option("pathGlobFilter", "*.csv")
    df = (
        spark.read.parquet(location)
        if csv_reader.text(location).isEmpty()
        else csv_reader.csv(location, header=True)
    )
    require_columns(df, PRICES, location)
    dtypes = {name.lower(): dtype for name, dtype in df.dtypes}
    series_columns = [
        F.col(name).cast("string") if name in dtypes else F.lit("all")
        for name in SERIES_KEY
    ]
    price_columns = [
        parse_number(name) if dtypes[name] == "string" else F.col(name).cast("double")
        for name in PRICES
    ]
    return df.select(*series_columns, *price_columns).toDF(*SERIES_KEY, *PRICES)


def _load_layers(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return load_layer(spark, data_dir, "archive"), load_layer(spark, data_dir, "live")


def drift_report(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    reference: str | None = None,
    current: str | None = None,
    min_distance: float = 0.0,
) -> DataFrame:
    """Test every price column of every series for drift and write the report.

    The samples default to the archive and live layers; set ``reference`` or ``current`` to read from other paths.
    """
    reference_df = (
        read_sample(spark, reference)
        if reference
        else load_layer(spark, data_dir, "archive")
    )
    current_df = (
        read_sample(spark, current) if current else load_layer(spark, data_dir, "live")
    )
    return publish_report(
        compute_exact_drift(reference_df, current_df, min_distance),
        f"{resolve_output_folder(spark, out_dir)}/drift_report",
    )


def drift_summary(
    spark: SparkSession, data_dir: str, min_distance: float = 0.0
) -> DataFrame:
    """Return the number of drifted price columns and a retrain flag for each series."""
    return summarize(compute_exact_drift(*_load_layers(spark, data_dir), min_distance))


def drift_approx(
    spark: SparkSession, data_dir: str, min_distance: float = 0.0
) -> DataFrame:
    """Estimate every price column's KS statistic to within 0.02 in a single pass."""
    return estimate_drift(*_load_layers(spark, data_dir), min_distance)
