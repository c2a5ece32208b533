"""Analytics over the feature server's request log.

A request succeeds when ``success`` is true and ``latency_ms`` is present;
latency statistics use successful requests only. Percentile ``p`` of ``n``
sorted latencies ``x[0..n-1]`` is ``x[min(floor(p * n / 100), n - 1)]``, and 0
when there is no success.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskloom.functions.rounding import round_exact
from riskloom.operators.percentiles import floor_percentile, lower_middle, order_statistics, upper_middle
from riskloom.session import new_run_dir
from riskloom.sources.tables import read_table

CONFIG = ["run_id", "feature_service", "variant", "batch_size", "concurrency"]


def succeeded() -> Column:
    return F.coalesce(F.col("success"), F.lit(False)) & F.col("latency_ms").isNotNull()


def _log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "feature_request_log")


def _ok_latency() -> Column:
    return F.when(succeeded(), F.col("latency_ms"))


def grade(c: Column, good: float, fair: float, poor: str = "needs_optimization") -> Column:
    return F.when(c < good, "excellent").when(c < fair, "good").when(c.isNotNull(), poor)


def latency_summary(log: DataFrame, keys: list[str], percentiles: dict[str, float], median: bool = False) -> DataFrame:
    """Per group of ``keys``: requests, successes, mean, min, max, sample
    deviation and the given floor-rule percentiles of successful latency
    (plus the interpolated median), all 0 without successes."""
    basic = log.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(succeeded()).alias("successes"),
        F.avg(_ok_latency()).alias("mean_ms"),
        F.min(_ok_latency()).alias("min_ms"),
        F.max(_ok_latency()).alias("max_ms"),
        F.stddev_samp(_ok_latency()).alias("stdev_ms"),
    )
    targets = [floor_percentile(name, p) for name, p in percentiles.items()]
    if median:
        targets += [lower_middle(), upper_middle()]
    ok = log.where(succeeded())
    stats = order_statistics(ok, keys, "latency_ms", targets).drop("_n")
    out = basic.join(stats, keys, "left")
    zero = F.lit(0.0)
    none = F.col("successes") == 0
    cols = [*keys, "requests", "successes"]
    # Statistics of a group without successes are 0; otherwise they are left
    # as computed, so a missing value would show as null rather than 0.
    for c in ("mean_ms", "min_ms", "max_ms", *percentiles):
        out = out.withColumn(c, F.when(none, zero).otherwise(F.col(c)))
    out = out.withColumn("stdev_ms", F.coalesce(F.col("stdev_ms"), zero))
    if median:
        out = out.withColumn("median_ms", F.when(none, zero).otherwise((F.col("_mid_lo") + F.col("_mid_hi")) / F.lit(2.0)))
    return out.select(*cols, *[c for c in out.columns if c not in cols and not c.startswith("_")])


def benchmark_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run and test configuration: success rate, latency statistics,
    percentiles and throughput."""
    s = latency_summary(
        _log(spark, data_dir), CONFIG, {"p50_ms": 50, "p90_ms": 90, "p95_ms": 95, "p99_ms": 99}, median=True
    )
    return s.select(
        *CONFIG, "requests", "successes",
        (F.lit(100.0) * F.col("successes") / F.col("requests")).alias("success_pct"),
        "mean_ms", "median_ms", "min_ms", "max_ms", "stdev_ms", "p50_ms", "p90_ms", "p95_ms", "p99_ms",
        F.coalesce(F.try_divide(F.lit(1000.0), F.col("mean_ms")), F.lit(0.0)).alias("throughput_rps"),
    )


def write_benchmark_report(summary: DataFrame, target: str) -> None:
    """Write the summary as JSON, one document per run with its scenarios
    nested and ordered. Each run holds one entry per test configuration, so
    the nesting groups summary rows, never raw requests."""
    scenario = F.struct(
        "feature_service", "variant", "batch_size", "concurrency",
        F.struct(*[c for c in summary.columns if c not in CONFIG]).alias("metrics"),
    )
    nested = summary.groupBy("run_id").agg(F.sort_array(F.collect_list(scenario)).alias("scenarios"))
    nested.write.mode("errorifexists").json(target)


def benchmark_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The benchmark summary, also written as a nested JSON report under the
    shared folder."""
    summary = benchmark_summary(spark, data_dir)
    target = new_run_dir(spark, "benchmark_report")
    summary.write.mode("errorifexists").parquet(target + "/summary")
    table = spark.read.parquet(target + "/summary")
    write_benchmark_report(table, target + "/report")
    return table


def error_samples(spark: SparkSession, data_dir: str, k: int = 5, width: int = 100) -> DataFrame:
    """The first ``k`` failed requests of each run and service, by time then
    log id, with the error text cut to ``width`` characters."""
    failed = _log(spark, data_dir).where(F.col("success") == F.lit(False))
    w = Window.partitionBy("run_id", "feature_service").orderBy("request_timestamp", "log_id")
    ranked = failed.withColumn("sample_rank", F.row_number().over(w)).where(F.col("sample_rank") <= k)
    return ranked.select(
        "run_id", "feature_service", F.col("sample_rank").cast("int").alias("sample_rank"), "log_id",
        F.substring("error", 1, width).alias("error_100"),
    )


def pool_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """All runs pooled per service (repeated rows kept): successes, mean,
    p95 and p99, graded on p95."""
    s = latency_summary(_log(spark, data_dir), ["feature_service"], {"p95_ms": 95, "p99_ms": 99})
    return s.where(F.col("successes") > 0).select(
        "feature_service", "successes", "mean_ms", "p95_ms", "p99_ms", grade(F.col("p95_ms"), 100, 200).alias("grade")
    )


def sla_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each run's services against their p99 targets and a 95% success floor."""
    s = latency_summary(_log(spark, data_dir), ["run_id", "feature_service"], {"p99_ms": 99})
    targets = read_table(spark, data_dir, "service_profiles").select(
        F.col("name").alias("feature_service"), "target_p99_ms"
    )
    out = s.join(targets, "feature_service", "left")
    rate = F.col("successes") / F.col("requests")
    target = F.col("target_p99_ms")
    return out.select(
        "run_id", "feature_service", "requests", "successes", rate.alias("success_rate"), "p99_ms", "target_p99_ms",
        F.when(target.isNotNull(), (F.col("successes") > 0) & (F.col("p99_ms") <= target)).alias("passed"),
        (rate > 0.95).alias("valid"),
    )


def service_means(log: DataFrame, keys: list[str] = ["feature_service"]) -> DataFrame:
    """Mean successful latency per group, for groups with a success."""
    return (
        log.where(succeeded()).groupBy(*keys).agg(F.avg("latency_ms").alias("mean_ms"))
    )


def baseline_overhead(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each service's mean latency against the fastest lookup-only service."""
    means = service_means(_log(spark, data_dir))
    profiles = read_table(spark, data_dir, "service_profiles").select(F.col("name").alias("feature_service"), "odfvs")
    rows = means.join(profiles, "feature_service", "left")
    # One row per service: choosing the baseline looks across a table of
    # service means, never across requests.
    everything = Window.partitionBy()
    candidate = F.when(F.col("odfvs") == 0, F.struct("mean_ms", "feature_service"))
    base = F.min(candidate).over(everything)
    rows = rows.withColumn("_base", base)
    overhead = F.col("mean_ms") - F.col("_base.mean_ms")
    return rows.select(
        "feature_service", "mean_ms",
        F.col("_base.feature_service").alias("baseline_service"),
        overhead.alias("overhead_ms"),
        F.try_divide(F.lit(100.0) * overhead, F.col("_base.mean_ms")).alias("overhead_pct"),
        F.when(F.col("odfvs") > 0, overhead / F.col("odfvs")).alias("overhead_per_transform_ms"),
    )


# Paired services with and without the premium transform. The isolated row
# compares premium_only with the per-feature cost of the 40-feature baseline
# scaled to premium_only's three features.
TRANSFORM_PAIRS = (
    ("customer_5", "customer_5_with_premium", "customer_5_features", 1.0),
    ("customer_10", "customer_10_with_premium", "customer_10_features", 1.0),
    ("customer_20", "customer_20_with_premium", "customer_20_features", 1.0),
    ("customer_40", "customer_40_with_premium", "customer_40_features", 1.0),
    ("premium_only_isolated", "premium_only", "customer_baseline", 3.0 / 40.0),
)


def transform_overhead(spark: SparkSession, data_dir: str) -> DataFrame:
    """The premium transform's latency cost from paired services, graded. A pair
    can't be compared while one of its services has no success: its values are null."""
    means = service_means(_log(spark, data_dir))
    agg = means.agg(
        *[
            F.max(F.when(F.col("feature_service") == svc, F.col("mean_ms"))).alias(f"_{i}_{side}")
            for i, (_, with_svc, without_svc, _) in enumerate(TRANSFORM_PAIRS)
            for side, svc in (("with", with_svc), ("without", without_svc))
        ]
    )
    rows = F.array(
        *[
            F.struct(
                F.lit(name).alias("comparison"),
                F.col(f"_{i}_with").alias("with_ms"),
                (F.col(f"_{i}_without") * F.lit(scale) if scale != 1.0 else F.col(f"_{i}_without")).alias("without_ms"),
            )
            for i, (name, _, _, scale) in enumerate(TRANSFORM_PAIRS)
        ]
    )
    out = agg.select(F.inline(rows))
    both = F.col("with_ms").isNotNull() & F.col("without_ms").isNotNull()
    out = out.select("comparison", *[F.when(both, F.col(c)).alias(c) for c in ("with_ms", "without_ms")])
    overhead = F.col("with_ms") - F.col("without_ms")
    return out.select("comparison", "with_ms", "without_ms", overhead.alias("overhead_ms"), grade(overhead, 10, 20).alias("grade"))


def ab_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """The pandas and plain-Python transform variants compared per service
    and configuration: validity, and latency gain in ms and percent."""
    log = _log(spark, data_dir)
    keys = ["feature_service", "batch_size", "concurrency"]
    aggs = []
    for v in ("pandas", "python"):
        is_v = F.col("variant") == v
        aggs += [
            F.count_if(is_v).alias(f"_{v}_rows"),
            F.count_if(is_v & succeeded()).alias(f"_{v}_ok"),
            F.avg(F.when(is_v & succeeded(), F.col("latency_ms"))).alias(f"{v}_mean_ms"),
        ]
    g = log.groupBy(*keys).agg(*aggs).where((F.col("_pandas_rows") > 0) & (F.col("_python_rows") > 0))
    pr = F.col("_pandas_ok") / F.col("_pandas_rows")
    yr = F.col("_python_ok") / F.col("_python_rows")
    valid = (pr > 0.8) & (yr > 0.8)
    diff = F.col("pandas_mean_ms") - F.col("python_mean_ms")
    return g.select(
        *keys, "pandas_mean_ms", "python_mean_ms", pr.alias("pandas_success_rate"), yr.alias("python_success_rate"),
        valid.alias("valid"),
        F.when(valid, round_exact(diff, 2)).alias("gain_ms"),
        F.when(valid, round_exact(F.try_divide(F.lit(100.0) * diff, F.col("pandas_mean_ms")), 1)).alias("gain_pct"),
    )


def scaling_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares line and end-point slope of mean latency against feature
    count over lookup-only services."""
    means = service_means(_log(spark, data_dir))
    profiles = read_table(spark, data_dir, "service_profiles").where(F.col("odfvs") == 0).select(
        F.col("name").alias("feature_service"), F.col("features").cast("double").alias("x")
    )
    points = means.join(profiles, "feature_service").select("x", F.col("mean_ms").alias("y"))
    # Each point carries the mean y of the points at its x; one aggregation
    # then gives the line and both end points.
    with_mean = points.withColumn("ybar", F.avg("y").over(Window.partitionBy("x")))
    fit = with_mean.agg(
        F.count(F.lit(1)).alias("n_points"),
        F.regr_slope("y", "x").alias("slope"),
        F.regr_intercept("y", "x").alias("intercept"),
        F.max_by("ybar", "x").alias("_ymax"),
        F.min_by("ybar", "x").alias("_ymin"),
        F.max("x").alias("_xmax"),
        F.min("x").alias("_xmin"),
    )
    endpoint = F.try_divide(F.col("_ymax") - F.col("_ymin"), F.col("_xmax") - F.col("_xmin"))
    return fit.select(
        F.col("n_points").cast("bigint").alias("n_points"),
        "slope", "intercept",
        F.when(F.col("_xmax") > F.col("_xmin"), endpoint).alias("endpoint_slope"),
    )


def batch_efficiency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per service, batch size and concurrency: time per entity, gain over
    single lookups, entities per second and features per millisecond."""
    keys = ["feature_service", "batch_size", "concurrency"]
    g = _log(spark, data_dir).groupBy(*keys).agg(F.avg(_ok_latency()).alias("mean_ms"))
    g = g.withColumn("ms_per_entity", F.try_divide(F.col("mean_ms"), F.col("batch_size")))
    single = g.where(F.col("batch_size") == 1).select(
        "feature_service", "concurrency", F.col("ms_per_entity").alias("_single")
    )
    features = read_table(spark, data_dir, "service_profiles").select(
        F.col("name").alias("feature_service"), F.col("features").alias("_features")
    )
    out = g.join(single, ["feature_service", "concurrency"], "left").join(features, "feature_service", "left")
    return out.select(
        *keys, "mean_ms", "ms_per_entity",
        F.try_divide(F.col("_single"), F.col("ms_per_entity")).alias("gain_vs_batch_1"),
        F.try_divide(F.lit(1000.0) * F.col("batch_size"), F.col("mean_ms")).alias("entities_per_sec"),
        F.try_divide(F.col("_features") * F.col("batch_size"), F.col("mean_ms")).cast("double").alias("features_per_ms"),
    )


def approx_latency_percentiles(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Latency percentiles per service within a rank error of ``1 / accuracy``."""
    ok = _log(spark, data_dir).where(succeeded())
    q = F.percentile_approx("latency_ms", [0.5, 0.9, 0.99], accuracy)
    agg = ok.groupBy("feature_service").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return agg.select(
        "feature_service", "n", F.col("_q")[0].alias("p50_ms"), F.col("_q")[1].alias("p90_ms"), F.col("_q")[2].alias("p99_ms")
    )


def p99_pivot(spark: SparkSession, data_dir: str, batch_sizes: tuple[int, ...] | None = None) -> DataFrame:
    """Scenario-by-batch-size matrix of p99 latency: one row per service and
    concurrency, one column per batch size in the log, or per given size (runs
    and variants pooled; 0 when a cell has rows but no success, null when it
    has no rows)."""
    log = _log(spark, data_dir)
    if batch_sizes is None:
        batch_sizes = tuple(sorted(r[0] for r in log.select("batch_size").distinct().collect()))
    s = latency_summary(log, ["feature_service", "concurrency", "batch_size"], {"p99_ms": 99})
    return (
        s.groupBy("feature_service", "concurrency")
        .pivot("batch_size", list(batch_sizes))
        .agg(F.first("p99_ms"))
        .withColumnsRenamed({str(b): f"p99_batch_{b}" for b in batch_sizes})
    )


def latency_summary_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run and service: requests, successes, and the count, mean,
    interpolated median, minimum, maximum and sample deviation (0 for one
    value) of successful latency, all 0 without successes."""
    s = latency_summary(_log(spark, data_dir), ["run_id", "feature_service"], {}, median=True)
    return s.select("run_id", "feature_service", "requests", "successes", "mean_ms", "median_ms", "min_ms", "max_ms", "stdev_ms")


def ab_overall(spark: SparkSession, data_dir: str) -> DataFrame:
    """The variant comparison in one row: total latency gain and mean percent
    gain over all valid pairs; losses count as negative gains."""
    return ab_comparison(spark, data_dir).agg(
        F.count("*").alias("pairs"),
        F.count_if("valid").alias("valid_pairs"),
        F.sum("gain_ms").alias("total_gain_ms"),
        F.avg("gain_pct").alias("mean_gain_pct"),
    )


# Expected mean latency in ms of a request for one customer, by service.
EXPECTED_MS = {
    "customer_5_features": 15,
    "customer_10_features": 25,
    "customer_20_features": 40,
    "customer_40_features": 60,
    "customer_5_with_premium": 30,
    "customer_10_with_premium": 40,
    "customer_20_with_premium": 60,
    "customer_40_with_premium": 80,
    "customer_baseline": 50,
    "premium_only": 25,
}


def latency_expectations(spark: SparkSession, data_dir: str, tolerance: float = 1.2) -> DataFrame:
    """Each service's mean latency of one-customer requests against its
    expected value. Services without requests keep a row."""
    expected = spark.createDataFrame(list(EXPECTED_MS.items()), "feature_service string, expected_ms int")
    means = _log(spark, data_dir).where("batch_size = 1").groupBy("feature_service").agg(
        F.count("*").alias("requests"), F.count_if(succeeded()).alias("successes"), F.avg(_ok_latency()).alias("mean_ms")
    )
    return expected.join(means, "feature_service", "left").select(
        "feature_service",
        *[F.coalesce(F.col(c), F.lit(0).cast("long")).alias(c) for c in ("requests", "successes")],
        "mean_ms",
        "expected_ms",
        (F.col("mean_ms") <= tolerance * F.col("expected_ms")).alias("within_expected"),
    )


def calculator_latency_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """The premium calculator's latency in every run and variant: 95th percentile
    under 15 ms, sample deviation under 2 ms, and a grade for the mean. Only single
    calls made one after another count, by the service that isolates the calculator.
    Without a success there is nothing to judge: statistics and verdicts are null."""
    calls = _log(spark, data_dir).where("feature_service = 'premium_only' AND batch_size = 1 AND concurrency = 1")
    s = latency_summary(calls, ["run_id", "variant"], {"p95_ms": 95})
    found = s.select("run_id", "variant", "requests", "successes", *[F.when(F.col("successes") > 0, F.col(c)).alias(c) for c in ("mean_ms", "p95_ms", "stdev_ms")])
    return found.select(
        "*",
        (F.col("p95_ms") < 15).alias("p95_met"),
        (F.col("stdev_ms") < 2).alias("consistent"),
        grade(F.col("mean_ms"), 10, 20, "optimize").alias("grade"),
    )
