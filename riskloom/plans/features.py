"""Jobs over the customer feature view: snapshots, projections, lookups,
point-in-time training sets, row-level derived features and quoting."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions import tiers
from riskloom.functions.keys import customer_key_well_formed, customer_number
from riskloom.functions.rating import price
from riskloom.operators.drift import population_stability
from riskloom.operators.latest import latest_per_key
from riskloom.operators.prefix import as_of_totals
from riskloom.operators.latest import fresh
from riskloom.operators.retrieval import lookup, lookup_with_default as lookup_default
from riskloom.operators.retrieval import point_in_time_join
from riskloom.operators.snapshots import SnapshotStore
from riskloom.operators.views import customer_view, full_feature_names
from riskloom.plans.services import AS_OF, serve, serve_calls, unknown_service_calls
from riskloom.schemas import FEATURE_GROUPS, QUOTE_FIELDS, REQUEST_FIELDS, VIEW_FIELD_NAMES
from riskloom.session import new_run_dir, use_utc
from riskloom.sources.tables import read_table


def consolidate_customer_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 41-field consolidated view for every customer, as of the end of the data."""
    use_utc(spark)
    return customer_view(spark, data_dir, VIEW_FIELD_NAMES, as_of=AS_OF, with_times=True)


def feature_group_credit(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twelve-field credit group of the view for every snapshot customer."""
    use_utc(spark)
    return customer_view(spark, data_dir, FEATURE_GROUPS["credit"], as_of=AS_OF)


def select_features_full_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """The basic five features of every snapshot customer, named ``view__feature``."""
    use_utc(spark)
    fields = FEATURE_GROUPS["basic_5"]
    return full_feature_names(customer_view(spark, data_dir, fields, as_of=AS_OF), fields)


def lookup_with_default(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every customer's current credit score, 700 for customers with no credit rows."""
    use_utc(spark)
    customers = read_table(spark, data_dir, "customer_profiles").select("customer_id").distinct()
    credit = latest_per_key(
        read_table(spark, data_dir, "customer_credit_data").select(
            "customer_id", "event_timestamp", "created_at", "credit_score"
        )
    )
    return lookup_default(customers, credit, "credit_score", 700, found="has_credit")


def multi_view_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every claim: customer features by customer key, policy features by policy key."""
    use_utc(spark)
    claims = read_table(spark, data_dir, "claims_history").select("claim_id", "customer_id", "policy_id")
    view = customer_view(spark, data_dir, ["age", "overall_risk_score"], as_of=AS_OF)
    policies = read_table(spark, data_dir, "policy_details").select(
        "policy_id", "policy_type", F.col("coverage_amount").cast("double").alias("coverage_amount")
    )
    out = lookup(lookup(claims, view, "customer_id"), policies, "policy_id")
    return out.select("claim_id", "customer_id", "policy_id", "age", "overall_risk_score", "policy_type", "coverage_amount")


def build_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature values current at each quote request's own time (7-day time-to-live)."""
    use_utc(spark)
    requests = read_table(spark, data_dir, "quote_requests").select("request_id", "customer_id", "request_timestamp")
    ttl = timedelta(days=7)
    # Only rows between the first request's oldest match and the last request can be used.
    first, last = requests.agg(F.unix_micros(F.min("request_timestamp")), F.unix_micros(F.max("request_timestamp"))).first()
    oldest = None if first is None else first - ttl // timedelta(microseconds=1)

    def hist(table: str) -> DataFrame:
        between = F.col("event_timestamp").between(*(F.timestamp_micros(F.lit(t).cast("long")) for t in (oldest, last)))
        return read_table(spark, data_dir, table).where(between)

    out = point_in_time_join(
        requests,
        "customer_id",
        "request_timestamp",
        [
            ("profile", hist("customer_profiles"), ["age", "state", "region_risk_zone"]),
            ("credit", hist("customer_credit_data"), ["credit_score"]),
            ("risk", hist("customer_risk_metrics"), ["overall_risk_score"]),
        ],
        ttl=ttl,
    )
    return out.withColumn("overall_risk_score", F.col("overall_risk_score").cast("float"))


def ttl_filter_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile rows still fresh at the end of the data under a one-day time-to-live."""
    use_utc(spark)
    return fresh(read_table(spark, data_dir, "customer_profiles"), AS_OF, timedelta(days=1))


def conform_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Risk history cast to the view's served types; ``created_at`` becomes ``created_timestamp``."""
    risk = read_table(spark, data_dir, "customer_risk_metrics")
    casts = {
        "overall_risk_score": "float", "claims_risk_score": "float", "fraud_risk_score": "float",
        "churn_risk_score": "float", "total_claims_amount_1y": "double", "avg_claim_amount": "double",
    }
    return risk.select(
        *[F.col(c).cast(casts[c]).alias(c) if c in casts else F.col(c) for c in risk.columns if c != "created_at"],
        F.col("created_at").alias("created_timestamp"),
    )


def credit_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credit score tier of every credit history row."""
    credit = read_table(spark, data_dir, "customer_credit_data")
    return credit.select(
        "customer_id", "event_timestamp", "created_at", "credit_score",
        tiers.credit_tier(F.col("credit_score")).alias("credit_score_tier"),
    )


def credit_risk_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """0-100 credit risk score of every credit history row."""
    credit = read_table(spark, data_dir, "customer_credit_data")
    return credit.select(
        "customer_id", "event_timestamp", "created_at", "credit_score",
        tiers.credit_risk_score(F.col("credit_score")).alias("credit_risk_score"),
    )


def risk_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Risk segment of every risk history row."""
    risk = read_table(spark, data_dir, "customer_risk_metrics")
    return risk.select(
        "customer_id", "event_timestamp", "created_at", "overall_risk_score",
        tiers.risk_segment(F.col("overall_risk_score")).alias("risk_segment"),
    )


def underwriting_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Underwriting tier of every risk history row."""
    risk = read_table(spark, data_dir, "customer_risk_metrics")
    return risk.select(
        "customer_id", "event_timestamp", "created_at", "overall_risk_score",
        tiers.underwriting_tier(F.col("overall_risk_score")).alias("underwriting_tier"),
    )


def quote_requests_quick(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every quote request served by the quick_quote service."""
    use_utc(spark)
    return serve(spark, data_dir, "quick_quote")


def serve_customer_5_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every quote request served by customer_5_features."""
    use_utc(spark)
    return serve(spark, data_dir, "customer_5_features")


def serve_premium_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every quote request served by premium_only."""
    use_utc(spark)
    return serve(spark, data_dir, "premium_only")


def serve_comprehensive_quote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every quote request served by comprehensive_quote (41 features and the quote)."""
    use_utc(spark)
    return serve(spark, data_dir, "comprehensive_quote")


def serve_customer_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every quote request served by customer_baseline (41 features, no quote)."""
    use_utc(spark)
    return serve(spark, data_dir, "customer_baseline")


def premium_request_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every quote request priced from its own inputs; customer values take defaults."""
    requests = read_table(spark, data_dir, "quote_requests")
    priced = price(requests, age=None, zone=None, credit_score=None)
    return priced.select("request_id", *QUOTE_FIELDS)


def portfolio_repricing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quote every snapshot customer with default policy inputs and their own
    age, zone and credit score."""
    use_utc(spark)
    view = customer_view(spark, data_dir, ["age", "region_risk_zone", "credit_score"], as_of=AS_OF)
    priced = price(
        view,
        vehicle_age=F.lit(3.0),
        coverage=F.lit(100000.0),
        deductible=F.lit(500.0),
    )
    return priced.select("customer_id", *QUOTE_FIELDS)


def validate_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """The declared request fields each quote request lacks (null, or NaN for doubles)."""
    requests = read_table(spark, data_dir, "quote_requests")
    missing = []
    for name, kind in REQUEST_FIELDS:
        c = F.col(name)
        gone = (c.isNull() | F.isnan(c)) if kind == "double" else c.isNull()
        missing.append(F.when(gone, F.lit(name)))
    listed = F.array_compact(F.array(*missing))
    return requests.select(
        "request_id",
        listed.alias("missing_fields"),
        (F.size(listed) == 0).alias("complete"),
    )


def request_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer keys of quote requests checked against the key format."""
    requests = read_table(spark, data_dir, "quote_requests")
    counted = requests.groupBy("customer_id").agg(F.count(F.lit(1)).alias("request_count"))
    key = F.col("customer_id")
    return counted.select(
        "customer_id",
        customer_key_well_formed(key).alias("well_formed"),
        customer_number(key).alias("customer_number"),
        "request_count",
    )


YEAR_MICROS = 365 * 24 * 3600 * 1_000_000


def request_claims_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every quote request with its customer's claim history as known at the
    request time: claims and requested total up to the request, and over the
    365 days before it. Later claims never count, so the columns can feed a
    training set."""
    use_utc(spark)
    requests = read_table(spark, data_dir, "quote_requests").select("request_id", "customer_id", "request_timestamp")
    claims = read_table(spark, data_dir, "claims_history").select("customer_id", "event_timestamp", "claim_amount_requested")
    t = as_of_totals(
        claims, requests, "request_id", "customer_id", "event_timestamp", "request_timestamp",
        {"now": 0, "year_ago": -YEAR_MICROS}, sums=("claim_amount_requested",),
    )
    zero = F.lit(0).cast("decimal(25,2)")
    now_sum = F.coalesce(F.col("sum_now_claim_amount_requested"), zero)
    old_sum = F.coalesce(F.col("sum_year_ago_claim_amount_requested"), zero)
    return requests.join(t, "request_id").select(
        "request_id", "customer_id", "request_timestamp",
        F.col("n_now").cast("bigint").alias("claims_to_date"),
        now_sum.cast("decimal(25,2)").alias("requested_to_date"),
        (F.col("n_now") - F.col("n_year_ago")).cast("bigint").alias("claims_last_365d"),
        (now_sum - old_sum).cast("decimal(25,2)").alias("requested_last_365d"),
    )


def serve_feature_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every feature-server call served by the service it names. Calls with an
    unknown service are written to a folder of their own for review."""
    use_utc(spark)
    calls = read_table(spark, data_dir, "feature_calls")
    unknown_service_calls(calls).write.parquet(new_run_dir(spark, "unknown_service_calls"))
    return serve_calls(calls, customer_view(spark, data_dir, VIEW_FIELD_NAMES, as_of=AS_OF))


def snapshot_changes(
    spark: SparkSession,
    data_dir: str,
    before: datetime = datetime(2026, 6, 15),
    after: datetime = datetime(2026, 7, 1),
    root: str | None = None,
) -> DataFrame:
    """Customers whose served features differ between two snapshots, with the
    names of the changed fields and all new values, to refresh online copies.

    Both snapshots are recorded as versions with their end times, and the recorded
    versions are compared: rows that were loaded late can't hide a change from
    what was really served. A version already recorded under ``root`` is used as it is."""
    use_utc(spark)
    store = SnapshotStore(spark, root or new_run_dir(spark, "snapshots/compared"))
    versions = []
    for end in (before, after):
        path = store.version_at(end) or store.write_version(customer_view(spark, data_dir, VIEW_FIELD_NAMES, as_of=end), end)
        versions.append(store.read(path))
    return differing_customers(*versions)


def feature_drift_report(spark: SparkSession, data_dir: str, before: str = "2026-06-15 00:00:00", after: str = AS_OF) -> DataFrame:
    """How far each served feature's distribution has moved between two
    snapshots, with the share of customers who lack it in either."""
    use_utc(spark)
    views = [customer_view(spark, data_dir, VIEW_FIELD_NAMES, as_of=as_of) for as_of in (before, after)]
    return population_stability(*views, list(VIEW_FIELD_NAMES))


def differing_customers(old: DataFrame, new: DataFrame) -> DataFrame:
    """Customers of the view ``new`` that ``old`` lacks or holds with other values."""
    old = old.select("customer_id", F.struct(*VIEW_FIELD_NAMES).alias("_old"))
    joined = new.join(old, "customer_id", "left")
    added = F.col("_old").isNull()
    differing = [F.when(added | ~F.col(f).eqNullSafe(F.col(f"_old.{f}")), F.lit(f)) for f in VIEW_FIELD_NAMES]
    changes = joined.withColumn("changed_fields", F.array_compact(F.array(*differing))).where(F.size("changed_fields") > 0)
    return changes.select("customer_id", F.when(added, "added").otherwise("changed").alias("change"), "changed_fields", *VIEW_FIELD_NAMES)
