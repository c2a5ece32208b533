"""Feature services: a projection of the consolidated view, optionally with
the premium transform.

Serving a table of quote requests is one lazy plan: the current customer
view (newest row per customer in each history, joined on the key), a left
join of the requests to it, the premium columns, and a projection. The
premium is always priced from the customer's age, zone and credit score, even
when the service does not return them, so every service quotes the same
price for the same request.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions.rating import price
from riskloom.operators.retrieval import lookup
from riskloom.operators.views import customer_view
from riskloom.schemas import FEATURE_GROUPS, QUOTE_FIELDS, VIEW_FIELD_NAMES
from riskloom.sources.tables import read_table

AS_OF = "2026-07-01 00:00:00"

# Inputs the premium transform reads from the stored view.
PRICING_FIELDS = ("age", "region_risk_zone", "credit_score")


@dataclass(frozen=True)
class FeatureService:
    name: str
    features: tuple[str, ...]
    premium: bool
    max_latency_ms: int | None = None


SERVICES: dict[str, FeatureService] = {
    s.name: s
    for s in (
        FeatureService("customer_5_features", FEATURE_GROUPS["basic_5"], False),
        FeatureService("customer_10_features", FEATURE_GROUPS["standard_10"], False),
        FeatureService("customer_20_features", FEATURE_GROUPS["comprehensive_20"], False),
        FeatureService("customer_40_features", VIEW_FIELD_NAMES, False),
        FeatureService("customer_5_with_premium", FEATURE_GROUPS["basic_5"], True),
        FeatureService("customer_10_with_premium", FEATURE_GROUPS["standard_10"], True),
        FeatureService("customer_20_with_premium", FEATURE_GROUPS["comprehensive_20"], True),
        FeatureService("customer_40_with_premium", VIEW_FIELD_NAMES, True),
        FeatureService(
            "quick_quote",
            ("age", "state", "region_risk_zone", "credit_score", "overall_risk_score"),
            True,
            50,
        ),
        FeatureService("standard_quote", FEATURE_GROUPS["standard_10"], True, 100),
        FeatureService("comprehensive_quote", VIEW_FIELD_NAMES, True, 200),
        FeatureService("customer_baseline", VIEW_FIELD_NAMES, False),
        FeatureService("premium_only", ("age", "region_risk_zone", "credit_score"), True),
    )
}


def serve(
    spark: SparkSession,
    data_dir: str,
    service: FeatureService | str,
    requests: DataFrame | None = None,
    as_of: str | datetime = AS_OF,
) -> DataFrame:
    """Serve ``service`` for every request row: request_id, customer_id, the
    service's features in order, then the quote when the service prices."""
    svc = SERVICES[service] if isinstance(service, str) else service
    if requests is None:
        requests = read_table(spark, data_dir, "quote_requests")
    needed = list(svc.features)
    if svc.premium:
        needed += [f for f in PRICING_FIELDS if f not in needed]
    view = customer_view(spark, data_dir, [f for f in VIEW_FIELD_NAMES if f in needed], as_of=as_of)
    req_cols = ["request_id", "customer_id"]
    if svc.premium:
        req_cols += ["requested_coverage", "requested_deductible", "vehicle_age"]
    joined = lookup(requests.select(*req_cols), view)
    out = [F.col("request_id"), F.col("customer_id"), *[F.col(f) for f in svc.features]]
    if svc.premium:
        joined = price(joined)
        out += [F.col(q) for q in QUOTE_FIELDS]
    return joined.select(*out)


def _request_input(name: str) -> Column:
    """A customer's own input, else the call's. A list of one item serves every customer."""
    items = F.col(f"customer_inputs.{name}")
    own = F.get(items, F.when(F.size(items) == 1, 0).otherwise(F.col("position"))).cast("double")
    return F.coalesce(F.nanvl(own, F.lit(None).cast("double")), F.col(f"request_context.{name}").cast("double")).alias(name)


def serve_calls(calls: DataFrame, view: DataFrame) -> DataFrame:
    """Serve each call by the service it names: one row per customer it asks
    for, in the order asked. Columns outside the service are null. Calls that
    name no known service give no rows; see :func:`unknown_service_calls`."""
    items = calls.where(F.col("feature_service").isin(*SERVICES)).select(
        "call_id", "feature_service", "customer_inputs", "request_context",
        F.posexplode("customer_ids").alias("position", "customer_id"),
    )
    inputs = [_request_input(name) for name in ("requested_coverage", "requested_deductible", "vehicle_age")]
    priced = price(lookup(items.select("call_id", "position", "customer_id", "feature_service", *inputs), view))

    def served_by(services: list[str], name: str) -> Column:
        return F.when(F.col("feature_service").isin(*services), F.col(name)).alias(name)

    return priced.select(
        "call_id", "position", "customer_id", "feature_service",
        *[served_by([s.name for s in SERVICES.values() if f in s.features], f) for f in VIEW_FIELD_NAMES],
        *[served_by([s.name for s in SERVICES.values() if s.premium], q) for q in QUOTE_FIELDS],
    )


def unknown_service_calls(calls: DataFrame) -> DataFrame:
    """Calls that name none of the known services, or no service at all."""
    return calls.where(~F.coalesce(F.col("feature_service").isin(*SERVICES), F.lit(False)))
