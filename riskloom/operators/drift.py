"""How far the distribution of every column has moved between two tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from riskloom.operators.percentiles import floor_percentile, order_statistics

#: Smallest share of a bin, so that one that is empty on one side still counts finitely.
LEAST_SHARE = 0.0001
CUTS = tuple(range(10, 100, 10))


def population_stability(baseline: DataFrame, current: DataFrame, columns: list[str]) -> DataFrame:
    """One row per column: ``feature``, the share of nulls in both tables, and
    ``psi``, the population stability index. It is 0 for equal distributions;
    about 0.1 is a moderate and 0.25 a large shift.

    Numbers are binned at the baseline's deciles, equal ones counting once; every
    distinct text or boolean is a bin, and so are the nulls. The tables are turned
    into one row per column and value, so all columns are binned in one pass.
    """
    sides = [t.select(*columns).checkpoint() for t in (baseline, current)]
    sizes = [t.count() for t in sides]
    numbers = [f.name for f in sides[0].schema if isinstance(f.dataType, NumericType)]
    others = [c for c in columns if c not in numbers]

    def values(names: list[str], kind: str) -> DataFrame:
        old, new = (t.select(*[F.col(c).cast(kind) for c in names]).unpivot([], names, "feature", "value").withColumn("_new", F.lit(i)) for i, t in enumerate(sides))
        return old.unionByName(new)

    binned = []
    if numbers:
        long = values(numbers, "double")
        cuts = order_statistics(long.where("_new = 0"), ["feature"], "value", [floor_percentile(f"p{p}", p) for p in CUTS])
        cuts = cuts.select("feature", F.array_distinct(F.array(*[f"p{p}" for p in CUTS])).alias("_cuts"))
        below = F.size(F.filter(F.coalesce("_cuts", F.array().cast("array<double>")), lambda cut: cut <= F.col("value")))
        binned.append(long.join(cuts, "feature", "left").select("feature", "_new", F.when(F.col("value").isNotNull(), below.cast("string")).alias("bin")))
    if others:
        binned.append(values(others, "string").select("feature", "_new", F.col("value").alias("bin")))
    rows = binned[0] if len(binned) == 1 else binned[0].unionByName(binned[1])
    shares = rows.groupBy("feature", "bin").agg(*[(F.count_if(F.col("_new") == i) / F.lit(max(n, 1))).alias(name) for i, (name, n) in enumerate(zip("bc", sizes))])
    b, c = (F.greatest(F.col(x), F.lit(LEAST_SHARE)) for x in "bc")
    nulls = [F.coalesce(F.max(F.when(F.col("bin").isNull(), F.col(x))), F.lit(0.0)).alias(f"{name}_null_share") for x, name in (("b", "baseline"), ("c", "current"))]
    return shares.groupBy("feature").agg(*nulls, F.sum((c - b) * F.log(c / b)).alias("psi"))
