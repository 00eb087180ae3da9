"""Customer dashboard: the joined master table, sidebar filters and every panel.

All panels are functions of the filtered master rows and return small
DataFrames (a row per segment, tier, bin, or the first k rows of a ranking).
The master is written once per application and read back, so the panels
share one scan instead of re-running the models.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martlens.functions.columns import RISK_TIER_LABELS, round_half_even
from martlens.operators.ranking import exact_quantiles, with_running_sums
from martlens.operators.stats import histogram, kruskal_wallis, spearman, to_long, value_counts
from martlens.plans.churn import ChurnData
from martlens.plans.features import feature_store
from martlens.plans.lifetime import LifetimeData
from martlens.plans.model import RepeatModel, churn_scores
from martlens.plans.segments import Segmentation, segments_table
from martlens.session import checkpoint_root, fresh_dir, materialize, tables_dir
from martlens.sources.versioned import VersionedTable

KEY = "customer_id"
DEFAULT_RISKS = ("Low", "Medium", "High", "Critical")
ONE_TIME_VALUE_FACTOR = 0.3


# --------------------------------------------------------------------------- masters

def clv_master(clv: DataFrame, latest_ids: DataFrame, segments: DataFrame, churn: DataFrame,
               store: DataFrame) -> DataFrame:
    """Lifetime value on each person's latest customer id, with segment, churn and features."""
    rows = clv.join(latest_ids, "customer_unique_id")
    return (rows.join(segments.select(KEY, "cluster", "segment", "spend_tier"), KEY, "left")
            .join(churn.select(KEY, "returned", "churn_risk_tier", "return_probability"), KEY,
                  "left")
            .join(store.select(KEY, "avg_review_score", "favourite_category", "preferred_payment",
                               "tenure_days", "avg_delivery_delta"), KEY, "left"))


CLV_MASTER_COLUMNS = ("customer_id", "customer_unique_id", "clv_12m", "clv_tier", "prob_alive",
                      "predicted_purchases_12m", "segment", "spend_tier", "returned",
                      "churn_risk_tier", "return_probability", "avg_review_score",
                      "favourite_category")


def dashboard_master(segments: DataFrame, store: DataFrame, churn: DataFrame,
                     clv: DataFrame | None = None) -> DataFrame:
    """One row per segmented customer; value falls back to monetary * 0.3 without CLV."""
    feats = store.select(KEY, *[F.col(c).alias(f"{c}_feat") for c in (
        "recency_days", "frequency", "monetary", "avg_order_value", "avg_review_score",
        "category_diversity", "tenure_days")],
        "avg_delivery_days", "avg_delivery_delta", "avg_installments", "freight_to_revenue_ratio",
        "preferred_payment", "favourite_category")
    rows = (segments.join(feats, KEY, "left")
            .join(churn.select(KEY, "returned", "churned", "return_probability", "will_return",
                               "churn_risk_tier"), KEY, "left"))
    if clv is not None:
        rows = rows.join(clv.select(KEY, "clv_12m"), KEY, "left")
    else:
        rows = rows.withColumn("clv_12m", F.col("monetary") * ONE_TIME_VALUE_FACTOR)
    return rows.select(
        KEY, F.coalesce("segment", F.lit("Unknown")).alias("segment"), "spend_tier",
        "monetary", "avg_order_value", "avg_review_score", "frequency", "recency_days",
        "preferred_payment", "favourite_category", "return_probability",
        F.coalesce("churn_risk_tier", F.lit("Unknown")).alias("churn_risk_tier"),
        (100.0 * (1 - F.coalesce("return_probability", F.lit(0.5)))).alias("churn_pct"),
        "clv_12m", "avg_delivery_days", "avg_delivery_delta")


def apply_filters(master: DataFrame, segments: Sequence[str] | None = None,
                  spend_tiers: Sequence[str] | None = None,
                  risks: Sequence[str] | None = DEFAULT_RISKS,
                  lo: float | None = None, hi: float | None = None) -> DataFrame:
    """Rows passing the sidebar filters; a null never matches a list.

    Unset segment and spend-tier lists mean every non-null value; unset
    bounds mean the minimum and maximum monetary of the master.
    """
    rows = master.where(F.col("segment").isNotNull() & F.col("spend_tier").isNotNull())
    if segments is not None:
        rows = rows.where(F.col("segment").isin(list(segments)))
    if spend_tiers is not None:
        rows = rows.where(F.col("spend_tier").isin(list(spend_tiers)))
    if risks is not None:
        rows = rows.where(F.col("churn_risk_tier").isin(list(risks)))
    bounds = master.agg(F.min("monetary").alias("__lo"), F.max("monetary").alias("__hi"))
    if lo is not None:
        bounds = bounds.withColumn("__lo", F.lit(float(lo)))
    if hi is not None:
        bounds = bounds.withColumn("__hi", F.lit(float(hi)))
    return (rows.crossJoin(F.broadcast(bounds))
            .where((F.col("monetary") >= F.col("__lo")) & (F.col("monetary") <= F.col("__hi")))
            .drop("__lo", "__hi"))


class Dashboard:
    """Builds (once per application) and serves the dashboard tables of a folder."""

    def __init__(self, spark: SparkSession, source_dir: str, with_clv: bool = True):
        self.spark = spark
        self.source_dir = source_dir
        self.with_clv = with_clv

    def segments(self) -> DataFrame:
        return segments_table(Segmentation(self.spark, self.source_dir))

    def churn(self) -> DataFrame:
        return churn_scores(RepeatModel(self.spark, self.source_dir))

    def clv_master(self) -> DataFrame:
        def build():
            return clv_master(LifetimeData(self.spark, self.source_dir).clv(),
                              ChurnData(self.spark, self.source_dir).latest_ids(),
                              self.segments(), self.churn(),
                              feature_store(self.spark, self.source_dir))
        full = materialize(self.spark, self.source_dir, "clv_master", build)
        materialize(self.spark, self.source_dir, "clv_master_dashboard",
                    lambda: full.select(*CLV_MASTER_COLUMNS))
        return full

    def master(self) -> DataFrame:
        name = "dashboard_master" if self.with_clv else "dashboard_master_no_clv"
        return materialize(self.spark, self.source_dir, name, lambda: dashboard_master(
            self.segments(), feature_store(self.spark, self.source_dir), self.churn(),
            self.clv_master() if self.with_clv else None))

    def filtered(self, **filters) -> DataFrame:
        return apply_filters(self.master(), **filters)


# --------------------------------------------------------------------------- panels

def filter_options(master: DataFrame) -> DataFrame:
    parts = []
    for name in ("segment", "spend_tier", "churn_risk_tier"):
        vals = master.where(F.col(name).isNotNull()).select(F.col(name).alias("value")).distinct()
        parts.append(vals.select(F.lit(name).alias("filter"), "value",
                                 F.row_number().over(Window.orderBy("value")).cast("int")
                                 .alias("position")))
    agg = master.agg(F.min("monetary").alias("lo"), F.max("monetary").alias("hi"),
                     F.count(F.lit(1)).alias("n"))
    parts.append(agg.select(F.lit("monetary_min").alias("filter"),
                            F.col("lo").cast("string").alias("value"),
                            F.lit(1).alias("position")))
    parts.append(agg.select(F.lit("monetary_max"), F.col("hi").cast("string"), F.lit(1)))
    parts.append(agg.select(F.lit("customers"), F.col("n").cast("string"), F.lit(1)))
    out = parts[0]
    for p in parts[1:]:
        out = out.union(p)
    return out


def kpis(rows: DataFrame) -> DataFrame:
    return rows.agg(F.count(F.lit(1)).cast("long").alias("customers"),
                    F.coalesce(F.sum("monetary"), F.lit(0.0)).alias("total_revenue"),
                    F.avg("avg_order_value").alias("avg_aov"),
                    F.avg("churn_pct").alias("avg_churn_pct"),
                    F.avg("clv_12m").alias("avg_clv"),
                    F.avg("avg_review_score").alias("avg_review"))


def segment_panel(rows: DataFrame) -> DataFrame:
    total = rows.agg(F.sum("monetary").alias("__t"))
    per = rows.groupBy("segment").agg(
        F.count(F.lit(1)).cast("long").alias("customers"),
        F.coalesce(F.sum("monetary"), F.lit(0.0)).alias("revenue"),
        *[round_half_even(F.avg(src), 2).alias(out) for out, src in (
            ("avg_monetary", "monetary"), ("avg_aov", "avg_order_value"),
            ("avg_review", "avg_review_score"), ("avg_recency", "recency_days"),
            ("avg_delivery_delta", "avg_delivery_delta"), ("avg_churn_risk", "churn_pct"),
            ("avg_clv", "clv_12m"))])
    out = per.crossJoin(F.broadcast(total)).withColumn(
        "revenue_share_pct", round_half_even(100.0 * F.col("revenue") / F.col("__t"), 1))
    order = Window.orderBy(F.desc_nulls_last("avg_monetary"), F.asc("segment"))
    return out.withColumn("position", F.row_number().over(order).cast("int")).drop("__t")


BOX_METRICS = ("monetary", "avg_order_value", "avg_review_score", "recency_days",
               "avg_delivery_days", "clv_12m")


def box_stats(rows: DataFrame, metrics: Sequence[str] = BOX_METRICS) -> DataFrame:
    """Five-number summary, 1.5 IQR whisker ends and outlier count per (metric, segment)."""
    long = to_long(rows, metrics, "metric", "v", keep=["segment"]).where(F.col("v").isNotNull())
    quart = exact_quantiles(long, "v", [0.25, 0.5, 0.75], ["metric", "segment"],
                            ["q1", "median", "q3"])
    iqr = F.col("q3") - F.col("q1")
    lo_fence, hi_fence = F.col("q1") - 1.5 * iqr, F.col("q3") + 1.5 * iqr
    joined = long.join(quart, ["metric", "segment"])
    agg = joined.groupBy("metric", "segment", "q1", "median", "q3").agg(
        F.count(F.lit(1)).cast("long").alias("n"), F.min("v").alias("min"),
        F.max("v").alias("max"),
        F.min(F.when(F.col("v") >= lo_fence, F.col("v"))).alias("lower_whisker"),
        F.max(F.when(F.col("v") <= hi_fence, F.col("v"))).alias("upper_whisker"),
        F.count_if((F.col("v") < lo_fence) | (F.col("v") > hi_fence)).cast("long")
        .alias("outliers"))
    return agg.select("metric", "segment", "n", "min", "q1", "median", "q3", "max",
                      "lower_whisker", "upper_whisker", "outliers")


def risk_tier_kpis(rows: DataFrame) -> DataFrame:
    spark = rows.sparkSession
    tiers = spark.createDataFrame([(t,) for t in ("Critical", "High", "Medium", "Low")],
                                  "churn_risk_tier string")
    counts = rows.groupBy("churn_risk_tier").agg(F.count(F.lit(1)).alias("c"))
    total = rows.agg(F.count(F.lit(1)).alias("__n"))
    return (tiers.join(counts, "churn_risk_tier", "left").crossJoin(F.broadcast(total))
            .select("churn_risk_tier", F.coalesce("c", F.lit(0)).cast("long").alias("customers"),
                    F.when(F.col("__n") > 0, 100.0 * F.coalesce("c", F.lit(0)) / F.col("__n"))
                    .alias("pct")))


def probability_histogram(rows: DataFrame, bins: int = 50) -> DataFrame:
    vals = rows.where(F.col("return_probability").isNotNull())
    bounds = vals.agg(F.min("return_probability").alias("lo"),
                      F.max("return_probability").alias("hi"))
    width = (F.col("hi") - F.col("lo")) / F.lit(bins)
    b = F.when(F.col("hi") > F.col("lo"),
               F.least(F.floor((F.col("return_probability") - F.col("lo")) / width).cast("int") + 1,
                       F.lit(bins))).otherwise(F.lit(1))
    binned = vals.crossJoin(F.broadcast(bounds)).withColumn("bin", b)
    return binned.groupBy("bin", "churn_risk_tier", "lo", "hi").agg(
        F.count(F.lit(1)).cast("long").alias("customers")).select(
        "bin", "churn_risk_tier",
        F.when(F.col("hi") > F.col("lo"), F.col("lo") + (F.col("bin") - 1) * width)
        .otherwise(F.col("lo")).alias("bin_lo"),
        F.when(F.col("hi") > F.col("lo"),
               F.when(F.col("bin") == bins, F.col("hi")).otherwise(F.col("lo") + F.col("bin") * width))
        .otherwise(F.col("hi")).alias("bin_hi"),
        "customers")


def risk_by_segment(rows: DataFrame) -> DataFrame:
    return rows.groupBy("segment", "churn_risk_tier").agg(
        F.count(F.lit(1)).cast("long").alias("customers"))


SCATTER_COLUMNS = ("customer_id", "segment", "monetary", "frequency", "recency_days",
                   "return_probability", "clv_12m")


def scatter_sample(rows: DataFrame, n: int = 5000, seed: int = 42) -> DataFrame:
    """At most n rows chosen by a seeded hash of the key (partitioning-independent)."""
    return (rows.withColumn("__h", F.xxhash64(F.col(KEY), F.lit(seed)))
            .orderBy("__h", KEY).limit(n).select(*SCATTER_COLUMNS))


AT_RISK_COLUMNS = ("segment", "monetary", "avg_order_value", "churn_pct", "churn_risk_tier",
                   "avg_review_score", "clv_12m")


def at_risk(rows: DataFrame, top: int = 100) -> DataFrame:
    med = exact_quantiles(rows, "monetary", [0.5], names=["__med"])
    kept = (rows.crossJoin(F.broadcast(med))
            .where((F.col("monetary") > F.col("__med"))
                   & F.col("churn_risk_tier").isin("Critical", "High")))
    ranked = kept.orderBy(F.desc("monetary"), F.asc(KEY)).limit(top)
    numeric = {"monetary", "avg_order_value", "churn_pct", "avg_review_score", "clv_12m"}
    out = ranked.withColumn("rank", F.row_number().over(
        Window.orderBy(F.desc("monetary"), F.asc(KEY))).cast("int"))
    return out.select("rank", KEY, *[round_half_even(c, 2).alias(c) if c in numeric else F.col(c)
                                     for c in AT_RISK_COLUMNS])


def clv_kpis(rows: DataFrame) -> DataFrame:
    vals = rows.where(F.col("clv_12m").isNotNull())
    q = exact_quantiles(vals, "clv_12m", [0.5, 0.9], names=["clv_median", "clv_p90"])
    agg = vals.agg(F.sum("clv_12m").alias("clv_total"), F.avg("clv_12m").alias("clv_mean"))
    return agg.crossJoin(q).select("clv_total", "clv_mean", "clv_median", "clv_p90")


def pareto_curve(rows: DataFrame, value: str = "clv_12m") -> DataFrame:
    vals = rows.where(F.col(value).isNotNull()).select(KEY, value)
    run = with_running_sums(vals, [F.col(value).desc(), F.col(KEY).asc()], [value])
    n = F.col("group_n")
    return run.select(
        F.col("pos").alias("position"), (100.0 * F.col("pos") / n).alias("cum_customer_pct"),
        F.when(F.col(f"total_{value}") != 0,
               100.0 * F.col(f"cum_{value}") / F.col(f"total_{value}")).alias("cum_clv_pct"),
        (F.col("pos") == F.floor(n * 0.2) + 1).alias("mark_20"))


def segment_rankings(rows: DataFrame) -> DataFrame:
    per = rows.groupBy("segment").agg(F.coalesce(F.sum("monetary"), F.lit(0.0)).alias("revenue"),
                                      F.avg("avg_review_score").alias("avg_review"))
    return (per.withColumn("revenue_rank", F.row_number().over(
        Window.orderBy(F.asc("revenue"), F.asc("segment"))).cast("int"))
        .withColumn("review_rank", F.row_number().over(
            Window.orderBy(F.asc_nulls_last("avg_review"), F.asc("segment"))).cast("int")))


def payment_mix(rows: DataFrame) -> DataFrame:
    vals = rows.where(F.col("preferred_payment").isNotNull())
    total = vals.agg(F.count(F.lit(1)).alias("__n"))
    per = vals.groupBy("preferred_payment").agg(F.count(F.lit(1)).cast("long").alias("customers"))
    return (per.crossJoin(F.broadcast(total))
            .select("preferred_payment", "customers",
                    (100.0 * F.col("customers") / F.col("__n")).alias("pct"))
            .withColumn("position", F.row_number().over(
                Window.orderBy(F.desc("customers"), F.asc("preferred_payment"))).cast("int")))


def top_categories(rows: DataFrame, top: int = 15) -> DataFrame:
    per = (rows.where(F.col("favourite_category").isNotNull()).groupBy("favourite_category")
           .agg(F.count(F.lit(1)).cast("long").alias("customers"),
                F.coalesce(F.sum("monetary"), F.lit(0.0)).alias("revenue")))
    ranked = per.orderBy(F.desc("customers"), F.asc("favourite_category")).limit(top)
    return ranked.withColumn("position", F.row_number().over(
        Window.orderBy(F.desc("customers"), F.asc("favourite_category"))).cast("int"))


EXPORT_TEXT = ("customer_id", "segment", "spend_tier")
EXPORT_NUMBERS = ("monetary", "avg_order_value", "recency_days", "avg_review_score")


def export_rows(rows: DataFrame) -> DataFrame:
    return rows.select(
        *EXPORT_TEXT, *[round_half_even(F.col(c).cast("double"), 3).alias(c) for c in EXPORT_NUMBERS],
        "churn_risk_tier",
        *[round_half_even(F.col(c).cast("double"), 3).alias(c)
          for c in ("churn_pct", "return_probability", "clv_12m")])


def write_headed_text(frame: DataFrame, path: str) -> DataFrame:
    """Write one headed, comma-separated text file set and read it back typed."""
    frame.write.mode("errorifexists").option("header", True).csv(path)
    return frame.sparkSession.read.option("header", True).schema(frame.schema).csv(path)


PANELS = {
    "dashboard_kpis": kpis, "segment_panel": segment_panel, "segment_box_stats": box_stats,
    "risk_tier_kpis": risk_tier_kpis, "probability_histogram": probability_histogram,
    "risk_by_segment": risk_by_segment, "scatter_sample": scatter_sample,
    "at_risk_customers": at_risk, "clv_kpis": clv_kpis,
    "value_histogram": lambda rows: histogram(rows, "clv_12m", 60), "pareto_curve": pareto_curve,
    "segment_rankings": segment_rankings, "payment_mix": payment_mix,
    "top_categories": top_categories, "filtered_export": export_rows,
}


def refresh_panels(master: DataFrame, target_dir: str, **filters) -> DataFrame:
    """Write the data of every panel for one choice of filters, each replacing its earlier version.

    The chosen rows are fixed once, so all panels show the same customers. One
    row per panel with its row count. A choice that matches nobody writes
    nothing and gives one row of status ``empty``.
    """
    spark = master.sparkSession
    checkpoint_root(spark)
    rows = apply_filters(master, **filters).checkpoint()
    customers = rows.count()
    if not customers:
        written = [("dashboard_filter", 0, 0, "empty")]
    else:
        written = [(name, VersionedTable(spark, f"{target_dir}/{name}").replace(build(rows)).count(), customers, "ok")
                   for name, build in PANELS.items()]
    return spark.createDataFrame(written, "panel string, rows bigint, customers bigint, status string")


def clv_by_group(master: DataFrame) -> DataFrame:
    parts = []
    for g in ("segment", "churn_risk_tier"):
        rows = master.where(F.col(g).isNotNull())
        total = rows.agg(F.sum("clv_12m").alias("__t"))
        per = rows.groupBy(F.col(g).alias("group_value")).agg(
            F.count(F.lit(1)).cast("long").alias("customers"), F.sum("clv_12m").alias("clv_sum"),
            F.avg("clv_12m").alias("clv_mean"))
        parts.append(per.crossJoin(F.broadcast(total)).select(
            F.lit(g).alias("grouping"), "group_value", "customers", "clv_sum", "clv_mean",
            F.when(F.col("__t") != 0, 100.0 * F.col("clv_sum") / F.col("__t")).alias("share_pct")))
    return parts[0].unionByName(parts[1])


def clv_group_tests(master: DataFrame, alpha: float = 0.05) -> DataFrame:
    kw_seg = kruskal_wallis(master.where(F.col("segment").isNotNull()), "segment", ["clv_12m"])
    kw_risk = kruskal_wallis(master.where(F.col("churn_risk_tier").isNotNull()),
                             "churn_risk_tier", ["clv_12m"])
    n_seg = master.where(F.col("segment").isNotNull() & F.col("clv_12m").isNotNull()).agg(
        F.count(F.lit(1)).alias("n"))
    n_risk = master.where(F.col("churn_risk_tier").isNotNull() & F.col("clv_12m").isNotNull()) \
        .agg(F.count(F.lit(1)).alias("n"))
    sp = spearman(master, "clv_12m", "return_probability")
    rows = (kw_seg.crossJoin(n_seg).select(F.lit("kruskal_segment").alias("test"),
                                           F.col("h").alias("statistic"), "p_value",
                                           F.col("n").cast("long").alias("n"))
            .unionByName(kw_risk.crossJoin(n_risk).select(
                F.lit("kruskal_risk").alias("test"), F.col("h").alias("statistic"), "p_value",
                F.col("n").cast("long").alias("n")))
            .unionByName(sp.select(F.lit("spearman_return").alias("test"),
                                   F.col("rho").alias("statistic"), "p_value", "n")))
    return rows.withColumn("significant",
                           F.when(F.col("p_value") < alpha, "YES").otherwise("NO"))


# --------------------------------------------------------------------------- jobs

def clv_master_job(spark, source_dir):
    return Dashboard(spark, source_dir).clv_master().select(*CLV_MASTER_COLUMNS)


def clv_by_segment_job(spark, source_dir):
    return clv_by_group(Dashboard(spark, source_dir).clv_master())


def clv_group_tests_job(spark, source_dir):
    return clv_group_tests(Dashboard(spark, source_dir).clv_master())


def dashboard_master_job(spark, source_dir):
    return Dashboard(spark, source_dir).master()


def dashboard_filter_job(spark, source_dir):
    return Dashboard(spark, source_dir).filtered().select(
        KEY, "segment", "spend_tier", "churn_risk_tier", "monetary")


def filter_options_job(spark, source_dir):
    return filter_options(Dashboard(spark, source_dir).master())


def dashboard_kpis_job(spark, source_dir):
    return kpis(Dashboard(spark, source_dir).filtered())


def segment_panel_job(spark, source_dir):
    return segment_panel(Dashboard(spark, source_dir).filtered())


def segment_box_stats_job(spark, source_dir):
    return box_stats(Dashboard(spark, source_dir).filtered())


def risk_tier_kpis_job(spark, source_dir):
    return risk_tier_kpis(Dashboard(spark, source_dir).filtered())


def probability_histogram_job(spark, source_dir):
    return probability_histogram(Dashboard(spark, source_dir).filtered())


def risk_by_segment_job(spark, source_dir):
    return risk_by_segment(Dashboard(spark, source_dir).filtered())


def scatter_sample_job(spark, source_dir):
    return scatter_sample(Dashboard(spark, source_dir).filtered())


def at_risk_customers_job(spark, source_dir):
    out = at_risk(Dashboard(spark, source_dir).filtered())
    return write_headed_text(out, fresh_dir(spark, source_dir, "exports", "at_risk_customers"))


def clv_kpis_job(spark, source_dir):
    return clv_kpis(Dashboard(spark, source_dir).filtered())


def value_histogram_job(spark, source_dir):
    return histogram(Dashboard(spark, source_dir).filtered(), "clv_12m", 60)


def pareto_curve_job(spark, source_dir):
    return pareto_curve(Dashboard(spark, source_dir).filtered())


def segment_rankings_job(spark, source_dir):
    return segment_rankings(Dashboard(spark, source_dir).filtered())


def payment_mix_job(spark, source_dir):
    return payment_mix(Dashboard(spark, source_dir).filtered())


def top_categories_job(spark, source_dir):
    return top_categories(Dashboard(spark, source_dir).filtered())


def filtered_export_job(spark, source_dir):
    out = export_rows(Dashboard(spark, source_dir).filtered())
    return write_headed_text(out, fresh_dir(spark, source_dir, "exports", "filtered_customers"))


def dashboard_refresh_job(spark, source_dir):
    return refresh_panels(Dashboard(spark, source_dir).master(), tables_dir(spark, source_dir, "dashboard"))


def value_distribution_job(spark, source_dir):
    return value_counts(Segmentation(spark, source_dir).segments(), "segment")


__all__ = [n for n in ("RISK_TIER_LABELS",)]
