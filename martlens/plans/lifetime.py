"""Twelve-month customer lifetime value from the daily purchase log.

daily log -> frequency / recency / age / mean repeat value per person ->
BG/NBD (purchases) and Gamma-Gamma (spend) fits -> expected purchases, alive
probability, expected spend, discounted twelve-month value and value tiers.

The fits work on the summary collapsed to distinct sufficient statistics with
a weight (at most one row per distinct (x, tx, T) or (x, m)), checkpointed so
that every likelihood evaluation rescans only that table. Scoring runs as
Arrow-batched UDFs over the full per-person summary.
"""

from __future__ import annotations

import datetime as dt
import logging

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martlens.functions import clv_models
from martlens.functions.columns import utc_date
from martlens.operators.fitting import minimise_penalised
from martlens.operators.ranking import exact_quantiles, with_positions
from martlens.operators.stats import correlation_matrix
from martlens.plans.features import snapshot_frame
from martlens.session import checkpoint_root, materialize, work_dir, written_copy
from martlens.sources.raw import Shop

log = logging.getLogger(__name__)

PERSON = "customer_unique_id"
PENALTY = 0.001
TIME_SPAN = 10.0
CAL_END = dt.date(2018, 1, 1)
CLV_TIERS = ("Bronze", "Silver", "Gold", "Platinum")


# --------------------------------------------------------------------------- summaries

def daily_transactions(orders: DataFrame, customers: DataFrame, items: DataFrame) -> DataFrame:
    """Summed item price per person and UTC purchase day, delivered orders only."""
    per_order = items.groupBy("order_id").agg(F.sum("price").alias("v"))
    rows = (orders.where((F.col("order_status") == "delivered")
                         & F.col("order_purchase_timestamp").isNotNull())
            .join(customers.select("customer_id", PERSON), "customer_id")
            .join(per_order, "order_id"))
    return rows.groupBy(PERSON, utc_date("order_purchase_timestamp").alias("order_date")).agg(
        F.sum("v").alias("order_value"))


def rft_summary(tx: DataFrame, end: DataFrame) -> DataFrame:
    """frequency, recency, t_age, monetary_value per person up to ``end`` (one-row frame).

    A person's rows are purchase days, so a window per person is bounded by the
    length of the calendar, whatever the person's share of all orders.
    """
    end_col = F.col("__end")
    rows = tx.crossJoin(F.broadcast(end.select(F.col(end.columns[0]).alias("__end")))) \
        .where(F.col("order_date") <= end_col)
    rows = rows.withColumn("__first", F.min("order_date").over(Window.partitionBy(PERSON)))
    later = F.col("order_date") > F.col("__first")
    agg = rows.groupBy(PERSON).agg(
        F.count(F.lit(1)).alias("days"), F.max("order_date").alias("last"),
        F.first("__first").alias("first"), F.first("__end").alias("end"),
        F.sum(F.when(later, F.col("order_value"))).alias("later_sum"))
    frequency = (F.col("days") - 1).cast("long")
    return agg.select(
        PERSON, frequency.alias("frequency"),
        F.datediff("last", "first").cast("double").alias("recency"),
        F.datediff("end", "first").cast("double").alias("t_age"),
        F.when(frequency > 0, F.col("later_sum") / frequency).otherwise(F.lit(0.0))
        .alias("monetary_value"))


def calibration_holdout(tx: DataFrame, cal_end: DataFrame, end: DataFrame) -> DataFrame:
    """Calibration summary to ``cal_end`` plus holdout purchase days and value to ``end``."""
    bounds = (cal_end.select(F.col(cal_end.columns[0]).alias("__cal"))
              .crossJoin(end.select(F.col(end.columns[0]).alias("__end"))))
    cal = rft_summary(tx, cal_end).select(
        PERSON, F.col("frequency").alias("frequency_cal"), F.col("recency").alias("recency_cal"),
        F.col("t_age").alias("t_cal"), F.col("monetary_value").alias("monetary_value_cal"))
    hold = (tx.crossJoin(F.broadcast(bounds))
            .where((F.col("order_date") > F.col("__cal")) & (F.col("order_date") <= F.col("__end")))
            .groupBy(PERSON).agg(F.count(F.lit(1)).cast("long").alias("frequency_holdout"),
                                 F.avg("order_value").alias("monetary_value_holdout")))
    return (cal.join(hold, PERSON, "left").crossJoin(F.broadcast(bounds)).select(
        PERSON, "frequency_cal", "recency_cal", "t_cal", "monetary_value_cal",
        F.coalesce("frequency_holdout", F.lit(0)).cast("long").alias("frequency_holdout"),
        F.coalesce("monetary_value_holdout", F.lit(0.0)).alias("monetary_value_holdout"),
        F.datediff("__end", "__cal").cast("double").alias("duration_holdout")))


# --------------------------------------------------------------------------- fits

def _frozen(frame: DataFrame) -> DataFrame:
    checkpoint_root(frame.sparkSession)
    return frame.checkpoint(eager=True)


def fit_bgnbd(summary: DataFrame, x: str = "frequency", tx: str = "recency",
              t_age: str = "t_age", penalty: float = PENALTY) -> dict:
    """Penalised BG/NBD fit; times scaled to a span of 10 during the fit.

    Returns r, alpha (in days), a, b and the objective at the optimum.
    """
    span = summary.agg(F.max(t_age).alias("m")).first()["m"]
    if span is None or span <= 0:
        raise ValueError("no customer has a positive age; cannot fit BG/NBD")
    scale = TIME_SPAN / float(span)
    collapsed = _frozen(summary.groupBy(
        F.col(x).cast("double").alias("x"), (F.col(tx) * scale).alias("tx"),
        (F.col(t_age) * scale).alias("T")).agg(F.count(F.lit(1)).cast("double").alias("w")))
    params, objective = minimise_penalised(collapsed, clv_models.bgnbd_loglik,
                                           ["x", "tx", "T"], [1.0, 1.0, 1.0, 1.0], penalty)
    r, alpha, a, b = params
    return {"r": float(r), "alpha": float(alpha / scale), "a": float(a), "b": float(b),
            "neg_log_lik": float(objective)}


def fit_gamma_gamma(summary: DataFrame, x: str = "frequency", m: str = "monetary_value",
                    penalty: float = PENALTY) -> dict:
    rows = summary.where((F.col(x) > 0) & (F.col(m) > 0))
    collapsed = _frozen(rows.groupBy(F.col(x).cast("double").alias("x"),
                                     F.col(m).cast("double").alias("m"))
                        .agg(F.count(F.lit(1)).cast("double").alias("w")))
    params, objective = minimise_penalised(collapsed, clv_models.gamma_gamma_loglik,
                                           ["x", "m"], [1.0, 1.0, 1.0], penalty)
    p, q, v = params
    corr = rows.agg(F.corr(x, m).alias("c")).first()["c"]
    return {"p": float(p), "q": float(q), "v": float(v), "neg_log_lik": float(objective),
            "corr_freq_value": None if corr is None or np.isnan(corr) else float(corr)}


def params_frame(spark: SparkSession, params: dict, schema: str) -> DataFrame:
    names = [f.split()[0] for f in schema.split(",")]
    return spark.createDataFrame([tuple(params[n] for n in names)], schema)


def save_params(spark: SparkSession, params: dict, schema: str, path: str) -> DataFrame:
    frame = params_frame(spark, params, schema)
    frame.coalesce(1).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


BGNBD_SCHEMA = "r double, alpha double, a double, b double, neg_log_lik double"
GG_SCHEMA = "p double, q double, v double, neg_log_lik double, corr_freq_value double"


# --------------------------------------------------------------------------- scoring

def _bg_tuple(params: dict) -> tuple:
    return (params["r"], params["alpha"], params["a"], params["b"])


def with_bgnbd_scores(summary: DataFrame, params: dict, horizon: float = 365.0,
                      x: str = "frequency", tx: str = "recency", t_age: str = "t_age",
                      out: str = "predicted_purchases_12m") -> DataFrame:
    """Add expected purchases in ``horizon`` days and the alive probability."""
    bg = _bg_tuple(params)

    def score(xs: pd.Series, txs: pd.Series, ts: pd.Series) -> pd.DataFrame:
        xa, ta, Ta = xs.to_numpy(float), txs.to_numpy(float), ts.to_numpy(float)
        return pd.DataFrame({
            "e": clv_models.expected_purchases(bg, horizon, xa, ta, Ta),
            "alive": clv_models.prob_alive(bg, xa, ta, Ta)})

    udf = F.pandas_udf(score, "e double, alive double")
    scored = summary.withColumn("__s", udf(F.col(x), F.col(tx), F.col(t_age)))
    return scored.withColumn(out, F.col("__s.e")).withColumn("prob_alive", F.col("__s.alive")) \
        .drop("__s")


def with_expected_value(summary: DataFrame, gg: dict, x: str = "frequency",
                        m: str = "monetary_value") -> DataFrame:
    p, q, v = gg["p"], gg["q"], gg["v"]
    return summary.withColumn(
        "expected_avg_value", F.lit(p) * (F.lit(v) + F.col(x) * F.col(m))
        / (F.lit(p) * F.col(x) + F.lit(q) - 1))


def clv_scores(summary: DataFrame, bg: dict, gg: dict, months: int = 12,
               monthly_rate: float = 0.01, one_time_factor: float = 0.3) -> DataFrame:
    """Twelve-month discounted value; one-time buyers get m * P(alive) * factor."""
    bgt = _bg_tuple(bg)
    ggt = (gg["p"], gg["q"], gg["v"])

    def value(xs: pd.Series, txs: pd.Series, ts: pd.Series, ms: pd.Series) -> pd.Series:
        return pd.Series(clv_models.discounted_value(
            bgt, ggt, xs.to_numpy(float), txs.to_numpy(float), ts.to_numpy(float),
            ms.to_numpy(float), months=months, monthly_rate=monthly_rate))

    udf = F.pandas_udf(value, "double")
    scored = with_bgnbd_scores(summary, bg)
    repeat = (F.col("frequency") > 0) & (F.col("monetary_value") > 0)
    gg_mean = (F.lit(ggt[0]) * (F.lit(ggt[2]) + F.col("frequency") * F.col("monetary_value"))
               / (F.lit(ggt[0]) * F.col("frequency") + F.lit(ggt[1]) - 1))
    return scored.select(
        PERSON, "frequency", "recency", "t_age", "monetary_value", "predicted_purchases_12m",
        "prob_alive",
        F.when(repeat, gg_mean).otherwise(F.col("monetary_value")).alias("expected_avg_value"),
        F.when(repeat, udf(F.col("frequency"), F.col("recency"), F.col("t_age"),
                           F.col("monetary_value")))
        .otherwise(F.col("monetary_value") * F.col("prob_alive") * F.lit(one_time_factor))
        .alias("clv_12m"))


def with_clv_tier(scored: DataFrame) -> DataFrame:
    """Bronze for zero value; Silver/Gold/Platinum by the 33 % / 66 % quantiles of non-zero values."""
    cuts = exact_quantiles(scored.where(F.col("clv_12m") != 0), "clv_12m", [0.33, 0.66],
                           names=["__p33", "__p66"])
    tier = (F.when(F.col("clv_12m") == 0, "Bronze")
            .when(F.col("clv_12m") <= F.col("__p33"), "Silver")
            .when(F.col("clv_12m") <= F.col("__p66"), "Gold")
            .otherwise("Platinum"))
    return scored.crossJoin(F.broadcast(cuts)).withColumn("clv_tier", tier).drop("__p33", "__p66")


# --------------------------------------------------------------------------- reports

def frequency_distribution(summary: DataFrame) -> DataFrame:
    total = summary.agg(F.count(F.lit(1)).alias("__n"))
    return (summary.groupBy("frequency").agg(F.count(F.lit(1)).cast("long").alias("persons"))
            .crossJoin(F.broadcast(total))
            .select("frequency", "persons", (F.col("persons") * 100.0 / F.col("__n")).alias("pct")))


def clv_tier_summary(clv: DataFrame) -> DataFrame:
    spark = clv.sparkSession
    tiers = spark.createDataFrame([(t, i + 1) for i, t in enumerate(CLV_TIERS)],
                                  "clv_tier string, tier_order int")
    stats = clv.groupBy("clv_tier").agg(
        F.count(F.lit(1)).cast("long").alias("persons"), F.sum("clv_12m").alias("clv_sum"),
        F.avg("clv_12m").alias("clv_mean"),
        F.avg("predicted_purchases_12m").alias("avg_predicted_purchases"),
        F.avg("prob_alive").alias("avg_prob_alive"))
    total = clv.agg(F.count(F.lit(1)).alias("__n"))
    return (tiers.join(stats, "clv_tier", "left").crossJoin(F.broadcast(total)).select(
        "clv_tier", "tier_order", F.coalesce("persons", F.lit(0)).cast("long").alias("persons"),
        F.when(F.col("__n") > 0, F.coalesce("persons", F.lit(0)) * 100.0 / F.col("__n"))
        .alias("pct"),
        "clv_sum", "clv_mean", "avg_predicted_purchases", "avg_prob_alive")
        .orderBy("tier_order"))


def top_share(clv: DataFrame, fraction: float = 0.2, value: str = "clv_12m") -> DataFrame:
    """Share of the total held by the top floor(fraction * n) rows by value."""
    ranked = with_positions(clv.select(PERSON, value),
                            [F.col(value).desc(), F.col(PERSON).asc()])
    agg = ranked.agg(F.max("group_n").alias("n"), F.sum(value).alias("total"),
                     F.sum(F.when(F.col("pos") <= F.floor(F.col("group_n") * fraction),
                                  F.col(value))).alias("top"))
    return agg.select(F.floor(F.coalesce("n", F.lit(0)) * fraction).cast("long").alias("top_n"),
                      F.when(F.col("total") != 0, 100.0 * F.coalesce("top", F.lit(0.0))
                             / F.col("total")).alias("share_pct"))


def cohort_retention(tx: DataFrame) -> DataFrame:
    """Per month of first purchase and each month since: persons who bought and what they spent.

    Months without purchases up to the latest one are listed too.
    """
    monthly = tx.groupBy(PERSON, F.trunc("order_date", "month").alias("month")).agg(F.sum("order_value").alias("value"))
    first = Window.partitionBy(PERSON)
    rows = monthly.withColumn("cohort_month", F.min("month").over(first))
    since = F.months_between("month", "cohort_month").cast("int").alias("months_since")
    active = rows.groupBy("cohort_month", since).agg(F.count(F.lit(1)).alias("persons"), F.sum("value").alias("revenue"))
    sizes = active.where("months_since = 0").select("cohort_month", F.col("persons").alias("cohort_size"))
    last = monthly.agg(F.max("month").alias("last"))
    grid = sizes.crossJoin(F.broadcast(last)).select(
        "cohort_month", "cohort_size", F.explode(F.sequence(F.lit(0), F.months_between("last", "cohort_month").cast("int"))).alias("months_since"))
    people = F.coalesce("persons", F.lit(0))
    return grid.join(active, ["cohort_month", "months_since"], "left").select(
        "cohort_month", "months_since", "cohort_size", people.alias("active_persons"),
        (100.0 * people / F.col("cohort_size")).alias("retention_pct"), F.coalesce("revenue", F.lit(0.0)).alias("revenue"))


def top_persons(clv: DataFrame, top: int = 10) -> DataFrame:
    """The persons with the most expected purchases, and the repeat buyers with the highest value."""
    columns = [PERSON, "frequency", "monetary_value", "prob_alive", "predicted_purchases_12m", "clv_12m"]
    repeat = clv.where("frequency > 0 and monetary_value > 0")
    lists = []
    for name, rows, value in (("purchases", clv, "predicted_purchases_12m"), ("value", repeat, "clv_12m")):
        order = [F.desc_nulls_last(value), F.asc(PERSON)]
        best = rows.select(*columns).orderBy(*order).limit(top)
        lists.append(best.select(F.lit(name).alias("ranking"), F.row_number().over(Window.orderBy(*order)).alias("rank"), *columns))
    return lists[0].union(lists[1])


# --------------------------------------------------------------------------- pipeline

class LifetimeData:
    """Lifetime-value tables and fitted models of one source folder."""

    def __init__(self, spark: SparkSession, source_dir: str):
        self.spark = spark
        self.source_dir = source_dir
        self.shop = Shop(spark, source_dir)
        self._bg: dict | None = None
        self._gg: dict | None = None
        self._cal: dict | None = None

    def transactions(self) -> DataFrame:
        s = self.shop
        return daily_transactions(s.orders, s.customers, s.items)

    def end(self) -> DataFrame:
        return snapshot_frame(self.shop.orders)

    def summary(self) -> DataFrame:
        """Per-person summary, written once: both fits and the scores scan it several times."""
        return materialize(self.spark, self.source_dir, "rft_summary",
                           lambda: rft_summary(self.transactions(), self.end()))

    def cal_holdout(self, cal_end: dt.date = CAL_END) -> DataFrame:
        cal = self.spark.range(1).select(F.lit(cal_end).alias("cal_end"))
        return calibration_holdout(self.transactions(), cal, self.end())

    def bgnbd(self) -> dict:
        if self._bg is None:
            self._bg = fit_bgnbd(self.summary())
            save_params(self.spark, self._bg, BGNBD_SCHEMA,
                        work_dir(self.spark, self.source_dir, "models", "bgnbd"))
        return self._bg

    def calibration_fit(self) -> dict:
        if self._cal is None:
            self._cal = fit_bgnbd(self.cal_holdout(), "frequency_cal", "recency_cal", "t_cal")
            save_params(self.spark, self._cal, BGNBD_SCHEMA,
                        work_dir(self.spark, self.source_dir, "models", "bgnbd_calibration"))
        return self._cal

    def gamma_gamma(self) -> dict:
        if self._gg is None:
            self._gg = fit_gamma_gamma(self.summary())
            save_params(self.spark, self._gg, GG_SCHEMA,
                        work_dir(self.spark, self.source_dir, "models", "gamma_gamma"))
        return self._gg

    def clv(self) -> DataFrame:
        """Per-person value table, written once and read back (cuts the lineage)."""
        return materialize(self.spark, self.source_dir, "clv_12m", lambda: with_clv_tier(written_copy(
            clv_scores(self.summary(), self.bgnbd(), self.gamma_gamma()), self.source_dir, "clv_scores")))


def holdout_evaluation(cal_holdout: DataFrame, params: dict) -> DataFrame:
    bg = _bg_tuple(params)

    def predict(xs, txs, ts, ds):
        out = np.empty(len(xs))
        d = ds.to_numpy(float)
        for horizon in np.unique(d):
            sel = d == horizon
            out[sel] = clv_models.expected_purchases(
                bg, float(horizon), xs.to_numpy(float)[sel], txs.to_numpy(float)[sel],
                ts.to_numpy(float)[sel])
        return pd.Series(out)

    udf = F.pandas_udf(predict, "double")
    scored = cal_holdout.withColumn("predicted", udf("frequency_cal", "recency_cal", "t_cal",
                                                     "duration_holdout"))
    return scored.groupBy("frequency_cal").agg(
        F.count(F.lit(1)).cast("long").alias("customers"),
        F.avg("predicted").alias("avg_predicted"),
        F.avg("frequency_holdout").alias("avg_actual"))


def expected_avg_value(summary: DataFrame, gg: dict) -> DataFrame:
    rows = with_expected_value(summary.where((F.col("frequency") > 0)
                                             & (F.col("monetary_value") > 0)), gg)
    means = rows.agg(F.avg("monetary_value").alias("mm"), F.avg("expected_avg_value").alias("me"))
    return rows.crossJoin(F.broadcast(means)).select(
        PERSON, "monetary_value", "expected_avg_value",
        (100.0 * (F.col("mm") - F.col("me")) / F.col("mm")).alias("shrinkage_pct"))


# --------------------------------------------------------------------------- jobs

def daily_transactions_job(spark, source_dir):
    return LifetimeData(spark, source_dir).transactions()


def rft_summary_job(spark, source_dir):
    return LifetimeData(spark, source_dir).summary()


def calibration_holdout_summary_job(spark, source_dir):
    return LifetimeData(spark, source_dir).cal_holdout()


def frequency_distribution_job(spark, source_dir):
    return frequency_distribution(LifetimeData(spark, source_dir).summary())


def correlation_matrix_job(spark, source_dir):
    return correlation_matrix(LifetimeData(spark, source_dir).summary(),
                              ["frequency", "recency", "t_age", "monetary_value"])


def bgnbd_fit_job(spark, source_dir):
    data = LifetimeData(spark, source_dir)
    data.bgnbd()
    return spark.read.parquet(work_dir(spark, source_dir, "models", "bgnbd"))


def calibration_fit_job(spark, source_dir):
    data = LifetimeData(spark, source_dir)
    data.calibration_fit()
    return spark.read.parquet(work_dir(spark, source_dir, "models", "bgnbd_calibration"))


def gamma_gamma_fit_job(spark, source_dir):
    data = LifetimeData(spark, source_dir)
    data.gamma_gamma()
    return spark.read.parquet(work_dir(spark, source_dir, "models", "gamma_gamma"))


def holdout_evaluation_job(spark, source_dir):
    data = LifetimeData(spark, source_dir)
    return holdout_evaluation(data.cal_holdout(), data.calibration_fit())


def expected_purchases_12m_job(spark, source_dir):
    data = LifetimeData(spark, source_dir)
    return with_bgnbd_scores(data.summary(), data.bgnbd()).select(
        PERSON, "predicted_purchases_12m", "prob_alive")


def expected_avg_value_job(spark, source_dir):
    data = LifetimeData(spark, source_dir)
    return expected_avg_value(data.summary(), data.gamma_gamma())


def clv_12m_job(spark, source_dir):
    return LifetimeData(spark, source_dir).clv()


def clv_tier_summary_job(spark, source_dir):
    return clv_tier_summary(LifetimeData(spark, source_dir).clv())


def top20_clv_share_job(spark, source_dir):
    return top_share(LifetimeData(spark, source_dir).clv())


def cohort_retention_job(spark, source_dir):
    return cohort_retention(LifetimeData(spark, source_dir).transactions())


def top_persons_job(spark, source_dir):
    return top_persons(LifetimeData(spark, source_dir).clv())
