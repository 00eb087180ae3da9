"""Repeat-purchase ("churn") data: order history, labels, first-order features,
the modelling table, its time split and the evaluation of scored persons.

Persons are ``customer_unique_id``; ``customer_id`` is per order. All picks
(first order, latest id, first payment, latest review) carry a total order so
reruns give the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martlens.functions.columns import dow_sunday0, round_half_even, utc_date
from martlens.operators import metrics
from martlens.operators.ranking import with_positions
from martlens.plans.features import feature_store, snapshot_frame, spend_tiers
from martlens.plans.star import orders_clean, products_clean
from martlens.session import materialize
from martlens.sources.raw import Shop

DELIVERED = "delivered"
_FAR = 2 ** 63 - 1


def order_history(orders: DataFrame, customers: DataFrame, items: DataFrame) -> DataFrame:
    """Summed item price per (person, customer id, purchase day, status), delivered."""
    per_order = items.groupBy("order_id").agg(F.sum("price").alias("v"))
    rows = (orders.where(F.col("order_status") == DELIVERED)
            .join(customers.select("customer_id", "customer_unique_id"), "customer_id")
            .join(per_order, "order_id"))
    return rows.groupBy(
        "customer_unique_id", "customer_id",
        utc_date("order_purchase_timestamp").alias("order_date"), "order_status").agg(
        F.sum("v").alias("order_value"))


def repeat_labels(history: DataFrame, snapshot: DataFrame, min_age_days: int = 90) -> DataFrame:
    """returned = more than one history row, for persons at least ``min_age_days`` old."""
    per = (history.where(F.col("order_date").isNotNull()).groupBy("customer_unique_id").agg(
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
        F.count(F.lit(1)).cast("long").alias("total_orders"),
        F.sum("order_value").alias("total_revenue")))
    labelled = per.crossJoin(F.broadcast(snapshot.select(F.col(snapshot.columns[0]).alias("__s"))))
    returned = F.when(F.col("total_orders") > 1, 1).otherwise(0)
    return (labelled.withColumn("days_since_first",
                                F.datediff("__s", "first_order_date").cast("int"))
            .where(F.col("days_since_first") >= min_age_days)
            .select("customer_unique_id", "first_order_date", "last_order_date", "total_orders",
                    "total_revenue", "days_since_first", returned.alias("returned"),
                    (1 - returned).alias("churned")))


def person_latest_customer_id(history: DataFrame) -> DataFrame:
    """customer_id of each person's latest order day, ties to the greatest id."""
    return (history.where(F.col("order_date").isNotNull()).groupBy("customer_unique_id")
            .agg(F.max_by("customer_id", F.struct("order_date", "customer_id"))
                 .alias("customer_id")))


def first_order_features(orders: DataFrame, customers: DataFrame, items: DataFrame,
                         products: DataFrame, categories: DataFrame, payments: DataFrame,
                         reviews: DataFrame) -> DataFrame:
    """Timing, delivery, basket, payment and review of each person's first delivered order."""
    clean = orders_clean(orders).where(F.col("order_status") == DELIVERED)
    keyed = clean.join(customers.select("customer_id", "customer_unique_id"), "customer_id")
    pick = F.struct(F.col("purchased_at").isNull().alias("n"), F.col("purchased_at").alias("t"),
                    F.col("order_id").alias("o"))
    first = keyed.groupBy("customer_unique_id").agg(F.min_by(
        F.struct("customer_id", "order_id", "purchased_at", "actual_delivery_days",
                 "delivery_delta_days"), pick).alias("f")).select("customer_unique_id", "f.*")
    first_ids = first.select("order_id")
    lines = (items.join(first_ids, "order_id", "left_semi")
             .join(products_clean(products, categories).select("product_id", "weight_g",
                                                               "category_en"), "product_id"))
    basket = lines.groupBy("order_id").agg(
        F.count("order_item_id").cast("long").alias("n_items"),
        F.sum("price").alias("order_value"), F.sum("freight_value").alias("freight_value"),
        F.sum(F.col("price") + F.col("freight_value")).alias("__total"),
        F.count_distinct("product_id").cast("long").alias("distinct_products"),
        F.avg("weight_g").alias("avg_product_weight"),
        F.count_distinct("category_en").cast("long").alias("categories_in_order"))
    pay = (payments.join(first_ids, "order_id", "left_semi").groupBy("order_id").agg(
        F.min_by(F.struct("payment_type", "payment_installments", "payment_value"),
                 F.struct("payment_sequential", "payment_type", "payment_installments",
                          "payment_value")).alias("p")))
    review_order = F.struct(
        F.coalesce(-F.unix_micros("review_creation_date"), F.lit(_FAR)).alias("d"),
        F.col("review_id"))
    rev = (reviews.join(first_ids, "order_id", "left_semi").groupBy("order_id").agg(
        F.min_by(F.struct("review_score", F.col("review_comment_message").isNotNull()
                          .cast("int").alias("left_comment")), review_order).alias("r")))
    out = first.join(basket, "order_id", "left").join(pay, "order_id", "left") \
        .join(rev, "order_id", "left")
    return out.select(
        "customer_unique_id", "customer_id", "order_id",
        utc_date("purchased_at").alias("order_date"),
        F.month("purchased_at").alias("order_month"), dow_sunday0("purchased_at").alias("order_dow"),
        F.hour("purchased_at").alias("order_hour"), "actual_delivery_days",
        "delivery_delta_days", "n_items", "order_value", "freight_value",
        (F.col("freight_value") / F.when(F.col("__total") != 0, F.col("__total")))
        .alias("freight_pct"),
        "distinct_products", "avg_product_weight", "categories_in_order",
        F.col("p.payment_type").alias("payment_type"),
        F.col("p.payment_installments").alias("payment_installments"),
        F.col("p.payment_value").alias("payment_value"),
        F.col("r.review_score").alias("review_score"),
        F.col("r.left_comment").alias("left_comment"))


def ordinal_codes(frame: DataFrame, column: str, out: str) -> DataFrame:
    """0-based position of the value among the sorted distinct values; null -> -1.

    The codebook is built from the distinct values (a categorical domain such
    as tiers or payment types) and joined back.
    """
    book = (frame.select(column).where(F.col(column).isNotNull()).distinct()
            .withColumn(out, (F.dense_rank().over(Window.orderBy(column)) - 1).cast("int")))
    return frame.join(F.broadcast(book), column, "left").withColumn(
        out, F.coalesce(F.col(out), F.lit(-1)).cast("int"))


MODEL_FEATURES = ("log_recency", "log_frequency", "log_monetary", "log_avg_order_value",
                  "category_diversity", "avg_review_score", "review_count", "is_reviewer",
                  "avg_delivery_days", "avg_delivery_delta", "late_deliveries",
                  "avg_installments", "max_installments", "high_installment_flag",
                  "weekend_purchase_rate", "freight_to_revenue_ratio", "tenure_days",
                  "segment_code")

MODELING_COLUMNS = ("customer_id", "customer_unique_id", "returned", "churned", "total_orders",
                    "first_order_date", "days_since_first", "log_recency", "log_monetary",
                    "tenure_days", "spend_tier", "segment_code", "fo_order_value",
                    "fo_review_score", "fo_payment_type", "fo_payment_code")


class ChurnData:
    """The repeat-purchase tables of one source folder, built lazily."""

    def __init__(self, spark, source_dir: str, min_age_days: int = 90):
        self.spark = spark
        self.source_dir = source_dir
        self.shop = Shop(spark, source_dir)
        self.min_age_days = min_age_days

    def history(self) -> DataFrame:
        s = self.shop
        return order_history(s.orders, s.customers, s.items)

    def labels(self) -> DataFrame:
        return repeat_labels(self.history(), snapshot_frame(self.shop.orders), self.min_age_days)

    def latest_ids(self) -> DataFrame:
        return person_latest_customer_id(self.history())

    def first_orders(self) -> DataFrame:
        s = self.shop
        return first_order_features(s.orders, s.customers, s.items, s.products, s.categories,
                                    s.payments, s.reviews)

    def people(self) -> DataFrame:
        """Each labelled person with their latest customer id, if that has features; written once."""
        def build():
            known = feature_store(self.spark, self.source_dir).select("customer_id")
            return self.labels().join(self.latest_ids(), "customer_unique_id").join(known, "customer_id")
        return materialize(self.spark, self.source_dir, f"labelled_people_{self.min_age_days}", build)

    def modeling(self) -> DataFrame:
        """Feature-store rows of each labelled person's latest customer id, all columns.

        The joined rows are written once: the codes, the class weight and the
        training rows all scan them.
        """
        def build():
            store = feature_store(self.spark, self.source_dir)
            fo = self.first_orders().select(
                "customer_id", F.col("order_value").alias("fo_order_value"),
                F.col("review_score").alias("fo_review_score"),
                F.col("payment_type").alias("fo_payment_type"))
            return (store.drop("first_order_date", "last_order_date").join(self.people(), "customer_id")
                    .join(spend_tiers(self.shop).select("customer_id", "spend_tier"), "customer_id", "left")
                    .join(fo, "customer_id", "left"))
        rows = materialize(self.spark, self.source_dir, f"churn_modeling_{self.min_age_days}", build)
        return ordinal_codes(ordinal_codes(rows, "spend_tier", "segment_code"), "fo_payment_type", "fo_payment_code")

    def split(self) -> DataFrame:
        return time_split(self.people())

    def stand_in_scores(self) -> DataFrame:
        """Label and a deterministic score per person, for the evaluation jobs."""
        return self.labels().select(
            "customer_unique_id", F.col("returned").alias("label"),
            (F.col("total_revenue") / (F.col("total_revenue") + 100.0)).alias("score"))


def class_weight_ratio(modeling: DataFrame, label: str = "returned") -> DataFrame:
    agg = modeling.agg(F.count_if(F.col(label) == 1).alias("positives"),
                       F.count_if(F.col(label) == 0).alias("negatives"))
    return agg.select("positives", "negatives", F.when(
        F.col("positives") > 0,
        round_half_even(F.col("negatives") / F.col("positives"), 2)).alias("ratio"))


def time_split(modeling: DataFrame, percents=(70, 15)) -> DataFrame:
    """70/15/15 by position in (first_order_date, customer_id) order."""
    rows = modeling.where(F.col("first_order_date").isNotNull()).select(
        "customer_id", "customer_unique_id", "first_order_date", "returned")
    ranked = with_positions(rows, [F.col("first_order_date").asc(), F.col("customer_id").asc()])
    n = F.col("group_n")
    train_end = F.floor(n * percents[0] / 100)
    val_end = F.floor(n * sum(percents) / 100)
    return ranked.select(
        "customer_id", "customer_unique_id", "first_order_date", "returned",
        F.when(F.col("pos") <= train_end, "train").when(F.col("pos") <= val_end, "val")
        .otherwise("test").alias("split"), F.col("pos").alias("split_position"))


def example_case_pick(split: DataFrame, scores: DataFrame, high: float = 0.6) -> DataFrame:
    """First test row (in split order) that returned with score > high, else first returner."""
    test = (split.where((F.col("split") == "test") & (F.col("returned") == 1))
            .join(scores.select("customer_unique_id", "score"), "customer_unique_id", "left"))
    pick = F.struct((~F.coalesce(F.col("score") > high, F.lit(False))).alias("weak"),
                    F.col("split_position").alias("p"))
    one = test.agg(F.min_by(F.struct("customer_id", "returned", "score"), pick).alias("c"))
    return one.where(F.col("c").isNotNull()).select("c.customer_id", "c.returned", "c.score")


def churn_run_summary(data: ChurnData) -> DataFrame:
    labels = data.labels()
    split = data.split()
    scores = data.stand_in_scores()
    scored = split.join(scores.select("customer_unique_id", "score"), "customer_unique_id", "left") \
        .withColumnRenamed("returned", "label")
    base = labels.agg(F.count(F.lit(1)).cast("long").alias("n_persons"),
                      F.avg("returned").alias("return_rate"))
    sizes = split.agg(*[F.count_if(F.col("split") == s).cast("long").alias(f"n_{s}")
                        for s in ("train", "val", "test")])
    weight = class_weight_ratio(data.modeling()).select(F.col("ratio").alias("class_weight"))
    test = scored.where(F.col("split") == "test")
    auc = metrics.roc_auc(test).select(F.col("auc").alias("test_auc"))
    ap = metrics.average_precision(test).select(F.col("ap").alias("test_ap"))
    best = (metrics.threshold_sweep(scored.where(F.col("split") == "val"))
            .where("best").select("threshold"))
    return (base.crossJoin(sizes).crossJoin(weight).crossJoin(auc).crossJoin(ap)
            .crossJoin(best.agg(F.max("threshold").alias("threshold"))))


# --------------------------------------------------------------------------- jobs

def order_history_job(spark, source_dir):
    return ChurnData(spark, source_dir).history()


def repeat_labels_job(spark, source_dir):
    return ChurnData(spark, source_dir).labels()


def person_latest_customer_id_job(spark, source_dir):
    return ChurnData(spark, source_dir).latest_ids()


def first_order_features_job(spark, source_dir):
    return ChurnData(spark, source_dir).first_orders()


def churn_modeling_table_job(spark, source_dir):
    return ChurnData(spark, source_dir).modeling().select(*MODELING_COLUMNS)


def class_weight_ratio_job(spark, source_dir):
    return class_weight_ratio(ChurnData(spark, source_dir).modeling())


def time_split_job(spark, source_dir):
    return ChurnData(spark, source_dir).split().drop("split_position")


def roc_auc_eval_job(spark, source_dir):
    return metrics.roc_auc(ChurnData(spark, source_dir).stand_in_scores())


def average_precision_eval_job(spark, source_dir):
    return metrics.average_precision(ChurnData(spark, source_dir).stand_in_scores())


def confusion_matrix_eval_job(spark, source_dir):
    return metrics.confusion(ChurnData(spark, source_dir).stand_in_scores(), 0.5)


def classification_report_job(spark, source_dir):
    conf = metrics.confusion(ChurnData(spark, source_dir).stand_in_scores(), 0.5)
    return metrics.classification_report(conf)


def roc_curve_points_job(spark, source_dir):
    return metrics.roc_curve(ChurnData(spark, source_dir).stand_in_scores())


def pr_curve_points_job(spark, source_dir):
    return metrics.pr_curve(ChurnData(spark, source_dir).stand_in_scores())


def threshold_f1_sweep_job(spark, source_dir):
    return metrics.threshold_sweep(ChurnData(spark, source_dir).stand_in_scores())


def example_case_pick_job(spark, source_dir):
    data = ChurnData(spark, source_dir)
    return example_case_pick(data.split(), data.stand_in_scores())


def churn_run_summary_job(spark, source_dir):
    return churn_run_summary(ChurnData(spark, source_dir))
