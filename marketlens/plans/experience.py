"""Customer experience over time: loyalty, what moves the rating, a cube for dashboards, and lasting seller problems.

Orders, reviews and lines are reduced to one row per order (or per seller) before they
meet, so later steps work on counts and sums. Exact repeated input rows count once,
except where a figure of another report is quoted, which keeps that report's rule.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.functions.numbers import round2, safe_ratio
from marketlens.functions.timestamps import seconds_between, year_month
from marketlens.operators.sentiment import label_reviews
from marketlens.plans.marts import first_category, freight_share, seller_scores
from marketlens.plans.sellers import seller_late_handoff_by_month
from marketlens.sources.tables import Snapshot


def _delivered() -> Column:
    return (F.col("order_status") == "delivered") & F.col("order_delivered_customer_date").isNotNull()


def _after_estimate() -> Column:
    return F.col("order_delivered_customer_date") > F.col("order_estimated_delivery_date")


def _placed(orders: DataFrame, customers: DataFrame, categories: DataFrame) -> DataFrame:
    """Orders with their customer's state and their category, '' where unknown."""
    states = customers.select("customer_id", "customer_state")
    return orders.join(states, "customer_id", "left").join(categories, "order_id", "left").fillna("", ["customer_state", "category_english"])


def experience_cube(orders: DataFrame, reviews: DataFrame, customers: DataFrame, categories: DataFrame) -> DataFrame:
    """Orders, deliveries and reviews for every combination of month, state and category; NULL means all values.

    Combinations are summed before the cube multiplies them by eight.
    """
    names = ["purchase_month", "customer_state", "category_english"]
    measures = ["orders", "delivered", "late", "reviews", "negative_reviews", "score_sum"]
    negative = (F.col("sentiment_category") == "Negative").cast("long")
    opinions = label_reviews(reviews).groupBy("order_id").agg(
        F.count(F.lit(1)).alias("reviews"), F.sum(negative).alias("negative_reviews"), F.sum("review_score").alias("score_sum")
    )
    rows = _placed(orders, customers, categories).join(opinions, "order_id", "left").select(
        year_month(F.col("order_purchase_timestamp")).alias("purchase_month"),
        "customer_state",
        "category_english",
        F.lit(1).alias("orders"),
        _delivered().cast("long").alias("delivered"),
        (_delivered() & _after_estimate()).cast("long").alias("late"),
        *[F.coalesce(c, F.lit(0)).alias(c) for c in measures[3:]],
    )
    cells = rows.groupBy(*names).agg(*[F.sum(m).alias(m) for m in measures])
    cube = cells.cube(*names).agg(*[F.sum(m).cast("long").alias(m) for m in measures])
    return cube.select(*names, *measures[:5], safe_ratio(F.col("score_sum"), F.col("reviews")).alias("avg_score"))


def loyalty_after_first_delivery(orders: DataFrame, customers: DataFrame, reviews: DataFrame) -> DataFrame:
    """Share of shoppers who order again after their first delivery arrived, by its year, lateness and lowest score."""
    owned = orders.join(customers.select("customer_id", "customer_unique_id"), "customer_id")
    details = ["order_status", "order_delivered_customer_date", "order_estimated_delivery_date"]
    first = owned.groupBy("customer_unique_id").agg(F.min(F.struct("order_purchase_timestamp", "order_id", *details)).alias("first"))
    first = first.select("customer_unique_id", "first.*").where(_delivered())
    later = owned.select("customer_unique_id", F.col("order_id").alias("next_id"), F.col("order_purchase_timestamp").alias("next"))
    returns = (F.col("next") > F.col("order_delivered_customer_date")) & (F.col("next_id") != F.col("order_id"))
    shoppers = first.join(later, "customer_unique_id").groupBy("customer_unique_id").agg(
        *[F.first(c).alias(c) for c in ["order_id", "order_purchase_timestamp", *details[1:]]], F.min(F.when(returns, F.col("next"))).alias("next")
    )
    lowest = reviews.groupBy("order_id").agg(F.min("review_score").cast("int").alias("first_score"))
    groups = shoppers.join(lowest, "order_id", "left").groupBy(
        F.year("order_purchase_timestamp").alias("first_year"), _after_estimate().alias("first_late"), "first_score"
    )
    found = groups.agg(
        F.count(F.lit(1)).alias("shoppers"),
        F.count("next").alias("returned"),
        F.sum(seconds_between(F.col("order_delivered_customer_date"), F.col("next"))).alias("seconds"),
    )
    share = safe_ratio(F.col("returned"), F.col("shoppers")).alias("return_share")
    return found.select(
        "first_year", "first_late", "first_score", "shoppers", "returned", share, safe_ratio(F.col("seconds") / 86400, F.col("returned")).alias("avg_days_to_return")
    )


def rating_change_drivers(orders: DataFrame, reviews: DataFrame, customers: DataFrame, categories: DataFrame) -> DataFrame:
    """Splits each year's change of the mean score over delivery, category and state.

    A segment contributes by its own change of score and by its changed share of the
    reviews; both effects, summed over a driver's segments, give the whole change.
    """
    delivery = F.when(~_delivered(), "undelivered").when(_after_estimate(), "late").otherwise("on time")
    segment = lambda driver, value: F.struct(F.lit(driver).alias("driver"), value.alias("segment"))
    drivers = F.array(segment("delivery", delivery), segment("category", F.col("category_english")), segment("state", F.col("customer_state")))
    scores = reviews.groupBy("order_id").agg(F.count(F.lit(1)).alias("n"), F.sum("review_score").alias("s"))
    rows = _placed(orders, customers, categories).join(scores, "order_id").select(F.year("order_purchase_timestamp").alias("year"), "n", "s", F.explode(drivers).alias("d"))
    yearly = rows.groupBy("year", "d.driver", "d.segment").agg(F.sum("n").alias("n"), F.sum("s").alias("s"))

    keys, none = ["purchase_year", "driver", "segment"], F.lit(0)
    now = yearly.select(F.col("year").alias(keys[0]), *keys[1:], none.alias("n0"), none.alias("t0"), F.col("n").alias("n1"), F.col("s").alias("t1"))
    before = yearly.select((F.col("year") + 1).alias(keys[0]), *keys[1:], F.col("n").alias("n0"), F.col("s").alias("t0"), none.alias("n1"), none.alias("t1"))
    both = now.unionByName(before).groupBy(*keys).agg(*[F.sum(c).alias(c) for c in ("n0", "t0", "n1", "t1")])
    # The window runs over segments of a year: a few dozen rows, however many reviews there are.
    whole = Window.partitionBy("purchase_year", "driver")
    both = both.select("*", *[F.sum(c).over(whole).alias(f"all_{c}") for c in ("n0", "t0", "n1", "t1")]).where("all_n0 > 0 and all_n1 > 0")
    s0, s1 = (safe_ratio(F.col(f"t{i}"), F.col(f"n{i}")) for i in "01")
    s0, s1 = F.coalesce(s0, s1), F.coalesce(s1, s0)
    w0, w1 = (F.col(f"n{i}") / F.col(f"all_n{i}") for i in "01")
    means = F.col("all_t0") / F.col("all_n0") + F.col("all_t1") / F.col("all_n1")
    return both.select(
        *keys,
        F.col("n0").cast("long").alias("reviews_before"),
        F.col("n1").cast("long").alias("reviews"),
        ((s1 - s0) * (w0 + w1) / 2).alias("score_effect"),
        ((w1 - w0) * (s0 + s1 - means) / 2).alias("mix_effect"),
    )


def category_freight_burden(items: DataFrame, categories: DataFrame, reviews: DataFrame) -> DataFrame:
    """Freight as a share of price per order category, and apart for orders with and without complaints."""
    complaints = label_reviews(reviews).where(F.col("sentiment_category") == "Negative").select("order_id", F.lit(True).alias("complaint")).distinct()
    per_order = freight_share(items).join(categories, "order_id").join(complaints, "order_id", "left").fillna(False, ["complaint"])

    def percent(*condition: Column) -> Column:
        total = lambda c: F.sum(F.when(condition[0], F.col(c)) if condition else F.col(c))
        return round2(total("total_freight") / (total("total_price") + F.lit(0.0001)) * F.lit(100))

    return per_order.groupBy("category_english").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("total_price").cast("double").alias("total_price"),
        F.sum("total_freight").cast("double").alias("total_freight"),
        percent().alias("freight_value_pct"),
        F.count_if("complaint").alias("complaint_orders"),
        percent(F.col("complaint")).alias("complaint_freight_pct"),
        percent(~F.col("complaint")).alias("other_freight_pct"),
    )


def seller_response_sla(items: DataFrame, reviews: DataFrame, scores: DataFrame) -> DataFrame:
    """Per seller of ``scores``: how fast reviews of its orders are answered, next to its late hand-off rate."""
    seconds = reviews.select("order_id", seconds_between(F.col("review_creation_date"), F.col("review_answer_timestamp")).alias("seconds"))
    answers = items.select("order_id", "seller_id").distinct().join(seconds, "order_id").groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("reviews"), F.count_if(F.col("seconds").between(0, 86400)).alias("quick"), F.sum("seconds").alias("seconds")
    )
    return scores.select("seller_id", "seller_late_shipping_rate").join(answers, "seller_id", "left").select(
        "seller_id",
        F.coalesce("reviews", F.lit(0)).alias("reviews"),
        safe_ratio(F.col("quick"), F.col("reviews")).alias("within_day_share"),
        safe_ratio(F.col("seconds") / 3600, F.col("reviews")).alias("avg_answer_hours"),
        "seller_late_shipping_rate",
    )


def consistently_slow_sellers(monthly: DataFrame) -> DataFrame:
    """Longest run of months, two at least, in which a seller was late more often than the market.

    ``monthly`` has the late hand-offs per seller and month. Shares are compared as
    products of whole numbers, so equal shares are equal.
    """
    market = monthly.groupBy("limit_month").agg(F.sum("lines").alias("all_lines"), F.sum("late_lines").alias("all_late"))
    slow = monthly.join(market, "limit_month").where("late_lines * all_lines > all_late * lines")
    month = F.substring("limit_month", 1, 4).cast("int") * 12 + F.substring("limit_month", 6, 2).cast("int")
    streak = month - F.row_number().over(Window.partitionBy("seller_id").orderBy("limit_month"))
    streaks = slow.withColumn("streak", streak).groupBy("seller_id", "streak").agg(
        F.count(F.lit(1)).alias("streak_months"),
        F.max("limit_month").alias("last_month"),
        F.min("limit_month").alias("first_month"),
        F.sum("lines").alias("lines"),
        F.sum("late_lines").alias("late_lines"),
    )
    longest = F.max(F.struct("streak_months", "last_month", "first_month", "lines", "late_lines")).alias("s")
    best = streaks.where("streak_months >= 2").groupBy("seller_id").agg(longest).select("seller_id", "s.*")
    columns = ["seller_id", "streak_months", "first_month", "last_month", "lines", "late_lines"]
    return best.select(*columns, safe_ratio(F.col("late_lines"), F.col("lines")).alias("late_share"))


def _categories(s: Snapshot) -> DataFrame:
    return first_category(s.core("order_items"), s.core("products"), s.core("category_translation"))


def run_experience_cube(spark: SparkSession, folder: str) -> DataFrame:
    s = Snapshot(spark, folder)
    return experience_cube(s.core_distinct("shop_orders"), s.core_distinct("order_reviews"), s.core_distinct("customers"), _categories(s))


def run_loyalty_after_first_delivery(spark: SparkSession, folder: str) -> DataFrame:
    s = Snapshot(spark, folder)
    return loyalty_after_first_delivery(s.core_distinct("shop_orders"), s.core_distinct("customers"), s.core_distinct("order_reviews"))


def run_rating_change_drivers(spark: SparkSession, folder: str) -> DataFrame:
    s = Snapshot(spark, folder)
    return rating_change_drivers(s.core_distinct("shop_orders"), s.core_distinct("order_reviews"), s.core_distinct("customers"), _categories(s))


def run_category_freight_burden(spark: SparkSession, folder: str) -> DataFrame:
    s = Snapshot(spark, folder)
    return category_freight_burden(s.core("order_items"), _categories(s), s.core("order_reviews"))


def run_seller_response_sla(spark: SparkSession, folder: str) -> DataFrame:
    s = Snapshot(spark, folder)
    scores = seller_scores(s.core("order_items"), s.core("shop_orders"), s.core("order_reviews"))
    return seller_response_sla(s.core("order_items"), s.core_distinct("order_reviews"), scores)


def run_consistently_slow_sellers(spark: SparkSession, folder: str) -> DataFrame:
    s = Snapshot(spark, folder)
    return consistently_slow_sellers(seller_late_handoff_by_month(s.core_distinct("order_items"), s.core_distinct("shop_orders")))
