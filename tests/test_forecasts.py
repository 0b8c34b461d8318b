"""Next order dates, product demand and substitutes."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import functions as F

from basketflow.models import demand
from basketflow.models.next_order import predict_days_to_next_order
from basketflow.operators.silver import clean_orders
from basketflow.operators.substitutes import product_substitutes
from basketflow.sources.raw import RAW_SCHEMAS


def test_next_order_is_nearer_than_the_usual_gap(spark, small_dir):
    orders = spark.read.parquet(f"{small_dir}/shop_orders.parquet")
    believable = "days_since_prior_order between 0 and 30"
    history = clean_orders(orders).where(believable)
    usual = history.groupBy("user_id").agg(F.median("days_since_prior_order").alias("guess"))
    anyone = history.agg(F.median("days_since_prior_order")).first()[0]
    real = clean_orders(orders, "test").where(believable).select("order_id", "user_id", F.col("days_since_prior_order").alias("real"))
    judged = real.join(predict_days_to_next_order(orders), ["order_id", "user_id"]).join(usual, "user_id", "left").fillna({"guess": anyone})
    model, guess, n = judged.select(F.avg(F.abs(F.expr("real - predicted_days"))), F.avg(F.abs(F.expr("real - guess"))), F.count("*")).first()
    assert n == real.count() and model <= guess


def test_next_order_ignores_the_days_of_test_orders(spark):
    # Made-up customers: one with a history, one without, and rows without an id.
    def orders(days):
        rows = [("1", "a", "prior", "1", None, None, "4"), ("2", "a", "prior", "2", None, None, "6"), ("3", "a", "test", "3", None, None, days)]
        rows += [("3", "a", "test", "3", None, None, days), ("4", "b", "test", "1", None, None, None), (None, "a", "test", "9", None, None, days)]
        return spark.createDataFrame(rows, RAW_SCHEMAS["shop_orders"])

    first, second = (sorted(predict_days_to_next_order(orders(days)).collect()) for days in ("1", "29"))
    assert first == second == [("3", "a", 5.0), ("4", "b", 5.0)]
    nothing_known = predict_days_to_next_order(orders("1").where("eval_set = 'test'")).collect()
    assert {r.predicted_days for r in nothing_known} == {15.0}
    assert predict_days_to_next_order(orders("1").where("false")).count() == 0


def _daily(spark, weeks):
    """Made-up purchases: ``weeks[product][i]`` in the week that lies ``i`` weeks back."""
    last = date(2031, 3, 2)
    rows = [(p, last - timedelta(days=7 * i), n) for p, counts in weeks.items() for i, n in enumerate(counts) if n]
    return spark.createDataFrame(rows, "product_id string, order_date date, purchases long")


def test_demand_follows_share_and_total(spark):
    # "a" has a third of all purchases in the long run, though not in each week.
    weeks = {"a": [0, 30, 50, 30, 50, 30, 50, 30, 50], "b": [7, 90, 70, 90, 70, 90, 70, 90, 70], "new": [5]}
    weekly = demand.by_week(_daily(spark, weeks))
    found = {r.product_id: r.predicted_purchases for r in demand.forecast_week(weekly, 0).collect()}
    assert found.keys() == {"a", "b"}
    assert abs(found["a"] - 40) <= 1 and abs(found["b"] - 80) <= 1


def test_demand_uses_earlier_purchases_only(spark):
    weeks = {"a": [3, 10, 12, 9], "b": [50, 4, 6, 5]}
    changed = {"a": [900, 10, 12, 9], "b": [1, 4, 6, 5]}
    first, second = (sorted(demand.forecast_week(demand.by_week(_daily(spark, w)), 0).collect()) for w in (weeks, changed))
    assert first == second


def test_coming_week_starts_after_the_last_purchase(spark):
    daily = _daily(spark, {"a": [10, 10, 10], "b": [0, 0, 2]})
    rows = {r.product_id: r for r in demand.coming_week(daily, demand.by_week(daily)).collect()}
    assert (rows["a"].first_day, rows["a"].last_day) == (date(2031, 3, 3), date(2031, 3, 9))
    assert rows["a"].predicted_purchases >= 9 and 0 <= rows["b"].predicted_purchases <= 1
    none = daily.where("false")
    assert demand.coming_week(none, demand.by_week(none)).count() == 0


def test_a_purchase_counts_once_per_order_and_day(spark):
    lines = spark.createDataFrame([(1, 7), (1, 7), (2, 7), (3, 7), (None, 7), (1, None)], "order_id int, product_id int")
    days = spark.createDataFrame([("1", date(2031, 1, 1)), ("2", date(2031, 1, 1))], "order_id string, order_date date")
    assert [tuple(r) for r in demand.daily_purchases(lines, days).collect()] == [("7", date(2031, 1, 1), 2)]


def test_substitutes_are_taken_in_the_next_order(spark):
    # Made-up customers who take oat milk when they go without milk; tea is of another aisle.
    rows = []
    for user in range(6):
        rows += [(f"u{user}", 1, "milk"), (f"u{user}", 1, "tea"), (f"u{user}", 2, "oat"), (f"u{user}", 3, "milk")]
        rows += [(f"v{user}", 1, "rice"), (f"v{user}", 2, "soy"), (f"v{user}", 3, "rice"), (f"v{user}", 4, "rice"), (f"v{user}", 4, "milk")]
    fact = spark.createDataFrame([*rows, (None, 1, "milk"), ("u1", None, "soy")], "user_id string, order_number int, product_id string")
    aisles = {"milk": "1", "oat": "1", "soy": "1", "rice": "1", "tea": "2"}
    products = spark.createDataFrame([(p, p.title(), a) for p, a in aisles.items()], "product_id string, product_name string, aisle_id string")
    found = {(r.product_id, r.rank, r.substitute_name, r.switches) for r in product_substitutes(fact, products).collect()}
    assert found == {("milk", 1, "Oat", 6), ("oat", 1, "Milk", 6), ("rice", 1, "Soy", 6), ("soy", 1, "Rice", 6)}
