"""Operating figures: sales per day, couriers' work, returning customers and faulty orders."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storelytics.functions.text import store_key
from storelytics.plans.lifecycle import dedup_commands
from storelytics.plans.reports import orders_by_completion


def _utc_date(col: str) -> Column:
    """UTC date of a timestamp, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(col) / 86400).cast("int"))


def daily_sales(category: DataFrame, links: DataFrame, product: DataFrame, lines: DataFrame,
                orders: DataFrame) -> DataFrame:
    """Units and revenue of completed orders per day of ordering and category name.

    A product counts in full in each of its categories.  Lines are summed per
    day and product before they meet the catalog.
    """
    o = orders_by_completion(orders, True).select(F.col("id").alias("order_id"), _utc_date("created_at").alias("day"))
    sold = (lines.select("order_id", "product_id", F.col("quantity").cast("bigint").alias("quantity"))
            .join(o, "order_id").groupBy("day", "product_id").agg(F.sum("quantity").alias("units")))
    p = product.select(F.col("id").alias("product_id"), "price")
    c = category.select(F.col("id").alias("category_id"), F.col("name").alias("category"))
    return (sold.join(p, "product_id").join(links.select("product_id", "category_id"), "product_id")
            .join(c, "category_id").groupBy("day", "category")
            .agg(F.sum("units").alias("units"), F.sum(F.col("price") * F.col("units")).alias("revenue")))


def courier_workload(orders: DataFrame, account: DataFrame) -> DataFrame:
    """Each courier's orders by status; couriers without orders appear with zeros."""
    counts = {"created": F.col("status") == "CREATED", "pending": F.col("status") == "PENDING",
              "complete": F.col("status") == "COMPLETE", "orders": F.lit(True)}
    busy = orders.where("courier is not null").groupBy("courier").agg(
        *(F.count_if(test).alias(name) for name, test in counts.items()))
    idle = account.where("role = 'courier' and email is not null").select(
        F.col("email").alias("courier"), *(F.lit(0).cast("bigint").alias(name) for name in counts))
    return busy.unionByName(idle).groupBy("courier").agg(*(F.sum(name).alias(name) for name in counts))


def customer_retention(orders: DataFrame) -> DataFrame:
    """Monthly cohorts by first order: who came back in each later month, and what they spent.

    Orders shrink to one row per customer and month before the first month is
    looked up, so a busy customer costs no more than the months they ordered in.
    """
    months = (orders.select(store_key("customer").alias("who"), "price",
                            F.trunc(_utc_date("created_at"), "month").alias("month"))
              .groupBy("who", "month").agg(F.count(F.lit(1)).alias("orders"), F.sum("price").alias("spent")))
    first = F.min("month").over(Window.partitionBy("who"))
    return (months.withColumn("cohort", first)
            .groupBy("cohort", F.months_between("month", "cohort").cast("int").alias("month_no"))
            .agg(F.count(F.lit(1)).alias("customers"), F.sum("orders").alias("orders"), F.sum("spent").alias("spent")))


def order_price_audit(orders: DataFrame, lines: DataFrame, product: DataFrame, escrow: DataFrame) -> DataFrame:
    """Orders without lines, or whose price or escrow value does not follow from their lines.

    Prices are added in line order, as placement adds them, so that equal
    orders give equal doubles.
    """
    p = product.select(F.col("id").alias("product_id"), F.col("price").alias("catalog_price"))
    amount = F.coalesce(F.col("catalog_price") * F.col("quantity"), F.lit(0.0))
    priced = (lines.select("order_id", "line_no", "product_id", "quantity").join(p, "product_id", "left")
              .groupBy("order_id")
              .agg(F.array_sort(F.collect_list(F.struct("line_no", amount.alias("amount")))).alias("amounts")))
    # Lowest and highest value tell whether any escrow row of the order differs.
    held = escrow.groupBy("order_id").agg(F.min("value").alias("low"), F.max("value").alias("high"),
                                          F.bool_or(F.col("value").isNull()).alias("unknown"))
    cents = (F.col("price") * 100).try_cast("bigint")
    total = F.aggregate(F.coalesce("amounts", F.array().cast("array<struct<line_no:int,amount:double>>")),
                        F.lit(0.0), lambda sum_, line: sum_ + line["amount"])
    return (orders.select(F.col("id").alias("order_id"), "price")
            .join(priced, "order_id", "left").join(held, "order_id", "left")
            .select("order_id", "price", total.alias("lines_price"), F.col("amounts").isNull().alias("no_lines"),
                    (F.col("unknown").isNotNull() & (F.col("unknown") | ~F.col("low").eqNullSafe(cents)
                                                     | ~F.col("high").eqNullSafe(cents))).alias("escrow_differs"))
            .withColumn("price_differs", ~F.col("price").eqNullSafe(F.col("lines_price")))
            .where("no_lines or price_differs or escrow_differs")
            .select("order_id", "price", "lines_price", "no_lines", "price_differs", "escrow_differs"))


def courier_delivery_times(verdicts: DataFrame, commands: DataFrame) -> DataFrame:
    """Median and 90th percentile of each courier's hours from pick-up to confirmed delivery.

    ``verdicts`` come from the lifecycle replay of ``commands``.  Times are
    ranked by a sort, which spills, so a courier may have any number of them.
    """
    sent = dedup_commands(commands).select("seq", "actor", "ts")
    accepted = verdicts.where("error is null and action in ('pick_up', 'deliver')").join(sent, "seq")

    def first(action: str) -> Column:
        return F.min(F.when(F.col("action") == action, F.struct("seq", "actor", "ts")))

    hours = (F.unix_micros("delivered.ts") - F.unix_micros("picked.ts")) / 3.6e9
    times = (accepted.groupBy("order_id").agg(first("pick_up").alias("picked"), first("deliver").alias("delivered"))
             .where("picked is not null and delivered is not null")
             .select(F.col("picked.actor").alias("courier"), hours.alias("hours")))
    by_courier = Window.partitionBy("courier")
    ranked = times.select("courier", "hours", F.count(F.lit(1)).over(by_courier).alias("n"),
                          (F.row_number().over(by_courier.orderBy("hours")) - 1).alias("place"))

    def percentile(share: float) -> Column:
        """Each time weighted by its closeness to the wanted place among the sorted ones."""
        distance = F.abs(F.col("place") - share * (F.col("n") - 1))
        return F.sum(F.when(distance < 1, F.col("hours") * (1 - distance)).otherwise(0.0))

    return ranked.groupBy("courier").agg(F.count(F.lit(1)).alias("deliveries"), percentile(0.5).alias("median_hours"),
                                         percentile(0.9).alias("p90_hours"))


def daily_order_states(state: DataFrame, verdicts: DataFrame, commands: DataFrame) -> DataFrame:
    """``day, status, escrow_state, orders, value``: where orders and their escrow money stood at the end of each day.

    ``state`` holds the orders as stored and ``verdicts`` come from the lifecycle replay of
    ``commands``.  Days are those on which an accepted command was sent.  On each, an order is in the state
    that its last accepted command (by ``seq``) of that day or earlier left.  Only moves between
    states are carried: an order costs a row per move, not one per day.
    """
    sent = dedup_commands(commands).select("seq", _utc_date("ts").alias("day"))
    accepted = verdicts.where("error is null").join(sent, "seq").select("order_id", "action", "seq", "day").checkpoint()
    first_day, last_day = accepted.agg(F.min("day"), F.max("day")).first()

    def first(action: str) -> Column:
        return F.min(F.when(F.col("action") == action, F.col("seq"))).alias(action)

    reached = accepted.groupBy("order_id").agg(first("pay"), first("pick_up"), first("deliver"))
    so_far = Window.partitionBy("order_id").orderBy("day")
    # One row per order and day is left before an order's days are put in order.
    ends = (accepted.groupBy("order_id", "day").agg(F.max("seq").alias("seq"))
            .withColumn("seq", F.max("seq").over(so_far))
            .groupBy("order_id", "seq").agg(F.min("day").alias("day")))

    def after(stored: str, *steps: tuple[str, str]) -> Column:
        column = F.col(stored)
        for action, name in steps:
            column = F.when(F.col(action) <= F.col("seq"), F.lit(name)).otherwise(column)
        return column

    stored = state.select("order_id", "status", "escrow_state", "value")
    moved = (ends.join(reached, "order_id").join(stored, "order_id").select(
        "order_id", "day", after("status", ("pick_up", "PENDING"), ("deliver", "COMPLETE")).alias("status"),
        F.when(F.col("escrow_state").isNotNull(), after(
            "escrow_state", ("pay", "PAID"), ("pick_up", "COURIER_ASSIGNED"), ("deliver", "DELIVERED"))).alias("escrow_state"),
        "value"))
    # The stored state comes before all days; it counts from the first one unless a command of that day replaces it.
    entered = stored.select("order_id", F.lit(None).cast("date").alias("day"), "status", "escrow_state", "value").unionByName(moved)
    left = F.lead("day").over(Window.partitionBy("order_id").orderBy(F.asc_nulls_first("day")))
    stays = entered.withColumn("left", left)
    group = ["status", "escrow_state"]
    changes = (stays.select(*group, F.explode(F.array(
        F.struct(F.coalesce("day", F.lit(first_day)).alias("day"), F.lit(1).alias("orders"), F.col("value").alias("value")),
        F.struct(F.col("left").alias("day"), F.lit(-1).alias("orders"), (-F.col("value")).alias("value")))).alias("c"))
        .where("c.day is not null").groupBy(*group, "c.day").agg(F.sum("c.orders").alias("orders"), F.sum("c.value").alias("value")))
    # From here on there is one row per state and day at most.
    in_state = Window.partitionBy(*group).orderBy("day")
    until = F.coalesce(F.date_sub(F.lead("day").over(in_state), 1), F.lit(last_day))
    totals = changes.select(*group, "day", until.alias("until"), F.sum("orders").over(in_state).alias("orders"),
                            F.sum("value").over(in_state).alias("value")).where("orders > 0")
    return (totals.withColumn("day", F.explode(F.sequence("day", "until")))
            .join(accepted.select("day").distinct(), "day", "left_semi").select("day", *group, "orders", "value"))


DAILY_SALES_SQL = """
SELECT CAST(o.created_at AS DATE) AS day, c.name AS category, SUM(l.quantity)::BIGINT AS units,
       SUM(p.price * l.quantity) AS revenue
FROM order_line l JOIN store_order o ON o.id = l.order_id AND o.status = 'COMPLETE'
JOIN product p ON p.id = l.product_id JOIN product_category pc ON pc.product_id = l.product_id
JOIN category c ON c.id = pc.category_id
GROUP BY 1, 2
"""

COURIER_WORKLOAD_SQL = """
WITH couriers AS (
  SELECT courier FROM store_order WHERE courier IS NOT NULL
  UNION SELECT email FROM account WHERE role = 'courier' AND email IS NOT NULL)
SELECT c.courier, COUNT(*) FILTER (o.status = 'CREATED') AS created, COUNT(*) FILTER (o.status = 'PENDING') AS pending,
       COUNT(*) FILTER (o.status = 'COMPLETE') AS complete, COUNT(o.courier) AS orders
FROM couriers c LEFT JOIN store_order o ON o.courier = c.courier GROUP BY c.courier
"""

CUSTOMER_RETENTION_SQL = """
WITH o AS (
  SELECT lower(strip_accents(customer)) AS who, date_trunc('month', created_at)::DATE AS month, price FROM store_order),
f AS (SELECT who, MIN(month) AS cohort FROM o GROUP BY who)
SELECT f.cohort, date_diff('month', f.cohort, o.month)::INT AS month_no, COUNT(DISTINCT coalesce(o.who, '')) AS customers,
       COUNT(*) AS orders, SUM(o.price) AS spent
FROM o JOIN f ON f.who IS NOT DISTINCT FROM o.who GROUP BY 1, 2
"""

ORDER_PRICE_AUDIT_SQL = """
WITH l AS (
  SELECT l.order_id, list_reduce(list_prepend(0::DOUBLE, list(coalesce(p.price * l.quantity, 0) ORDER BY l.line_no)),
                                 lambda a, b: a + b) AS lines_price
  FROM order_line l LEFT JOIN product p ON p.id = l.product_id GROUP BY l.order_id),
e AS (
  SELECT o.id, bool_or(e.value IS DISTINCT FROM trunc(o.price * 100)::BIGINT) AS escrow_differs
  FROM store_order o JOIN escrow e ON e.order_id = o.id GROUP BY o.id),
a AS (
  SELECT o.id AS order_id, o.price, coalesce(l.lines_price, 0) AS lines_price, l.order_id IS NULL AS no_lines,
         o.price IS DISTINCT FROM coalesce(l.lines_price, 0) AS price_differs,
         coalesce(e.escrow_differs, false) AS escrow_differs
  FROM store_order o LEFT JOIN l ON l.order_id = o.id LEFT JOIN e ON e.id = o.id)
SELECT * FROM a WHERE no_lines OR price_differs OR escrow_differs
"""
