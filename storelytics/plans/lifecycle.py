"""Order lifecycle: pay, pick up and deliver commands replayed over the store.

With escrow, an order's pair (status, escrow state) only moves forward::

    (CREATED, CREATED) -pay-> (CREATED, PAID) -pick_up-> (PENDING, COURIER_ASSIGNED)
                       -deliver-> (COMPLETE, DELIVERED)

Because state only moves forward, three times describe an order's whole
history: the first pay that is accepted, the first pick-up accepted after
it and the first delivery accepted after that.  Each is a ``min`` over the
commands that pass every state-independent check, restricted to those after
the previous time.  A command's state is then known from comparing its
``seq`` with the three times, and its verdict follows.  This is three
aggregates and joins on ``order_id``: map-side partial aggregation and
adaptive skew-join splitting keep an order with a huge share of the
commands from landing in one task, and no per-order window or Python code
runs.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storelytics.functions.validation import WALLET_PATTERN, first_error as first_rule, is_blank

MISSING_AUTH = "Missing Authorization Header"
MISSING_ORDER_ID = "Missing order id."
INVALID_ORDER_ID = "Invalid order id."

# Escrow states in the order they are reached.
ESCROW_STATES = ["CREATED", "PAID", "COURIER_ASSIGNED", "DELIVERED"]

# Role each action requires of the signed-in user.
REQUIRED_ROLE = {"pay": "customer", "pick_up": "courier", "deliver": "customer"}

# The (status, escrow state) pairs an order can be in.
CONSISTENT_PAIRS = [("CREATED", "CREATED"), ("CREATED", "PAID"),
                    ("PENDING", "COURIER_ASSIGNED"), ("COMPLETE", "DELIVERED")]


def dedup_commands(commands: DataFrame) -> DataFrame:
    """One row per ``seq``: repeated deliveries of a command carry equal values."""
    return commands.dropDuplicates(["seq"])


def role_missing() -> Column:
    """True where the signed-in roles lack the role the action needs."""
    required = F.when(F.col("action") == "pick_up", F.lit("courier")).otherwise(F.lit("customer"))
    return ~F.coalesce(F.array_contains("roles", required), F.lit(False))


def authorize_commands(commands: DataFrame) -> DataFrame:
    """(seq, action, error): 'Missing Authorization Header' when the role is missing."""
    return dedup_commands(commands).select(
        "seq", "action", F.when(role_missing(), F.lit(MISSING_AUTH)).alias("error"))


def lifecycle_state(orders: DataFrame, escrow: DataFrame | None) -> DataFrame:
    """Each stored order with its escrow contract, if any."""
    o = orders.select(F.col("id").alias("order_id"), "status", "customer", "courier")
    if escrow is None:
        return o.select("*", F.lit(None).cast("string").alias("escrow_state"),
                        F.lit(None).cast("string").alias("customer_wallet"),
                        F.lit(None).cast("string").alias("courier_wallet"),
                        F.lit(None).cast("bigint").alias("value"))
    e = escrow.select("order_id", F.col("state").alias("escrow_state"), "customer_wallet",
                      "courier_wallet", "value")
    return o.join(e, "order_id", "left")


def _escrow_index(state: Column) -> Column:
    expr = None
    for i, name in enumerate(ESCROW_STATES):
        expr = F.when(state == name, i) if expr is None else expr.when(state == name, i)
    return expr


def _same_wallet(a: Column, b: Column) -> Column:
    return F.coalesce(F.lower(a) == F.lower(b), F.lit(False))


def _with_static_checks(joined: DataFrame) -> DataFrame:
    """Flags that do not depend on earlier commands."""
    known = F.col("_known")
    has_escrow = F.col("escrow_state").isNotNull()
    actor_ok = F.coalesce(F.col("actor") == F.col("customer"), F.lit(False))
    wallet_ok = _same_wallet(F.col("wallet"), F.col("customer_wallet"))
    address_ok = ~is_blank(F.col("wallet")) & F.coalesce(F.col("wallet").rlike(WALLET_PATTERN), F.lit(False))
    base = ~F.col("_role_missing") & known
    action = F.col("action")
    return joined.select(
        "*",
        has_escrow.alias("_escrow"),
        F.coalesce(_escrow_index(F.col("escrow_state")), F.lit(0)).alias("_e0"),
        F.col("courier").isNotNull().alias("_c0"),
        (base & (action == "pay") & actor_ok
         & (~has_escrow | (F.col("wallet_error").isNull() & wallet_ok
                           & F.coalesce(F.col("amount") == F.col("value"), F.lit(False))))).alias("_pay_ok"),
        (base & (action == "pick_up") & (~has_escrow | address_ok)).alias("_pick_ok"),
        (base & (action == "deliver") & actor_ok
         & (~has_escrow | (F.col("wallet_error").isNull() & wallet_ok))).alias("_del_ok"),
        (~actor_ok).alias("_actor_bad"), (~wallet_ok).alias("_wallet_bad"),
        (~F.coalesce(F.col("amount") == F.col("value"), F.lit(False))).alias("_amount_bad"),
        is_blank(F.col("wallet")).alias("_no_address"), (~address_ok).alias("_address_bad"),
    )


def _transition_times(cmds: DataFrame) -> DataFrame:
    """Per order: seq of the accepted pay, pick-up and (first) delivery."""
    pay_t = (cmds.where(F.col("_pay_ok") & F.col("_escrow") & (F.col("_e0") == 0))
             .groupBy("order_id").agg(F.min("seq").alias("t_pay")))
    pick_cand = (cmds.where(F.col("_pick_ok") & ~F.col("_c0") & (~F.col("_escrow") | (F.col("_e0") <= 1)))
                 .join(pay_t, "order_id", "left")
                 .where(~F.col("_escrow") | (F.col("_e0") == 1)
                        | (F.col("t_pay").isNotNull() & (F.col("seq") > F.col("t_pay")))))
    first_pick = F.min(F.struct("seq", "actor", "wallet"))
    pick_t = (pick_cand.groupBy("order_id").agg(first_pick.alias("_p"))
              .select("order_id", F.col("_p.seq").alias("t_pick"), F.col("_p.actor").alias("pick_actor"),
                      F.col("_p.wallet").alias("pick_wallet")))
    picked_before = F.col("t_pick").isNotNull() & (F.col("seq") > F.col("t_pick"))
    del_cand = (cmds.where(F.col("_del_ok")).join(pick_t.select("order_id", "t_pick"), "order_id", "left")
                .where(F.when(F.col("_escrow"),
                              picked_before | (F.col("t_pick").isNull() & F.col("_c0") & (F.col("_e0") == 2)))
                       .otherwise(picked_before | F.col("_c0"))))
    del_t = del_cand.groupBy("order_id").agg(F.min("seq").alias("t_del"))
    return pay_t.join(pick_t, "order_id", "full").join(del_t, "order_id", "full")


def _error() -> Column:
    """A command's error, from its static checks and its order's transition times."""
    s = F.col("seq")

    def before(t: str) -> Column:
        return F.coalesce(F.col(t) < s, F.lit(False))

    e = (F.col("_e0") + before("t_pay").cast("int") + before("t_pick").cast("int")
         + before("t_del").cast("int"))
    courier_set = F.col("_c0") | before("t_pick")
    has_escrow = F.col("_escrow")
    actor_bad, wallet_bad = F.col("_actor_bad"), F.col("_wallet_bad")
    action = F.col("action")
    state_name = F.element_at(F.array(*[F.lit(x) for x in ESCROW_STATES]), e + 1)
    pay = first_rule(
        (actor_bad, F.lit(MISSING_AUTH)),
        (has_escrow & F.col("wallet_error").isNotNull(), F.col("wallet_error")),
        (has_escrow & (e != 0), F.lit("Transfer already complete.")),
        (has_escrow & wallet_bad, F.lit("Invalid customer account.")),
        (has_escrow & F.col("_amount_bad"), F.lit("Insufficient funds.")),
    )
    pick = first_rule(
        (courier_set, F.lit(INVALID_ORDER_ID)),
        (has_escrow & F.col("_no_address"), F.lit("Missing address.")),
        (has_escrow & F.col("_address_bad"), F.lit("Invalid address.")),
        (has_escrow & (e == 0), F.lit("Transfer not complete.")),
        (has_escrow & (e >= 2), F.concat(F.lit("Invalid state:"), state_name)),
    )
    deliver = first_rule(
        (~courier_set, F.lit(INVALID_ORDER_ID)),
        (actor_bad, F.lit(MISSING_AUTH)),
        (has_escrow & F.col("wallet_error").isNotNull(), F.col("wallet_error")),
        (has_escrow & (e == 0), F.lit("Transfer not complete.")),
        (has_escrow & (e == 1), F.lit("Delivery not complete.")),
        (has_escrow & (e == 3), F.lit("Delivery already complete.")),
        (has_escrow & wallet_bad, F.lit("Invalid customer account.")),
    )
    return first_rule(
        (F.col("_role_missing"), F.lit(MISSING_AUTH)),
        (~F.col("_known"), F.lit(INVALID_ORDER_ID)),
        (action == "pay", pay),
        (action == "pick_up", pick),
        (action == "deliver", deliver),
    )


def _verdict(with_times: DataFrame) -> DataFrame:
    return with_times.select("seq", "order_id", "action", _error().alias("error"))


@dataclass(frozen=True)
class Replay:
    """Outcome of replaying a command log."""

    verdicts: DataFrame      # seq, order_id, action, error
    final_state: DataFrame   # order_id, status, courier, escrow_state, courier_wallet
    orders: DataFrame        # store_order with the final status and courier
    escrow: DataFrame | None  # escrow with the final state and courier wallet


def replay_lifecycle(orders: DataFrame, escrow: DataFrame | None, commands: DataFrame,
                     actions: list[str] | None = None) -> Replay:
    """Apply the command log in ``seq`` order; ``escrow=None`` switches escrow off.

    ``actions`` limits the replay to some actions (the others are ignored).
    """
    cmds = dedup_commands(commands)
    if actions:
        cmds = cmds.where(F.col("action").isin(actions))
    cmds = cmds.withColumn("_role_missing", role_missing())
    # Commands without an order id need no state: judge them apart so they
    # never meet in one join partition.
    no_id = cmds.where(F.col("order_id").isNull()).select(
        "seq", "order_id", "action",
        F.when(F.col("_role_missing"), F.lit(MISSING_AUTH)).otherwise(F.lit(MISSING_ORDER_ID)).alias("error"))
    state = lifecycle_state(orders, escrow).withColumn("_known", F.lit(True))
    joined = (cmds.where(F.col("order_id").isNotNull()).join(state, "order_id", "left")
              .withColumn("_known", F.coalesce("_known", F.lit(False))))
    # Materialise the judged commands and the per-order times once: the three
    # aggregates, the verdicts and the final state all read them, each with a
    # different column set, so their shuffles would not be shared otherwise.
    checked = _with_static_checks(joined).checkpoint()
    times = _transition_times(checked).checkpoint()
    verdicts = _verdict(checked.join(times, "order_id", "left")).unionByName(no_id)

    final = (state.join(times, "order_id", "left")
             .select("order_id",
                     F.when(F.col("t_del").isNotNull(), F.lit("COMPLETE"))
                     .when(F.col("t_pick").isNotNull(), F.lit("PENDING"))
                     .otherwise(F.col("status")).alias("status"),
                     F.coalesce("pick_actor", "courier").alias("courier"),
                     F.when(F.col("escrow_state").isNotNull(), F.element_at(
                         F.array(*[F.lit(x) for x in ESCROW_STATES]),
                         _escrow_index(F.col("escrow_state")) + 1
                         + F.col("t_pay").isNotNull().cast("int")
                         + F.col("t_pick").isNotNull().cast("int")
                         + F.col("t_del").isNotNull().cast("int"))).alias("escrow_state"),
                     F.when(F.col("escrow_state").isNotNull(),
                            F.when(F.col("t_pick").isNotNull(), F.col("pick_wallet"))
                            .otherwise(F.col("courier_wallet"))).alias("courier_wallet")))
    new_orders = (orders.join(final.select(F.col("order_id").alias("id"), F.col("status").alias("_s"),
                                           F.col("courier").alias("_c")), "id")
                  .select("id", F.col("_s").alias("status"), "created_at", "price", "customer",
                          F.col("_c").alias("courier")))
    new_escrow = None
    if escrow is not None:
        new_escrow = (escrow.join(final.select("order_id", F.col("escrow_state").alias("_st"),
                                               F.col("courier_wallet").alias("_cw")), "order_id", "left")
                      .select("order_id", "customer_wallet", "owner_wallet",
                              F.when(F.col("_st").isNotNull(), F.col("_cw")).otherwise(F.col("courier_wallet"))
                              .alias("courier_wallet"), "value",
                              F.coalesce("_st", "state").alias("state")))
    return Replay(verdicts=verdicts, final_state=final, orders=new_orders, escrow=new_escrow)


def judge_commands(commands: DataFrame, state: DataFrame, earlier: DataFrame | None = None) -> DataFrame:
    """Verdict per command, with the order's state after each accepted one.

    ``state`` is :func:`lifecycle_state`; ``earlier`` holds rows that this
    function returned for previous parts of the log.  They tell the state that
    each order has reached, and a command up to an order's last judged ``seq`` is
    passed over.  Commands meet their order once and are sorted once; the times of
    :func:`replay_lifecycle` are then running minima, so no row moves again.
    """
    # A command without an order id has a key of its own, so that such commands spread over all tasks.
    no_id = F.col("order_id").isNull()
    cmds = (commands.withColumn("_key", F.coalesce("order_id", -F.col("seq"))).withColumn("_no_id", no_id)
            .withColumn("_role_missing", role_missing()))
    stored = state.withColumnRenamed("order_id", "_id").withColumn("_known", F.lit(True))
    joined = (cmds.join(stored, (F.col("_key") == F.col("_id")) & ~F.col("_no_id"), "left")
              .withColumn("_known", F.coalesce("_known", F.lit(False))).withColumn("_taken", F.lit(False)))
    if earlier is not None:
        joined = _moved_on(joined, earlier)
    # Only what the verdicts need goes through the sort: of actors and addresses, those of possible pick-ups.
    checked = (_with_static_checks(joined).withColumn("_c0", F.col("_c0") | F.col("_taken"))
               .withColumn("_pick", F.when(F.col("_pick_ok") & ~F.col("_c0"), F.struct("seq", "actor", "wallet"))))

    by_seq = Window.partitionBy("_key", "_no_id").orderBy("seq")
    so_far = by_seq.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    s, has_escrow, e0 = F.col("seq"), F.col("_escrow"), F.col("_e0")
    paid = (e0 == 1) | ((e0 == 0) & F.coalesce(F.col("t_pay") < s, F.lit(False)))
    picked = F.coalesce(F.col("_p.seq") < s, F.lit(False))
    timed = (checked.withColumns({
        "_repeated": F.coalesce(F.lag("seq").over(by_seq) == s, F.lit(False)),
        "t_pay": F.min(F.when(F.col("_pay_ok") & has_escrow & (e0 == 0), s)).over(so_far)})
             .withColumn("_p", F.min(F.when(~has_escrow | paid, F.col("_pick"))).over(so_far))
             .withColumn("t_pick", F.col("_p.seq"))
             .withColumn("t_del", F.min(F.when(F.col("_del_ok") & (picked | (F.col("_c0") & (~has_escrow | (e0 == 2)))),
                                               s)).over(so_far))
             .where(~F.col("_repeated")))

    def status(delivered: Column, picked_up: Column) -> Column:
        return F.when(delivered, F.lit("COMPLETE")).when(picked_up, F.lit("PENDING")).otherwise(F.col("status"))

    reached = e0 + sum(F.col(t).isNotNull().cast("int") for t in ("t_pay", "t_pick", "t_del"))
    after = {
        "prev_status": status(F.coalesce(F.col("t_del") < s, F.lit(False)), picked),
        "status": status(F.col("t_del").isNotNull(), F.col("t_pick").isNotNull()),
        "courier": F.coalesce("_p.actor", "courier"),
        "escrow_state": F.when(has_escrow, F.element_at(F.array(*[F.lit(x) for x in ESCROW_STATES]), reached + 1)),
        "courier_wallet": F.when(has_escrow & F.col("t_pick").isNotNull(), F.col("_p.wallet"))
        .otherwise(F.col("courier_wallet")),
    }
    error = F.when(F.col("_no_id") & ~F.col("_role_missing"), F.lit(MISSING_ORDER_ID)).otherwise(_error())
    return (timed.select("seq", "order_id", "action", error.alias("error"), *[c.alias(f"_{n}") for n, c in after.items()])
            .select("seq", "order_id", "action", "error",
                    *[F.when(F.col("error").isNull(), F.col(f"_{n}")).alias(n) for n in after]))


def _moved_on(joined: DataFrame, earlier: DataFrame) -> DataFrame:
    """Commands not judged ``earlier``, with their orders in the state that the accepted commands left."""
    accepted = F.col("error").isNull()
    changing = ["status", "courier", "escrow_state", "courier_wallet"]
    latest = (earlier.groupBy(F.coalesce("order_id", -F.col("seq")).alias("_key"), F.col("order_id").isNull().alias("_no_id"))
              .agg(F.max("seq").alias("_last_seq"), F.max_by(F.struct(*changing), F.when(accepted, F.col("seq"))).alias("_l"),
                   F.max(accepted & (F.col("action") == "pick_up")).alias("_picked")))
    moved = F.col("_l").isNotNull()
    return (joined.join(latest, ["_key", "_no_id"], "left")
            .where(F.col("_last_seq").isNull() | (F.col("seq") > F.col("_last_seq")))
            .withColumns({c: F.when(moved, F.col(f"_l.{c}")).otherwise(F.col(c)) for c in changing})
            .withColumn("_taken", F.coalesce("_picked", F.lit(False))))


def outcome_counts(verdicts: DataFrame) -> DataFrame:
    """Commands per (action, error) among replay verdicts."""
    return verdicts.groupBy("action", "error").agg(F.count(F.lit(1)).alias("commands"))
