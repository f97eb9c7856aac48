"""Point-in-time customer features, churn labels and their variants.

All features of a person are computed as of a time ``A`` from the
transactions in ``[A - observation_days, A)``, so nothing at or after ``A``
can leak into them.  The label looks at ``[A, A + prediction_days]``.

One ``groupBy`` on the person key computes every feature.  Hot keys (a
reseller account with a large share of all orders) are handled by partial
aggregation before the shuffle: sums, counts, extremes and the mode buffers
are combined map-side, and distinct counts are expanded so the distinct
values of a hot person spread over many tasks.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnwise.config import DEFAULT_CONFIG, KEY, ChurnConfig, UNKNOWN_CATEGORY
from churnwise.functions.quantiles import exact_percentiles
from churnwise.functions.stats import mode_or_unknown, money_avg, money_sum
from churnwise.functions.times import as_timestamp, days_after, days_before, seconds_between, whole_days
from churnwise.operators.transactions import ORDER_FIRST, T_COL, build_transactions, latest_purchase, order_view, timed_orders
from churnwise.sources.tables import OrderTables

FEATURE_COLUMNS = (
    KEY,
    "Recency",
    "Frequency",
    "Monetary",
    "avg_order_value",
    "total_items_purchased",
    "num_unique_products",
    "avg_freight_value",
    "time_since_first_purchase_days",
    "order_velocity_per_month",
    "avg_review_score",
    "customer_state",
    "most_frequent_product_category",
    "payment_type_mode",
)

TRAINING_COLUMNS = (
    KEY, "last_purchase", "first_purchase", "total_orders", "total_monetary",
) + FEATURE_COLUMNS[1:] + ("is_churn",)


def snapshot_time(tables: OrderTables, cfg: ChurnConfig = DEFAULT_CONFIG) -> dt.datetime:
    """Latest purchase time minus the snapshot offset, time of day kept."""
    latest = latest_purchase(tables.orders)
    if latest is None:
        raise ValueError("no order has a parseable purchase time")
    return latest - dt.timedelta(days=cfg.snapshot_offset_days)


def observed(as_of, days: int) -> Column:
    """Whether ``as_of - days <= t < as_of``."""
    a = as_timestamp(as_of)
    return (F.col(T_COL) >= days_before(a, days)) & (F.col(T_COL) < a)


def observation_window(tx: DataFrame, as_of, days: int) -> DataFrame:
    """Rows purchased in the ``days`` before ``as_of``."""
    return tx.filter(observed(as_of, days))


def prediction_window(tx: DataFrame, as_of, days: int) -> DataFrame:
    """Rows with ``as_of <= t <= as_of + days``."""
    a = as_timestamp(as_of)
    return tx.filter((F.col(T_COL) >= a) & (F.col(T_COL) <= days_after(a, days)))


def velocity(frequency: Column, tenure_days: Column) -> Column:
    """Orders per 30 days of tenure; null for a tenure under one day."""
    return F.when(tenure_days != 0, frequency / (tenure_days / F.lit(30.0)))


def _derived(activity: DataFrame, as_of) -> DataFrame:
    a = as_timestamp(as_of)
    return (
        activity.withColumn("Recency", whole_days(F.col("last_purchase"), a))
        .withColumn("time_since_first_purchase_days", whole_days(F.col("first_purchase"), a))
        .withColumn("Frequency", F.col("total_orders"))
        .withColumn("Monetary", F.col("total_monetary"))
        .withColumn(
            "order_velocity_per_month",
            velocity(F.col("Frequency"), F.col("time_since_first_purchase_days")),
        )
        .withColumn("avg_review_score", F.lit(0).cast("int"))
    )


def customer_activity(window_tx: DataFrame, group_keys: tuple[str, ...] = (KEY,)) -> DataFrame:
    """Per person: purchase extremes, counts, money and modes over transaction rows.

    Row grain on purpose: a line repeats once per payment of its order and a
    payment once per line, which weights money, item counts and modes.  When
    the rows carry a first-of-order flag, orders are counted from it, which
    leaves a single distinct count and spares the aggregation an expansion of
    every row.
    """
    if ORDER_FIRST in window_tx.columns:
        orders = F.count_if(F.col(ORDER_FIRST))
    else:
        orders = F.countDistinct("order_id")
    return (
        window_tx.filter(F.col(KEY).isNotNull())
        .groupBy(*group_keys)
        .agg(
            F.max(T_COL).alias("last_purchase"),
            F.min(T_COL).alias("first_purchase"),
            orders.alias("total_orders"),
            F.count("order_item_id").alias("total_items_purchased"),
            F.coalesce(money_sum(F.col("payment_value")), F.lit(0.0)).alias("total_monetary"),
            money_avg(F.col("payment_value")).alias("avg_order_value"),
            F.countDistinct("product_id").alias("num_unique_products"),
            money_avg(F.col("freight_value")).alias("avg_freight_value"),
            mode_or_unknown(F.col("customer_state"), UNKNOWN_CATEGORY).alias("customer_state"),
            mode_or_unknown(F.col("product_category_name"), UNKNOWN_CATEGORY)
            .alias("most_frequent_product_category"),
            mode_or_unknown(F.col("payment_type"), UNKNOWN_CATEGORY).alias("payment_type_mode"),
        )
    )


def features_from_transactions(tx: DataFrame, as_of, cfg: ChurnConfig = DEFAULT_CONFIG,
                               keep_activity: bool = False,
                               group_keys: tuple[str, ...] = (KEY,)) -> DataFrame:
    """The thirteen model features per person from already-joined transaction rows.

    ``tx`` needs the flat fields and ``t``; ``as_of`` may be a literal time or a
    column (for example each request's own as-of time, with the request id in
    ``group_keys``).
    """
    window = observation_window(tx, as_of, cfg.observation_days)
    out = _derived(customer_activity(window, group_keys), as_of)
    cols = list(group_keys) + list(FEATURE_COLUMNS[1:])
    if keep_activity:
        cols = list(group_keys) + ["last_purchase", "first_purchase", "total_orders", "total_monetary"] + list(FEATURE_COLUMNS[1:])
    return out.select(*cols)


def customer_features(tables: OrderTables, as_of, cfg: ChurnConfig = DEFAULT_CONFIG,
                      keep_activity: bool = False) -> DataFrame:
    """Features of every person with a purchase in the window before ``as_of``."""
    tx = build_transactions(tables, observed(as_of, cfg.observation_days))
    return features_from_transactions(tx, as_of, cfg, keep_activity)


def churn_labels(orders_with_buyers: DataFrame, people: DataFrame, as_of,
                 cfg: ChurnConfig = DEFAULT_CONFIG) -> DataFrame:
    """``is_churn`` = 0 when the person orders within the prediction window, else 1.

    The people who came back are aggregated by key first, so the join with
    the feature table (also aggregated by key) needs no further shuffle.
    """
    returned = (
        prediction_window(orders_with_buyers, as_of, cfg.prediction_days)
        .filter(F.col(KEY).isNotNull())
        .groupBy(KEY)
        .agg(F.lit(True).alias("_returned"))
    )
    return (
        people.join(returned, KEY, "left")
        .withColumn("is_churn", F.when(F.col("_returned"), 0).otherwise(1).cast("int"))
        .drop("_returned")
    )


def training_table(tables: OrderTables, cfg: ChurnConfig = DEFAULT_CONFIG,
                   snapshot: dt.datetime | None = None) -> DataFrame:
    """The labelled per-person training table as of the snapshot."""
    s = snapshot if snapshot is not None else snapshot_time(tables, cfg)
    feats = customer_features(tables, s, cfg, keep_activity=True)
    labelled = churn_labels(order_view(tables), feats, s, cfg)
    return labelled.select(*TRAINING_COLUMNS)


def order_grain_features(tables: OrderTables, as_of, cfg: ChurnConfig = DEFAULT_CONFIG) -> DataFrame:
    """The model features with each order, line and payment counted once.

    Orders, lines and payments of the window are aggregated per person
    separately (each aggregated by key, so the final joins are co-partitioned)
    instead of through the line x payment fan-out.
    """
    a = as_timestamp(as_of)
    orders = observation_window(order_view(tables), a, cfg.observation_days) \
        .filter(F.col(KEY).isNotNull()).select("order_id", KEY, T_COL, "customer_state")
    order_keys = orders.select("order_id", KEY)
    # Orders are deduplicated and buyers have a unique key, so each order is one row here.
    per_order = orders.groupBy(KEY).agg(
        F.max(T_COL).alias("last_purchase"),
        F.min(T_COL).alias("first_purchase"),
        F.count(F.lit(1)).alias("total_orders"),
        mode_or_unknown(F.col("customer_state"), UNKNOWN_CATEGORY).alias("customer_state"),
    )
    lines = tables.line_rows(("product_id", "freight_value")).join(order_keys, "order_id", "inner").join(
        tables.product_rows(), "product_id", "left")
    per_line = lines.groupBy(KEY).agg(
        F.count("order_item_id").alias("total_items_purchased"),
        F.countDistinct("product_id").alias("num_unique_products"),
        money_avg(F.col("freight_value")).alias("avg_freight_value"),
        mode_or_unknown(F.col("product_category_name"), UNKNOWN_CATEGORY)
        .alias("most_frequent_product_category"),
    )
    pays = tables.payment_rows(("payment_type", "payment_value")).join(order_keys, "order_id", "inner")
    order_totals = pays.groupBy(KEY, "order_id").agg(money_sum(F.col("payment_value")).alias("order_value"))
    per_pay = pays.groupBy(KEY).agg(
        F.coalesce(money_sum(F.col("payment_value")), F.lit(0.0)).alias("total_monetary"),
        mode_or_unknown(F.col("payment_type"), UNKNOWN_CATEGORY).alias("payment_type_mode"),
    )
    per_value = order_totals.groupBy(KEY).agg(money_avg(F.col("order_value")).alias("avg_order_value"))
    joined = (
        per_order.join(per_line, KEY, "left")
        .join(per_pay, KEY, "left")
        .join(per_value, KEY, "left")
        .withColumn("total_items_purchased", F.coalesce("total_items_purchased", F.lit(0)).cast("long"))
        .withColumn("num_unique_products", F.coalesce("num_unique_products", F.lit(0)).cast("long"))
        .withColumn("total_monetary", F.coalesce("total_monetary", F.lit(0.0)))
        .withColumn("most_frequent_product_category",
                    F.coalesce("most_frequent_product_category", F.lit(UNKNOWN_CATEGORY)))
        .withColumn("payment_type_mode", F.coalesce("payment_type_mode", F.lit(UNKNOWN_CATEGORY)))
    )
    return _derived(joined, a).select(*FEATURE_COLUMNS)


def lifetime_rfm(tables: OrderTables, as_of) -> DataFrame:
    """Recency, frequency and money over all history up to and including ``as_of``.

    Money per row is ``price + freight_value`` (null if either is null), over
    orders joined to buyers and lines only.
    """
    a = as_timestamp(as_of)
    orders = order_view(tables).filter((F.col(T_COL) <= a) & F.col(KEY).isNotNull())
    rows = orders.join(tables.line_rows(("price", "freight_value")), "order_id", "left")
    return rows.groupBy(KEY).agg(
        F.max(T_COL).alias("_last"),
        F.countDistinct("order_id").alias("Frequency"),
        F.coalesce(money_sum(F.col("price") + F.col("freight_value")), F.lit(0.0)).alias("Monetary"),
    ).select(KEY, whole_days(F.col("_last"), a).alias("Recency"), "Frequency", "Monetary")


def baseline_table(tables: OrderTables, cfg: ChurnConfig = DEFAULT_CONFIG,
                   snapshot: dt.datetime | None = None) -> DataFrame:
    """The simple churn table: window activity, spend and later orders.

    ``future_orders`` counts orders from the snapshot up to the latest purchase;
    the label is 1 for active people with no later order.
    """
    s = snapshot if snapshot is not None else snapshot_time(tables, cfg)
    a = as_timestamp(s)
    latest = days_after(a, cfg.snapshot_offset_days)
    orders = order_view(tables).filter(F.col(KEY).isNotNull())
    window = observation_window(orders, a, cfg.observation_days)
    rows = window.join(tables.line_rows(("price",)), "order_id", "left")
    active = rows.groupBy(KEY).agg(
        F.max(T_COL).alias("last_purchase"),
        F.countDistinct("order_id").alias("total_orders"),
        F.coalesce(money_sum(F.col("price")), F.lit(0.0)).alias("monetary"),
    )
    future = orders.filter((F.col(T_COL) >= a) & (F.col(T_COL) <= latest)).groupBy(KEY).agg(
        F.countDistinct("order_id").alias("future_orders"))
    return (
        active.join(future, KEY, "left")
        .withColumn("future_orders", F.coalesce("future_orders", F.lit(0)).cast("long"))
        .withColumn("is_churn", ((F.col("total_orders") > 0) & (F.col("future_orders") == 0)).cast("int"))
        .select(KEY, "last_purchase", "total_orders", "monetary", "future_orders", "is_churn")
    )


def _window_orders(tables: OrderTables, as_of, cfg: ChurnConfig) -> DataFrame:
    """Orders (with buyer) of people in the observation window before ``as_of``."""
    orders = order_view(tables).filter(F.col(KEY).isNotNull())
    return observation_window(orders, as_of, cfg.observation_days)


def purchase_gaps(tables: OrderTables, as_of) -> DataFrame:
    """Orders and mean days between successive orders placed before ``as_of``.

    The mean of consecutive gaps telescopes to (last - first) / (orders - 1),
    so one aggregation suffices and no per-person sort is needed.
    """
    a = as_timestamp(as_of)
    orders = order_view(tables).filter(F.col(KEY).isNotNull() & (F.col(T_COL) < a))
    agg = orders.groupBy(KEY).agg(F.count(F.lit(1)).alias("orders"), F.min(T_COL).alias("_first"),
                                  F.max(T_COL).alias("_last"))
    span_days = seconds_between(F.col("_first"), F.col("_last")) / F.lit(86_400.0)
    return agg.select(KEY, "orders", F.when(F.col("orders") > 1, span_days / (F.col("orders") - 1))
                      .alias("avg_gap_days"))


def trailing_order_counts(tables: OrderTables, as_of, cfg: ChurnConfig = DEFAULT_CONFIG,
                          days: tuple[int, ...] = (7, 30, 90)) -> DataFrame:
    """Distinct orders in the last 7, 30 and 90 days before ``as_of`` per active person."""
    a = as_timestamp(as_of)
    w = _window_orders(tables, a, cfg)
    return w.groupBy(KEY).agg(*[
        F.count_if(F.col(T_COL) >= days_before(a, d)).alias(f"orders_{d}d") for d in days
    ])


def product_features(tables: OrderTables, as_of, cfg: ChurnConfig = DEFAULT_CONFIG) -> DataFrame:
    """Distinct categories, mean price and expensive-to-cheap line ratio per active person.

    A line is expensive when its price exceeds the median line price of the
    window over everyone (a single statistic computed first).
    """
    w = _window_orders(tables, as_of, cfg).select("order_id", KEY)
    lines = tables.line_rows(("product_id", "price")).join(w, "order_id", "inner").join(
        tables.product_rows(), "product_id", "left")
    row = exact_percentiles(lines.withColumn("_all", F.lit(0)), ["_all"], "price", [0.5]).first()
    median = row["percentiles"][0] if row else None
    people = w.select(KEY).distinct()
    if median is None:
        cheap = expensive = F.lit(0)
    else:
        expensive = F.count_if(F.col("price") > F.lit(median))
        cheap = F.count_if(F.col("price") <= F.lit(median))
    per = lines.groupBy(KEY).agg(
        F.countDistinct("product_category_name").alias("distinct_categories"),
        F.avg("price").alias("avg_price"),
        expensive.alias("_exp"), cheap.alias("_cheap"))
    return people.join(per, KEY, "left").select(
        KEY, F.coalesce("distinct_categories", F.lit(0)).cast("long").alias("distinct_categories"),
        "avg_price",
        F.when(F.col("_cheap") > 0, F.col("_exp") / F.col("_cheap")).alias("expensive_cheap_ratio"))


def geo_payment_features(tables: OrderTables, as_of, cfg: ChurnConfig = DEFAULT_CONFIG) -> DataFrame:
    """Distinct cities and states of the buyer rows, and mean installments, per active person."""
    w = _window_orders(tables, as_of, cfg)
    geo = w.groupBy(KEY).agg(F.countDistinct("customer_city").alias("distinct_cities"),
                             F.countDistinct("customer_state").alias("distinct_states"))
    pays = tables.payment_rows(("payment_installments",)).join(w.select("order_id", KEY), "order_id", "inner")
    inst = pays.groupBy(KEY).agg(F.avg("payment_installments").alias("avg_installments"))
    return geo.join(inst, KEY, "left").select(KEY, "distinct_cities", "distinct_states", "avg_installments")


def features_at_times(tables: OrderTables, as_ofs, cfg: ChurnConfig = DEFAULT_CONFIG) -> DataFrame:
    """The model features of every person at each of several as-of times, in one pass.

    Orders outside the union of the windows are dropped before any join; each
    transaction row is then assigned to every window holding it, and one
    aggregation by (as_of, person) computes all feature sets.  Rows carry an
    ``as_of`` column naming their time.
    """
    times = sorted(as_ofs)
    earliest = days_before(as_timestamp(times[0]), cfg.observation_days)
    latest = as_timestamp(times[-1])
    tx = build_transactions(tables, (F.col(T_COL) >= earliest) & (F.col(T_COL) < latest))
    windows = F.array(*[as_timestamp(a) for a in times])
    tx = tx.withColumn("as_of", F.explode(F.filter(
        windows, lambda a: (F.col(T_COL) >= days_before(a, cfg.observation_days)) & (F.col(T_COL) < a))))
    return features_from_transactions(tx, F.col("as_of"), cfg, group_keys=("as_of", KEY))


def churn_panel(tables: OrderTables, as_ofs: Sequence[dt.datetime], cfg: ChurnConfig = DEFAULT_CONFIG) -> DataFrame:
    """The labelled features of every active person at each of several snapshots: ``snapshot``, the features and ``is_churn``.

    An order counts for the label at every snapshot whose prediction window
    holds it.  The people who came back are one row per snapshot before they
    meet the features.
    """
    if not as_ofs:
        return churn_panel(tables, [dt.datetime(2000, 1, 1)], cfg).where(F.lit(False))
    times = F.array(*[as_timestamp(a) for a in sorted(as_ofs)])
    held = F.filter(times, lambda a: (F.col(T_COL) >= a) & (F.col(T_COL) <= days_after(a, cfg.prediction_days)))
    returned = order_view(tables).filter(F.col(KEY).isNotNull()).select(KEY, F.explode(held).alias("as_of")).distinct()
    rows = features_at_times(tables, as_ofs, cfg).join(returned.withColumn("_returned", F.lit(True)), ["as_of", KEY], "left")
    return rows.select(F.col("as_of").alias("snapshot"), *FEATURE_COLUMNS,
                       F.when(F.col("_returned"), 0).otherwise(1).alias("is_churn"))


def month_starts(tables: OrderTables, cfg: ChurnConfig = DEFAULT_CONFIG) -> list[dt.datetime]:
    """The month starts whose observation and prediction windows lie wholly between the first and the latest purchase."""
    span = timed_orders(tables.orders).agg(F.min(T_COL).alias("first"), F.max(T_COL).alias("last")).first()
    if span["first"] is None:
        return []
    first, last = span["first"] + dt.timedelta(days=cfg.observation_days), span["last"] - dt.timedelta(days=cfg.prediction_days)
    starts = [dt.datetime(year, month, 1) for year in range(first.year, last.year + 1) for month in range(1, 13)]
    return [s for s in starts if first <= s <= last]
