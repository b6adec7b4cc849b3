"""Cross-session customer analytics. Shared and anonymous accounts count as regular customers."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    date_from_unix_date,
    datediff,
    isnotnull,
    lag,
    lead,
    least,
    lit,
    struct,
    unix_micros,
    when,
    zeroifnull,
)

from tillstream.functions import money, times
from tillstream.functions.events import is_purchase, is_view
from tillstream.functions.times import DAY, MICROSECOND, MINUTE, WEEK
from tillstream.operators.frames import explode_variants, explode_range
from tillstream.operators.graphs import connected_components
from tillstream.operators.groups import ROW_COUNT, Groups
from tillstream.operators.percentiles import exact_percentiles
from tillstream.operators.sequences import (
    Sequences,
    following,
    latest,
    remaining_max,
    running_sum,
)
from tillstream.scratch import materialize, materialize_with_metrics


def last_view_before_purchase(
    events: DataFrame, lookback: timedelta = WEEK
) -> DataFrame:
    """Return each purchase with the customer's latest product view within `lookback`, if any.

    This as-of join on customer and product runs as a single ordered scan over views and purchases,
    which avoids generating every view-purchase pair.
    """
    touchpoints = events.where(is_view() | is_purchase()).select(
        "customer_id",
        "product_id",
        "event_time",
        is_purchase().alias("is_purchase"),
        "log_id",
        "event_id",
        "session_id",
        "device",
    )
    view_struct = struct("event_id", "event_time", "session_id", "device")
    scanned = Sequences.by_key(
        touchpoints,
        ["customer_id", "product_id"],
        ["event_time", "is_purchase", "log_id"],
    ).scan(view=latest(when(~col("is_purchase"), view_struct)))
    view = when(
        col("view.event_time") >= times.shift_timestamp("event_time", -lookback),
        col("view"),
    )
    return scanned.rows.where("is_purchase").select(
        "event_id",
        "customer_id",
        "product_id",
        view.event_id.alias("view_event_id"),
        view.device.alias("view_device"),
        times.seconds_between(view.event_time, "event_time").alias(
            "seconds_to_purchase"
        ),
        (view.session_id == col("session_id")).alias("same_session"),
    )


def payment_bursts(
    events: DataFrame, lookback: timedelta = 10 * MINUTE, min_payments: int = 5
) -> DataFrame:
    """Return payments where the customer's payment count over `lookback` reaches `min_payments`.

    Each payment emits three rows: an increment, a probe that reads the running total, and a
    decrement just after `lookback` elapses. This is linear in the number of payments, whereas a
    sliding window frame would re-aggregate every range.
    """
    event_time = col("event_time")
    delta_columns = explode_variants(
        [
            {"at": event_time, "is_reading": False, "sign": 1},
            {"at": event_time, "is_reading": True, "sign": 0},
            {
                "at": times.shift_timestamp(event_time, lookback + MICROSECOND),
                "is_reading": False,
                "sign": -1,
            },
        ]
    )
    deltas = (
        events.where(col("event_type") == "payment")
        .select(
            "customer_id",
            "log_id",
            "event_id",
            money.line_value().alias("value"),
            delta_columns,
        )
        .withColumn("event_id", when(col("is_reading"), col("event_id")))
    )
    totals = Sequences.by_key(
        deltas, ["customer_id"], ["at", "is_reading", "log_id"]
    ).scan(
        payment_count=running_sum(col("sign")),
        payment_value=running_sum(col("sign") * col("value")),
    )
    return totals.rows.where(
        col("is_reading") & (col("payment_count") >= min_payments)
    ).select(
        "event_id",
        "customer_id",
        col("at").alias("event_time"),
        "payment_count",
        col("payment_value").cast(money.AMOUNT_TYPE),
    )


def rfm_scores(events: DataFrame) -> DataFrame:
    """Score each buyer from 1 to 5 on recency, frequency and revenue, using exact quintiles.

    Scores increase with the fraction of buyers that have a strictly smaller value, so ties get the
    same score. Only the four quintile boundaries per metric are needed, avoiding a global ranking.
    """
    buyers, max_order_us = materialize_with_metrics(
        events.where(is_purchase())
        .groupBy("customer_id")
        .agg(
            F.max("event_time").alias("last_order_at"),
            count("*").alias("order_count"),
            money.total(money.line_value()).alias("total_revenue"),
        ),
        F.max(unix_micros("last_order_at")),
    )
    metrics = {
        # Percentile bins are finest near zero, so make timestamps relative to the latest order.
        "recency_score": (unix_micros("last_order_at") - (max_order_us or 0)).cast(
            money.AMOUNT_TYPE
        ),
        "frequency_score": col("order_count").cast(money.AMOUNT_TYPE),
        "revenue_score": col("total_revenue"),
    }
    unpivoted = buyers.select(
        explode_variants(
            {"score": score, "value": value} for score, value in metrics.items()
        )
    )
    scores = dict.fromkeys(metrics, lit(1))
    for boundary in exact_percentiles(
        unpivoted, ["score"], "value", [20, 40, 60, 80]
    ).collect():
        scores[boundary.score] += (metrics[boundary.score] > boundary.value).cast("int")
    return buyers.withColumns(scores)


def weekly_cohorts(events: DataFrame) -> DataFrame:
    """Compute weekly retention and revenue for customer cohorts, grouped by first active week.

    Both window functions run over weekly aggregates, so each partition has at most a row per week.
    """
    week = times.utc_date(times.floor_time("event_time", WEEK)).alias("week")
    week_no = (datediff("week", "cohort_week") / 7).cast("int").alias("week_no")
    # Every cohort member is active in week 0, so the maximum active count is the cohort size.
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort_week"))
    return (
        events.groupBy("customer_id", week)
        .agg(F.sum(money.purchase_value()).alias("revenue"))
        .withColumn(
            "cohort_week", F.min("week").over(Window.partitionBy("customer_id"))
        )
        .groupBy("cohort_week", week_no)
        .agg(
            count("*").alias("active_customers"),
            money.total("revenue").alias("revenue"),
        )
        .select(
            "cohort_week",
            "week_no",
            cohort_size.alias("cohort_size"),
            "active_customers",
            (col("active_customers") / cohort_size).alias("retention_rate"),
            "revenue",
        )
    )


def rolling_actives(
    events: DataFrame, window_days: Sequence[int] = (1, 7, 30)
) -> DataFrame:
    """Return exact daily counts of new customers and active customers per rolling window.

    A customer counts from each active day until the window expires or their next active day,
    whichever is first. The intervals don't overlap, so distinct counts become running sums,
    which avoids exploding each customer into one row per day of the window.
    """
    day, next_day = col("day"), col("next_day")
    customer_window = Window.partitionBy("customer_id").orderBy(day)
    intervals = (
        events.select("customer_id", times.floor_slot("event_time", DAY).alias("day"))
        .distinct()
        .select(
            day,
            lead(day).over(customer_window).alias("next_day"),
            lag(day).over(customer_window).isNull().alias("is_first"),
        )
        .groupBy(day, next_day)
        .agg(count("*").alias("customers"), count_if("is_first").alias("new"))
    )
    customer_count = col("customers")
    boundaries = [
        {"changed": day, "span": days, "change": customer_count} for days in window_days
    ]
    boundaries += [
        {
            "changed": least(day + days, next_day),
            "span": days,
            "change": -customer_count,
        }
        for days in window_days
    ]
    change_day = col("changed")
    is_start = col("change") > 0
    active_cols = {days: f"active_{days}d" for days in window_days}
    deltas = (
        intervals.select("new", explode_variants(boundaries))
        .groupBy(change_day)
        .agg(
            F.sum(when(is_start & (col("span") == window_days[0]), col("new"))).alias(
                "new"
            ),
            *[
                F.sum(when(col("span") == days, col("change"))).alias(f"{name}_change")
                for days, name in active_cols.items()
            ],
        )
    )
    totals = Sequences.whole(deltas, ["changed"]).scan(
        next_change=following(change_day),
        last_day=remaining_max(when(isnotnull("new"), change_day)),
        **{name: running_sum(col(f"{name}_change")) for name in active_cols.values()},
    )
    end = least(col("next_change") - 1, "last_day")
    return explode_range(
        totals.rows.where(isnotnull("last_day")), "day", change_day, end
    ).select(
        date_from_unix_date(day.cast("int")).alias("activity_day"),
        *active_cols.values(),
        zeroifnull(when(day == change_day, col("new"))).alias("new_customers"),
    )


def stitch_identities(events: DataFrame) -> DataFrame:
    """Group customer IDs transitively linked by shared sessions; the minimum ID is the group ID.

    Each ID in a session is linked to the session's minimum ID, which avoids pairwise edges.
    """
    session_customers = materialize(
        events.select("session_id", "customer_id").distinct()
    )
    sessions = Groups.of(
        session_customers, ["session_id"], F.min("customer_id").alias("target")
    )
    edges = sessions.where(col(ROW_COUNT) > 1).join_to(session_customers)
    components = connected_components(edges.withColumnRenamed("customer_id", "source"))
    members = materialize(
        session_customers.select("customer_id")
        .distinct()
        .join(
            components.withColumnRenamed("node", "customer_id"), "customer_id", "left"
        )
        .withColumn("component", coalesce("component", "customer_id"))
    )
    return (
        Groups.of(members, ["component"], F.min("customer_id").alias("group_id"))
        .join_to(members)
        .select("customer_id", "group_id", col(ROW_COUNT).alias("group_size"))
    )
