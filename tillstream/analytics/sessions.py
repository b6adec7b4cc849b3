"""Session analytics. A session's events are ordered by event time, then log id."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_position,
    avg,
    col,
    collect_list,
    concat,
    count,
    count_distinct,
    count_if,
    desc,
    length,
    lit,
    nullif,
    posexplode,
    sort_array,
    struct,
    substr,
    transform,
    try_divide,
    when,
)

from tillstream.functions import money
from tillstream.functions.events import is_purchase, is_view
from tillstream.functions.times import MINUTE, seconds_between, floor_slot, slot_start
from tillstream.operators.frames import explode_variants, union_all, explode_range
from tillstream.operators.sequences import (
    IS_SLICED,
    SLICE,
    Sequences,
    following,
    collect_ordered,
    previous,
    running_sum,
)
from tillstream.schemas import LOG_ORDER
from tillstream.scratch import materialize

FUNNEL_STAGES = ("login", "search", "add_to_cart", "checkout", "purchase")
TOP_PATHS = 100


def session_sequences(events: DataFrame, *columns: Column | str) -> Sequences:
    """Build one ordered event sequence per session with the given columns."""
    projected = events.select("session_id", *LOG_ORDER, *columns)
    return Sequences.by_key(projected, ["session_id"], LOG_ORDER)


def summarize_sessions(events: DataFrame) -> DataFrame:
    """Return one row per session with its time span, entry and exit, activity counts and sales.

    The customer id comes from the last event, because a visitor may sign in mid-session.
    """
    sessions = events.groupBy("session_id").agg(
        F.min(struct(*LOG_ORDER, "event_type", "device")).alias("entry"),
        F.max(struct(*LOG_ORDER, "event_type", "customer_id")).alias("exit"),
        count("*").alias("event_count"),
        count_distinct(when(is_view(), col("product_id"))).alias("products_viewed"),
        count_if(is_purchase()).alias("order_count"),
        money.total(money.purchase_value()).alias("revenue"),
    )
    return sessions.select(
        "session_id",
        "exit.customer_id",
        "entry.device",
        col("entry.event_time").alias("started_at"),
        col("exit.event_time").alias("ended_at"),
        col("entry.event_type").alias("entry_type"),
        col("exit.event_type").alias("exit_type"),
        "event_count",
        "products_viewed",
        "order_count",
        "revenue",
    )


def ordered_funnel(
    events: DataFrame,
    stages: Sequence[str] = FUNNEL_STAGES,
    excluded: DataFrame | None = None,
) -> DataFrame:
    """Count the sessions that reach each of the `stages` in order, allowing other events between.

    Sessions whose `session_id` is in `excluded` are omitted from all counts.
    """
    reached = _funnel_stages_reached(events, stages)
    if excluded is not None:
        reached = reached.join(excluded, "session_id", "left_anti")
    stage_counts = [
        count_if(col("reached") >= stage_no) for stage_no in range(len(stages) + 1)
    ]
    counts = col("counts")
    return reached.agg(array(*stage_counts).alias("counts")).select(
        explode_variants(
            {
                "stage_no": stage_no,
                "event_type": event_type,
                "session_count": counts[stage_no],
                "step_rate": try_divide(counts[stage_no], counts[stage_no - 1]),
            }
            for stage_no, event_type in enumerate(stages, start=1)
        )
    )


def transitions(events: DataFrame) -> DataFrame:
    """Return the frequency and mean duration of event type transitions. `to_type` is null on exit."""
    steps = session_sequences(events, col("event_type").alias("from_type")).scan(
        next=following(struct("from_type", "event_time"))
    )
    pairs = materialize(
        steps.rows.groupBy("from_type", col("next.from_type").alias("to_type")).agg(
            count("*").alias("step_count"),
            avg(seconds_between("event_time", "next.event_time")).alias("mean_seconds"),
        )
    )
    totals = pairs.groupBy("from_type").agg(F.sum("step_count").alias("total"))
    share = (col("step_count") / col("total")).alias("step_share")
    return pairs.join(totals, "from_type").select(
        "from_type", "to_type", "step_count", share, "mean_seconds"
    )


def top_paths(events: DataFrame, top_n: int = TOP_PATHS) -> DataFrame:
    """Return the most common full event type paths with revenue, collapsing consecutive repeats."""
    event_type = col("event_type")
    steps = session_sequences(
        events, event_type, money.purchase_value().alias("revenue")
    ).scan(type_before=previous(event_type))
    step = when(
        ~event_type.eqNullSafe(col("type_before")), concat(lit(">"), event_type)
    )
    paths = steps.per_slice(
        array_join(collect_ordered(step, LOG_ORDER), "").alias("path"),
        F.sum("revenue").alias("revenue"),
    )
    if steps.has_hot_keys:
        paths = _merge_path_slices(materialize(paths), top_n)

    entry = struct(-col("session_count"), "path", "session_count", "revenue")
    ranking = _most_common_paths(paths, top_n).agg(
        sort_array(collect_list(entry)).alias("ranking")
    )
    return ranking.select(posexplode("ranking").alias("place", "entry")).select(
        (col("place") + 1).alias("path_rank"),
        substr("entry.path", lit(2)).alias("session_path"),
        "entry.session_count",
        "entry.revenue",
    )


def concurrency(events: DataFrame) -> DataFrame:
    """Count open, started and ended sessions per minute, omitting minutes with no open session.

    Each session contributes only its first and last minute, so long sessions cost nothing extra.
    """
    minute = floor_slot("event_time", MINUTE)
    spans = events.groupBy("session_id").agg(
        F.min(minute).alias("first"), F.max(minute).alias("last")
    )
    boundaries = [
        {"changed": col("first"), "started": 1, "ended": 0},
        {"changed": col("last"), "started": 0, "ended": 1},
    ]
    change_minute = col("changed")
    started = col("started")
    ended = col("ended")
    changes = (
        spans.select(explode_variants(boundaries))
        .groupBy(change_minute)
        .agg(F.sum(started).alias("started"), F.sum(ended).alias("ended"))
    )
    open_counts = Sequences.whole(changes, ["changed"]).scan(
        still_open=running_sum(started - ended), next_change=following(change_minute)
    )

    def zero_if_unchanged(value: Column) -> Column:
        return when(col("minute") == change_minute, value).otherwise(0)

    last_minute = when(col("still_open") > 0, col("next_change") - 1).otherwise(
        change_minute
    )
    return explode_range(open_counts.rows, "minute", change_minute, last_minute).select(
        slot_start(col("minute"), MINUTE).alias("minute_start"),
        (col("still_open") + zero_if_unchanged(ended)).alias("open_sessions"),
        zero_if_unchanged(started).alias("started_sessions"),
        zero_if_unchanged(ended).alias("ended_sessions"),
    )


def _funnel_stages_reached(events: DataFrame, stages: Sequence[str]) -> DataFrame:
    """Return the number of the last funnel stage `reached` by each session.

    Each slice of a hot session is reduced to a small transition table that maps every start stage
    to an end stage. Applying those tables in slice order gives the session's final stage.
    """
    if len(set(stages)) != len(stages):
        raise ValueError("funnel stages must be different event types")
    stage_no = nullif(array_position(lit(list(stages)), col("event_type")), lit(0))
    steps = session_sequences(events, stage_no.cast("int").alias("stage_no"))

    def advance_stage(start_stage: Column) -> Column:
        return aggregate(
            "steps",
            start_stage,
            lambda acc, step: when(step == acc + 1, step).otherwise(acc),
        )

    slices = steps.per_slice(collect_ordered(col("stage_no"), LOG_ORDER).alias("steps"))
    if not steps.has_hot_keys:
        return slices.select("session_id", advance_stage(lit(0)).alias("reached"))
    transition_tables = collect_ordered(
        transform(lit(list(range(len(stages) + 1))), advance_stage), [SLICE]
    )
    final_stage = aggregate(transition_tables, lit(0), lambda acc, table: table[acc])
    return slices.groupBy("session_id").agg(final_stage.alias("reached"))


def _most_common_paths(paths: DataFrame, top_n: int) -> DataFrame:
    return (
        paths.groupBy("path")
        .agg(count("*").alias("session_count"), money.total("revenue").alias("revenue"))
        .orderBy(desc("session_count"), "path")
        .limit(top_n)
    )


def _merge_path_slices(slices: DataFrame, top_n: int) -> DataFrame:
    """Return full paths for unsliced sessions and for sliced ones that could rank in the `top_n`.

    A very large session produces a very large path string, so its slices are concatenated only if
    it could rank. It is pruned if fewer sessions share its path length than share each of the
    `top_n` most common unsliced paths.
    """
    unsliced = slices.where(~col(IS_SLICED))
    path_count, min_sessions = (
        _most_common_paths(unsliced, top_n)
        .agg(count("*"), F.min("session_count"))
        .first()
    )
    lengths = slices.groupBy("session_id", IS_SLICED).agg(
        F.sum(length("path")).alias("length")
    )
    threshold = min_sessions if path_count == top_n else 0
    common_lengths = lengths.groupBy("length").count().where(col("count") >= threshold)
    candidates = lengths.where(IS_SLICED).join(common_lengths, "length", "left_semi")
    merged = (
        slices.where(IS_SLICED)
        .join(candidates, "session_id", "left_semi")
        .groupBy("session_id")
        .agg(
            array_join(collect_ordered(col("path"), [SLICE]), "").alias("path"),
            F.sum("revenue").alias("revenue"),
        )
    )
    return union_all([unsliced, merged])
