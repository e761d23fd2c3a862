"""Session analyses built on the session facts table (one row per session).

Distinct counts are done in two phases (distinct pairs on a
high-cardinality key, then counts with partial aggregation), so a group
with very many users never funnels raw rows into one task. First sessions
are grouped aggregates, and all of a user's sessions are never joined to them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trafficlens.functions.cleaning import fill_not_set
from trafficlens.functions.urls import query_param, strip_query
from trafficlens.operators.events import DEFAULT_START, event_date_filter
from trafficlens.session import materialize

MONEY = "decimal(38,2)"


def _month(c: str = "start_ts"):
    return F.date_format(c, "yyyy-MM")


def engagement_by_channel(sessions: DataFrame) -> DataFrame:
    """Bounce rate, events per session and average length per property, month and channel."""
    dur = F.expr("timestampdiff(MICROSECOND, start_ts, end_ts)") / F.lit(1e6)
    return sessions.groupBy("property_id", _month().alias("month"), "channel_group").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.count(F.when(F.col("events") == 1, 1)).alias("bounced"),
        F.avg("events").alias("events_per_session"),
        F.avg(dur).alias("avg_duration_s"),
    ).select("property_id", "month", "channel_group", "sessions", "bounced",
             (F.col("bounced") / F.col("sessions")).alias("bounce_rate"), "events_per_session", "avg_duration_s")


def daily_active_users_by_channel(sessions: DataFrame) -> DataFrame:
    """Exact distinct users and session count per property, day and channel."""
    keys = ["property_id", "day", "channel_group"]
    s = sessions.withColumn("day", F.date_format("start_ts", "yyyy-MM-dd"))
    users = s.select(*keys, "user_pseudo_id").distinct().groupBy(*keys).agg(F.count(F.lit(1)).alias("users"))
    counts = s.groupBy(*keys).agg(F.count(F.lit(1)).alias("sessions"))
    return users.join(counts, keys).select(*keys, "users", "sessions")


def first_sessions(sessions: DataFrame) -> DataFrame:
    """Each user's earliest session (start_ts, ties smallest session_id)."""
    first = F.min(F.struct("start_ts", "session_id", "property_id", "channel_group"))
    return sessions.groupBy("user_pseudo_id").agg(first.alias("f")).select(
        "user_pseudo_id", F.col("f.start_ts").alias("first_start_ts"), F.col("f.session_id").alias("first_session_id"),
        F.col("f.property_id").alias("first_property_id"), F.col("f.channel_group").alias("first_channel"))


def new_vs_returning_by_channel(sessions: DataFrame) -> DataFrame:
    """Sessions, purchases and revenue of new and returning users per property, month and channel.

    Returning traffic is all traffic less the users' first sessions, so sessions are not joined to them.
    """
    known = sessions.where("user_pseudo_id is not null").select(
        "user_pseudo_id", "start_ts", "session_id", "property_id", "channel_group", "purchases", "revenue")
    first = known.groupBy("user_pseudo_id").agg(F.min(F.struct(*known.columns[1:])).alias("f")).select("f.*")

    def counted(rows: DataFrame, user_type: str, sign: int) -> DataFrame:
        return rows.select("property_id", _month().alias("month"), "channel_group", F.lit(user_type).alias("user_type"),
                           F.lit(sign).alias("n"), (F.col("purchases") * sign).alias("purchases"),
                           (F.col("revenue") * sign).cast(MONEY).alias("revenue"))

    parts = counted(known, "returning", 1).unionAll(counted(first, "returning", -1)).unionAll(counted(first, "new", 1))
    return parts.groupBy("property_id", "month", "channel_group", "user_type").agg(
        F.sum("n").alias("sessions"), F.sum("purchases").alias("purchases"),
        F.sum("revenue").cast(MONEY).alias("revenue")).where("sessions > 0")


def first_channel_cohort_retention(sessions: DataFrame) -> DataFrame:
    """Active users per cohort (first month and channel) and months since the first session."""
    first = first_sessions(sessions)
    active_months = sessions.select("user_pseudo_id", F.trunc("start_ts", "month").alias("active_month")).distinct()
    j = active_months.join(first, "user_pseudo_id").select(
        F.col("first_property_id").alias("property_id"),
        F.date_format("first_start_ts", "yyyy-MM").alias("cohort_month"), "first_channel",
        F.months_between("active_month", F.trunc("first_start_ts", "month")).cast("int").alias("months_after"))
    keys = ["property_id", "cohort_month", "first_channel"]
    active = j.where(F.col("months_after") >= 0).groupBy(*keys, "months_after").agg(F.count(F.lit(1)).alias("active_users"))
    cohort = first.groupBy(F.col("first_property_id").alias("property_id"),
                           F.date_format("first_start_ts", "yyyy-MM").alias("cohort_month"),
                           "first_channel").agg(F.count(F.lit(1)).alias("cohort_users"))
    return active.join(cohort, keys).select(*keys, "months_after", "active_users", "cohort_users")


def checkout_funnel_by_channel(sessions_with_steps: DataFrame) -> DataFrame:
    """Sessions reaching view_item, add_to_cart, begin_checkout and purchase per property, month and channel."""
    s = sessions_with_steps
    return s.groupBy("property_id", _month().alias("month"), "channel_group").agg(
        F.count(F.lit(1)).alias("sessions"),
        *[F.count(F.when(F.col(f"has_{n}"), 1)).alias(n) for n in ("view_item", "add_to_cart", "begin_checkout", "purchase")])


def landing_page(sessions_with_landing: DataFrame) -> DataFrame:
    """Landing page without query or fragment, '(not set)' when the session has none."""
    return sessions_with_landing.withColumn(
        "landing_page", F.coalesce(strip_query("landing_location"), F.lit("(not set)")))


def landing_page_report(sessions_with_landing: DataFrame) -> DataFrame:
    """Sessions, purchases and revenue by landing page per property and channel."""
    return landing_page(sessions_with_landing).groupBy("property_id", "landing_page", "channel_group").agg(
        F.count(F.lit(1)).alias("sessions"), F.sum("purchases").alias("purchases"),
        F.sum("revenue").cast(MONEY).alias("revenue"))


def utm_source_mismatch(sessions_with_landing: DataFrame) -> DataFrame:
    """Sessions whose landing URL's utm_source / utm_medium disagree with the recorded source / medium."""
    url = F.col("landing_location")
    src, med = query_param(url, "utm_source"), query_param(url, "utm_medium")
    s = sessions_with_landing.select(
        "user_pseudo_id", "session_id", "source_medium",
        src.alias("_src"), F.concat(src, F.lit(" / "), F.coalesce(med, F.lit("(none)"))).alias("url_source_medium"))
    recorded = F.lower(F.regexp_replace("source_medium", r"(?U)^\s+|\s+$", ""))
    differs = F.col("source_medium").isNull() | (F.lower("url_source_medium") != recorded)
    return s.where(F.col("_src").isNotNull() & differs).select(
        "user_pseudo_id", "session_id", "source_medium", "url_source_medium")


def drilldown(sessions: DataFrame, properties: DataFrame, start_date=DEFAULT_START, end_date=None) -> DataFrame:
    """Sessions, distinct users, purchases and revenue for every level of the dashboard.

    Levels are a day, a month or the whole range; one point of sale or all; and all traffic, a channel, a source /
    medium or a campaign. Columns below a row's level are null. Sessions are first summed per user and campaign, for
    days, then months, then the range, and only those sums are repeated for the levels above.
    """
    labels = ["point_of_sale", "channel_group", "source_medium", "campaign"]
    sums = [F.sum("sessions").alias("sessions"), F.sum("purchases").alias("purchases"), F.sum("revenue").cast(MONEY).alias("revenue")]
    visits = sessions.where(event_date_filter("start_ts", start_date, end_date)).join(
        properties.select("property_id", "point_of_sale"), "property_id")
    base = visits.select(
        F.to_date("start_ts").alias("period_start"), "point_of_sale", "channel_group", fill_not_set("source_medium").alias("source_medium"),
        fill_not_set("campaign").alias("campaign"), "user_pseudo_id", F.lit(1).alias("sessions"), "purchases", "revenue")
    levels = F.array(*(F.struct(*(F.when(F.lit(i < depth if i else shop), F.col(c)).alias(c) for i, c in enumerate(labels)))
                       for shop in (True, False) for depth in range(1, len(labels) + 1)))
    out = None
    for period, first_day in (("day", F.col("period_start")), ("month", F.trunc("period_start", "month")), ("all", F.lit(start_date).cast("date"))):
        base = materialize(base.groupBy(first_day.alias("period_start"), *labels, "user_pseudo_id").agg(*sums))
        by_user = base.select("period_start", "user_pseudo_id", "sessions", "purchases", "revenue", F.explode(levels).alias("level"))
        by_user = by_user.groupBy("period_start", "level", "user_pseudo_id").agg(*sums)
        rows = by_user.groupBy("period_start", "level").agg(F.count("user_pseudo_id").alias("users"), *sums).select(
            F.lit(period).alias("period"), "period_start", "level.*", "sessions", "users", "purchases", "revenue")
        out = rows if out is None else out.unionAll(rows)
    return out
