"""Rollups of the dashboard table: channel totals, shares, trends, campaign and source views.

All inputs are dashboard rows (one per report row), which are far fewer
than events. Shares divide by totals computed with a grouped aggregate and
joined back, and windows are partitioned by (point of sale, channel), so a
window partition holds at most one row per calendar day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trafficlens.functions.channels import DEFAULT_RULES, matching_rule
from trafficlens.functions.cleaning import fill_not_set, is_calendar_date, parse_int64

MONEY = "decimal(38,2)"


def _ratio(num, den):
    return F.when(den != 0, num.cast("double") / den.cast("double"))


def channel_daily_totals(dash: DataFrame) -> DataFrame:
    """Sessions, transactions and revenue per point of sale, day and channel."""
    return dash.groupBy("point_of_sale", "report_date", "channel_group").agg(
        F.sum("sessions").alias("sessions"), F.sum("transactions").alias("transactions"),
        F.sum("revenue").cast(MONEY).alias("revenue"))


def campaign_daily_totals(dash: DataFrame) -> DataFrame:
    """Sessions, transactions and revenue per point of sale, campaign and day."""
    return dash.groupBy("point_of_sale", "campaign", "report_date").agg(
        F.sum("sessions").alias("sessions"), F.sum("transactions").alias("transactions"),
        F.sum("revenue").cast(MONEY).alias("revenue"))


def channel_monthly_totals(dash: DataFrame) -> DataFrame:
    """Monthly sums per point of sale and channel, with the conversion rate."""
    m = dash.withColumn("month", F.substring("report_date", 1, 7)).groupBy(
        "point_of_sale", "month", "channel_group").agg(
        F.sum("sessions").alias("sessions"), F.sum("transactions").alias("transactions"),
        F.sum("revenue").cast(MONEY).alias("revenue"))
    return m.withColumn("conversion_rate", _ratio(F.col("transactions"), F.col("sessions")))


def campaign_performance(dash: DataFrame) -> DataFrame:
    """Totals per point of sale and (filled) campaign over the whole range."""
    return dash.groupBy("point_of_sale", "campaign").agg(
        F.sum("sessions").alias("sessions"), F.sum("transactions").alias("transactions"),
        F.sum("revenue").cast(MONEY).alias("revenue"),
        F.count_distinct("report_date").alias("days"),
    ).select("point_of_sale", "campaign", "sessions", "transactions", "revenue",
             _ratio(F.col("transactions"), F.col("sessions")).alias("conversion_rate"),
             _ratio(F.col("revenue"), F.col("sessions")).alias("revenue_per_session"),
             "days")


def source_medium_performance(dash: DataFrame) -> DataFrame:
    """Totals per point of sale and exported source / medium, with its channel and session share."""
    per_source = dash.groupBy("point_of_sale", "source_medium", "channel_group").agg(
        F.sum("sessions").alias("sessions"), F.sum("transactions").alias("transactions"),
        F.sum("revenue").cast(MONEY).alias("revenue"))
    totals = dash.groupBy("point_of_sale").agg(F.sum("sessions").alias("_total"))
    return per_source.join(totals, "point_of_sale").select(
        "point_of_sale", "source_medium", "channel_group", "sessions", "transactions", "revenue",
        _ratio(F.col("sessions"), F.col("_total")).alias("share_of_sessions"))


def top_campaigns_by_revenue(dash: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` campaigns with most revenue per point of sale and month.

    Ties: sessions descending, then campaign by code point. The rank filter
    lets Spark keep a partial top-k per task before the shuffle.
    """
    per = dash.withColumn("month", F.substring("report_date", 1, 7)).groupBy(
        "point_of_sale", "month", "campaign").agg(
        F.sum("revenue").cast(MONEY).alias("revenue"), F.sum("sessions").alias("sessions"))
    w = Window.partitionBy("point_of_sale", "month").orderBy(
        F.col("revenue").desc(), F.col("sessions").desc(), F.col("campaign").asc())
    return (per.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("point_of_sale", "month", "rank", "campaign", "revenue", "sessions"))


def channel_share_daily(daily: DataFrame) -> DataFrame:
    """Each channel's share of its day's sessions and revenue (input: channel daily totals)."""
    w = Window.partitionBy("point_of_sale", "report_date")
    return daily.select(
        "point_of_sale", "report_date", "channel_group",
        _ratio(F.col("sessions"), F.sum("sessions").over(w)).alias("session_share"),
        _ratio(F.col("revenue"), F.sum("revenue").over(w)).alias("revenue_share"))


def _dated(daily: DataFrame) -> DataFrame:
    return daily.where(is_calendar_date("report_date")).withColumn("_d", F.to_date("report_date"))


def rolling_7day_channel_sessions(daily: DataFrame) -> DataFrame:
    """Seven-calendar-day rolling sums per point of sale and channel; invalid dates ignored."""
    d = _dated(daily).withColumn("_day", F.unix_date("_d"))
    w = Window.partitionBy("point_of_sale", "channel_group").orderBy("_day").rangeBetween(-6, 0)
    return d.select(
        "point_of_sale", "report_date", "channel_group",
        F.sum("sessions").over(w).alias("sessions_7d"),
        F.sum("revenue").over(w).cast(MONEY).alias("revenue_7d"),
        F.count(F.lit(1)).over(w).cast("int").alias("days_present"))


def week_over_week_channel_change(daily: DataFrame) -> DataFrame:
    """Weekly (Monday-start) sums per point of sale and channel against the week before."""
    weekly = (
        _dated(daily).withColumn("_wk", F.date_sub(F.next_day(F.col("_d"), "Mon"), 7))
        .groupBy("point_of_sale", "channel_group", "_wk")
        .agg(F.sum("sessions").alias("sessions"), F.sum("revenue").cast(MONEY).alias("revenue"))
    )
    w = Window.partitionBy("point_of_sale", "channel_group").orderBy("_wk")
    follows = F.lag("_wk").over(w) == F.date_sub("_wk", 7)
    j = weekly.select("*", F.when(follows, F.lag("sessions").over(w)).alias("prev_sessions"),
                      F.when(follows, F.lag("revenue").over(w)).alias("prev_revenue"))
    ps = F.coalesce(F.col("prev_sessions"), F.lit(0)).cast("long")
    return j.select(
        "point_of_sale", "channel_group", F.date_format("_wk", "yyyy-MM-dd").alias("week_start"),
        "sessions", "revenue", ps.alias("prev_sessions"),
        F.coalesce(F.col("prev_revenue"), F.lit(0)).cast(MONEY).alias("prev_revenue"),
        _ratio(F.col("sessions") - ps, ps).alias("sessions_change"))


def cumulative_revenue_by_channel(daily: DataFrame) -> DataFrame:
    """Revenue and transactions to date per point of sale and channel, day by day."""
    w = Window.partitionBy("point_of_sale", "channel_group").orderBy("report_date").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    return daily.select(
        "point_of_sale", "report_date", "channel_group",
        F.sum("revenue").over(w).cast(MONEY).alias("revenue_to_date"),
        F.sum("transactions").over(w).alias("transactions_to_date"))


def traffic_anomaly_flags(daily: DataFrame, lookback: int = 28, threshold: float = 3.0) -> DataFrame:
    """Days whose sessions stray more than ``threshold`` deviations from the preceding ``lookback`` days.

    Missing days between a group's first and last date count as zero
    sessions; each day fills the gap up to the group's next one.
    """
    d = _dated(daily).select("point_of_sale", "channel_group", "_d", "sessions")
    group = Window.partitionBy("point_of_sale", "channel_group")
    gap_end = F.coalesce(F.date_sub(F.lead("_d").over(group.orderBy("_d")), 1), F.col("_d"))
    filled = (d.select("*", F.min("_d").over(group).alias("_first"), gap_end.alias("_gap_end"))
              .select("point_of_sale", "channel_group", "_first", F.posexplode(F.sequence("_d", "_gap_end")).alias("_gap", "_d"),
                      "sessions")
              .withColumn("sessions", F.when(F.col("_gap") == 0, F.coalesce("sessions", F.lit(0))).otherwise(0).cast("long")))
    w = group.orderBy("_d").rowsBetween(-lookback, -1)
    z = (F.col("sessions") - F.col("baseline_mean")) / F.col("baseline_std")
    out = (
        filled.withColumn("baseline_mean", F.avg(F.col("sessions").cast("double")).over(w))
        .withColumn("baseline_std", F.stddev_pop(F.col("sessions").cast("double")).over(w))
        .where(F.datediff("_d", "_first") >= lookback)
        .withColumn("z", F.when(F.col("baseline_std") != 0, z))
    )
    return out.select(
        "point_of_sale", "channel_group", F.date_format("_d", "yyyy-MM-dd").alias("report_date"),
        "sessions", "baseline_mean", "baseline_std", "z",
        F.coalesce(F.abs(F.col("z")) > threshold, F.lit(False)).alias("anomaly"))


def not_set_share(dash: DataFrame) -> DataFrame:
    """Share of sessions per point of sale and day with a missing source or campaign."""
    agg = dash.groupBy("point_of_sale", "report_date").agg(
        F.sum("sessions").alias("sessions"),
        F.coalesce(F.sum(F.when(F.col("channel_group") == "Not Set", F.col("sessions"))), F.lit(0)).alias("not_set_source_sessions"),
        F.coalesce(F.sum(F.when(F.col("campaign") == "(not set)", F.col("sessions"))), F.lit(0)).alias("not_set_campaign_sessions"))
    return agg.select("*",
                      _ratio(F.col("not_set_source_sessions"), F.col("sessions")).alias("not_set_source_share"),
                      _ratio(F.col("not_set_campaign_sessions"), F.col("sessions")).alias("not_set_campaign_share"))


def channel_rule_hits(dash: DataFrame) -> DataFrame:
    """Rows, sessions, revenue and distinct sources decided by each channel rule."""
    rule = matching_rule("source_medium")
    return dash.withColumn("rule", rule.cast("int")).groupBy("point_of_sale", "rule").agg(
        F.first("channel_group").alias("channel_group"),
        F.count(F.lit(1)).alias("rows"), F.sum("sessions").alias("sessions"),
        F.sum("revenue").cast(MONEY).alias("revenue"),
        F.count_distinct("source_medium").alias("distinct_sources"))


def unclassified_sources(report: DataFrame) -> DataFrame:
    """Filled source / medium values that no rule recognizes (rule 5 matches excluded)."""
    filled = report.withColumn("source_medium", fill_not_set("source_medium"))
    default_rule = len(DEFAULT_RULES) + 1
    return (
        filled.where(matching_rule("source_medium") == default_rule)
        .groupBy("source_medium").agg(
            F.sum("sessions").alias("sessions"), F.sum("transactions").alias("transactions"),
            F.sum("revenue").cast(MONEY).alias("revenue"),
            F.min("report_date").alias("first_date"), F.max("report_date").alias("last_date"))
    )


def duplicate_dashboard_keys(dash: DataFrame) -> DataFrame:
    """Dashboard keys that occur more than once, with their summed sessions."""
    keys = ["point_of_sale", "report_date", "source_medium", "campaign"]
    return (
        dash.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_rows"),
                                F.sum(parse_int64("sessions")).alias("sessions_total"))
        .where(F.col("n_rows") > 1)
    )


def bad_report_dates(history: DataFrame) -> DataFrame:
    """Exported rows whose date text is not a real calendar date, per run and point of sale."""
    return (
        history.where(~is_calendar_date("report_date"))
        .groupBy("fetch_id", "point_of_sale", "report_date")
        .agg(F.count(F.lit(1)).alias("n_rows"), F.min("sessions").alias("sessions_text"))
    )
