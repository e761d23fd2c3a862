WITH d AS (
  SELECT point_of_sale, channel_group, try_strptime(report_date, '%Y-%m-%d')::DATE AS day, sessions
  FROM {channel_daily_totals} t
  WHERE try_strptime(report_date, '%Y-%m-%d') IS NOT NULL
), b AS (
  SELECT point_of_sale, channel_group, min(day) AS first_day, max(day) AS last_day FROM d GROUP BY ALL
), cal AS (
  SELECT point_of_sale, channel_group, first_day, unnest(generate_series(first_day, last_day, INTERVAL 1 DAY))::DATE AS day FROM b
), f AS (
  SELECT cal.point_of_sale, cal.channel_group, cal.first_day, cal.day, CAST(coalesce(d.sessions, 0) AS BIGINT) AS sessions
  FROM cal LEFT JOIN d USING (point_of_sale, channel_group, day)
), w AS (
  SELECT *, avg(sessions::DOUBLE) OVER win AS baseline_mean, stddev_pop(sessions::DOUBLE) OVER win AS baseline_std
  FROM f WINDOW win AS (PARTITION BY point_of_sale, channel_group ORDER BY day ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING)
)
SELECT point_of_sale, channel_group, strftime(day, '%Y-%m-%d') AS report_date, sessions, baseline_mean, baseline_std,
       CASE WHEN baseline_std <> 0 THEN (sessions - baseline_mean) / baseline_std END AS z,
       coalesce(abs(CASE WHEN baseline_std <> 0 THEN (sessions - baseline_mean) / baseline_std END) > 3, false) AS anomaly
FROM w WHERE day - first_day >= 28
