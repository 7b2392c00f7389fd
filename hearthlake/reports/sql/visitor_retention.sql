WITH weeks AS (
    SELECT user_id, date_trunc('week', searched_at)::date AS week, min(week) OVER (PARTITION BY user_id) AS cohort_week
    FROM visitor_records
    WHERE searched_at IS NOT NULL
)
SELECT cohort_week, ((week - cohort_week) // 7)::int AS weeks_later, count(DISTINCT user_id) AS n_visitors,
       count(DISTINCT user_id) / n_cohort AS retention
FROM weeks JOIN (SELECT cohort_week, count(DISTINCT user_id) AS n_cohort FROM weeks GROUP BY ALL) USING (cohort_week)
GROUP BY cohort_week, week, n_cohort
