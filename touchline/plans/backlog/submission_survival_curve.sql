WITH forms AS (
    SELECT org_id,
           coalesce(submitted_at <= '2026-01-12 06:00:00', false) AS is_submitted,
           if(is_submitted, submitted_at, TIMESTAMP '2026-01-12 06:00:00') AS observed_until,
           (epoch_us(observed_until) - epoch_us(created_date)) // 86400000000 AS duration
    FROM ${active_forms}
    JOIN programs USING (program_id)
    WHERE form_kind = 'reg'
      AND created_date <= '2026-01-12 06:00:00'
      AND (submitted_at >= created_date OR is_outstanding)
), ages AS (
    SELECT org_id, duration AS age_days, count(*) AS submitted
    FROM forms
    WHERE is_submitted
    GROUP BY ALL
), risks AS (
    SELECT a.org_id, a.age_days, count(*) AS at_risk, a.submitted
    FROM ages a
    JOIN forms f ON f.org_id IS NOT DISTINCT FROM a.org_id AND f.duration >= a.age_days
    GROUP BY ALL
)
SELECT *,
       product(1 - submitted / at_risk) OVER (PARTITION BY org_id ORDER BY age_days) AS share_open
FROM risks
