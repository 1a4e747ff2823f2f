WITH aged AS (
    SELECT org_id, form_kind,
           (epoch_us(TIMESTAMP '2026-01-11 05:00:00') - epoch_us(created_date)) // 86400000000
               AS days
    FROM ${active_forms}
    JOIN programs USING (program_id)
    WHERE is_outstanding AND created_date <= '2026-01-11 05:00:00'
)
SELECT org_id, form_kind,
       CASE WHEN days >= 28 THEN '28+' WHEN days >= 14 THEN '14-27' WHEN days >= 7 THEN '7-13'
            ELSE '0-6'
       END AS age_band,
       count(*) AS forms,
       max(days) AS oldest_days
FROM aged
GROUP BY ALL
