-- The turnarounds whose quantiles approx_bgc_turnaround estimates.
SELECT league_id,
       date_trunc('month', bgc_submitted_date)::DATE AS month_start,
       count(*) AS forms,
       list_sort(list((epoch_us(bgc_submitted_date) - epoch_us(created_date)) // 1000000)) AS waits
FROM registrations
JOIN programs USING (program_id)
WHERE bgc_active = 1 AND bgc_submitted_date >= created_date
GROUP BY ALL
