WITH sorted AS (
    SELECT program_id, form_kind, count(*) AS forms,
           list_sort(list((epoch_us(submitted_at) - epoch_us(created_date)) // 1000000)) AS waits
    FROM ${active_forms}
    WHERE submitted_at >= created_date
    GROUP BY ALL
)
SELECT program_id, form_kind, forms,
       list_avg(waits) AS mean_seconds,
       waits[(forms + 1) // 2] AS median_seconds,
       waits[(9 * forms + 9) // 10] AS p90_seconds
FROM sorted
