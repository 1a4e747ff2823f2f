WITH covered AS (
    SELECT org_id,
           timezone('America/New_York', timezone('UTC', overall_date_completed))::DATE
               + unnest([1, 2, 3, 4, 5, 6, 7]) AS report_date
    FROM ${completions}
    JOIN seasons USING (season_id)
    JOIN programs USING (program_id)
)
SELECT org_id, report_date, count(*) AS completions
FROM covered
GROUP BY ALL
