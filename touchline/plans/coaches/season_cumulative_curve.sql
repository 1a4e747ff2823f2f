WITH joined AS (
    SELECT season_id, person_id,
           timezone('America/New_York', timezone('UTC', min(date_created)))::DATE AS local_date
    FROM ${associations}
    WHERE person_id IS NOT NULL AND date_created IS NOT NULL
    GROUP BY ALL
)
SELECT d.season_id, d.local_date,
       count(*) FILTER (j.local_date = d.local_date) AS new_coaches,
       count(*) FILTER (j.local_date >= d.local_date - 6) AS coaches_last_7_days,
       count(*) AS cumulative_coaches
FROM (SELECT DISTINCT season_id, local_date FROM joined) d
JOIN joined j ON j.season_id = d.season_id AND j.local_date <= d.local_date
GROUP BY d.season_id, d.local_date
