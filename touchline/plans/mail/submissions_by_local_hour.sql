SELECT form_kind, isodow(wall_clock)::INT AS local_weekday, hour(wall_clock)::INT AS local_hour,
       count(*) AS submissions
FROM (
    SELECT form_kind, timezone('America/New_York', timezone('UTC', submitted_at)) AS wall_clock
    FROM ${active_forms}
    WHERE submitted_at IS NOT NULL
)
GROUP BY ALL
