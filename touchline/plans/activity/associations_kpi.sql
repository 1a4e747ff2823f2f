SELECT season_id, program_id,
       total AS cumulative_associations,
       recent AS new_associations_today,
       ((20000 * recent + total) // (2 * total) * 0.01)::DECIMAL(10, 2) AS percent_new_associations
FROM (
    SELECT season_id, program_id, count(*) AS total,
           count(*) FILTER (date_created >= '2026-01-04 04:59:59') AS recent
    FROM ${associations}
    WHERE date_created <= '2026-01-11 05:00:00'
    GROUP BY ALL
)
