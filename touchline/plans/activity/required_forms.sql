-- Forms of both kinds that were created in the report week.
SELECT form_kind, season_id, program_id,
       count(*) AS required,
       nullif(count(*) FILTER (is_outstanding), 0) AS outstanding,
       ((20000 * outstanding + required) // (2 * required) * 0.01)::DECIMAL(10, 2) AS share
FROM ${active_forms}
WHERE created_date BETWEEN '2026-01-04 04:59:59' AND '2026-01-11 05:00:00'
GROUP BY form_kind, season_id, program_id
