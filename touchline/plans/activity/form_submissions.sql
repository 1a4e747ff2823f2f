-- Submissions of both kinds of form up to the end of the report week.
SELECT form_kind, season_id, program_id,
       count(*) AS total,
       count(*) FILTER (submitted_at >= '2026-01-04 04:59:59') AS recent,
       ((20000 * recent + total) // (2 * total) * 0.01)::DECIMAL(10, 2) AS share
FROM ${active_forms}
WHERE submitted_at <= '2026-01-11 05:00:00'
GROUP BY form_kind, season_id, program_id
