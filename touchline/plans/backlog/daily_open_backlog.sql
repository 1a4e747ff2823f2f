WITH mornings AS (
    SELECT org_id,
           unnest(generate_series(DATE '2025-01-01', DATE '2026-01-11', INTERVAL 1 DAY)) AS midnight
    FROM (SELECT DISTINCT org_id FROM programs WHERE org_id IS NOT NULL)
), instants AS (
    SELECT *, timezone('UTC', timezone('America/New_York', midnight)) AS instant FROM mornings
), forms AS (
    SELECT org_id, created_date, coalesce(submitted_at, 'infinity') AS closed
    FROM ${active_forms}
    JOIN programs USING (program_id)
    WHERE form_kind = 'reg' AND (submitted_at IS NOT NULL OR NOT done)
)
SELECT i.org_id, i.midnight::DATE AS report_date, count(f.org_id) AS open_forms
FROM instants i
LEFT JOIN forms f ON f.org_id = i.org_id AND f.created_date <= i.instant AND f.closed > i.instant
GROUP BY ALL
