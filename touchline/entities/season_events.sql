-- The dated events of existing seasons.
SELECT e.*, s.program_id
FROM (
    SELECT season_id, 'associations' AS metric, date_created AS happened FROM ${associations}
    UNION ALL
    SELECT season_id, form_kind || '_submissions', submitted_at FROM ${active_forms}
    UNION ALL
    SELECT season_id, 'training_completions', overall_date_completed FROM ${completions}
) e
JOIN seasons s USING (season_id)
WHERE happened IS NOT NULL
