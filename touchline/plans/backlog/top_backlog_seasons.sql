SELECT p.org_id,
       row_number() OVER (PARTITION BY p.org_id ORDER BY count(*) DESC, s.season_id)::INT
           AS backlog_rank,
       s.season_id,
       count(*) AS outstanding
FROM ${active_forms} f
JOIN seasons s ON s.season_id = f.season_id
JOIN programs p ON p.program_id = s.program_id
WHERE form_kind = 'reg' AND is_outstanding AND s.default_end_date >= '2026-01-12 06:00:00'
GROUP BY p.org_id, s.season_id
QUALIFY backlog_rank <= 3
