SELECT season_id, form_kind,
       count(*) AS forms_required,
       count(*) FILTER (done) AS forms_provided,
       count(*) FILTER (is_outstanding) AS forms_outstanding,
       ((20000 * forms_provided + count(*)) // (2 * count(*)) * 0.01)::DECIMAL(10, 2)
           AS percent_provided,
       ((20000 * forms_outstanding + count(*)) // (2 * count(*)) * 0.01)::DECIMAL(10, 2)
           AS percent_outstanding
FROM ${active_forms}
WHERE created_date <= '2026-01-11 05:00:00'
GROUP BY season_id, form_kind
