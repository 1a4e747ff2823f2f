WITH spine AS (
    SELECT season_id, org_id, count(*) AS subscriptions FROM ${season_spine} GROUP BY ALL
), directors AS (
    SELECT org_id, count(*) AS contacts FROM ${org_director_contacts} GROUP BY ALL
), report AS (
    SELECT season_id, count(*) AS report_rows FROM ${daily_volume_report} GROUP BY ALL
)
SELECT season_id, org_id, subscriptions,
       coalesce(contacts, 1) AS director_rows,
       report_rows // (subscriptions * director_rows) AS form_combinations,
       report_rows
FROM spine
JOIN report USING (season_id)
LEFT JOIN directors USING (org_id)
