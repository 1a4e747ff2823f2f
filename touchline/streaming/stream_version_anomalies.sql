SELECT member_id, season_id, latest_id AS latest_registration_id,
       count(*) AS versions,
       count(*) FILTER (rn > 1 AND active = 1) AS stale_reg,
       count(*) FILTER (rn > 1 AND bgc_active = 1) AS stale_bgc
FROM ${numbered_versions}
WHERE member_id IS NOT NULL AND season_id IS NOT NULL
GROUP BY ALL
HAVING stale_reg + stale_bgc > 0
