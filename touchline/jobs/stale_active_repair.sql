SELECT registration_id, latest_id AS superseded_by,
       active AS old_active, if(active = 1, 0, active) AS new_active,
       bgc_active AS old_bgc_active, if(bgc_active = 1, 0, bgc_active) AS new_bgc_active
FROM ${numbered_versions}
WHERE member_id IS NOT NULL AND season_id IS NOT NULL AND rn > 1 AND 1 IN (active, bgc_active)
