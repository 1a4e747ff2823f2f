-- Registrations numbered from the newest version of their form, and what that says of their flags.
SELECT *,
       CASE WHEN rn > 1 THEN if(active = 1, 'OLD_ACTIVE_ANOMALY', 'HISTORICAL')
            WHEN active = 1 THEN 'LATEST_ACTIVE'
            ELSE if(active = 0, 'LATEST_INACTIVE', 'HISTORICAL')
       END AS reg_status_dup_indicator,
       CASE WHEN rn > 1 THEN if(bgc_active = 1, 'OLD_ACTIVE_ANOMALY', 'HISTORICAL')
            WHEN bgc_active = 1 THEN 'LATEST_ACTIVE'
            ELSE if(bgc_active = 0, 'LATEST_INACTIVE', 'HISTORICAL')
       END AS bgc_status_dup_indicator
FROM (
    SELECT *, row_number() OVER form AS rn, first_value(registration_id) OVER form AS latest_id
    FROM registrations
    WINDOW form AS (
        PARTITION BY member_id, season_id
        ORDER BY last_modified_date DESC NULLS LAST, registration_id DESC
    )
)
