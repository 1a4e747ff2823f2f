WITH instants AS (
    SELECT *, unnest([TIMESTAMP '2026-01-04 05:00:00', TIMESTAMP '2026-01-11 05:00:00']) AS instant
    FROM registrations
    WHERE member_id IS NOT NULL AND season_id IS NOT NULL
), forms AS (
    SELECT *
    FROM instants
    WHERE created_date <= instant
    QUALIFY row_number() OVER (
        PARTITION BY member_id, season_id, instant ORDER BY created_date DESC, registration_id DESC
    ) = 1
)
SELECT later.member_id, later.season_id,
       CASE WHEN earlier.registration_id IS NULL THEN 'added'
            WHEN earlier.registration_id <> later.registration_id THEN 'replaced'
            WHEN later.submitted_date > earlier.instant AND later.submitted_date <= later.instant
              OR later.bgc_submitted_date > earlier.instant
                  AND later.bgc_submitted_date <= later.instant
            THEN 'submitted'
       END AS change_type,
       earlier.registration_id AS old_registration_id,
       later.registration_id AS new_registration_id
FROM forms later
LEFT JOIN forms earlier
       ON earlier.member_id = later.member_id AND earlier.season_id = later.season_id
      AND earlier.instant < later.instant
WHERE later.instant = '2026-01-11 05:00:00' AND change_type IS NOT NULL
