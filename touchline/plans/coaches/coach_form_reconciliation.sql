WITH coaches AS (
    SELECT member_id, season_id, count(*) AS roles FROM ${associations} GROUP BY ALL
), applicants AS (
    SELECT member_id, season_id, count(*) AS forms
    FROM registrations
    WHERE active = 1 AND season_id IN (SELECT season_id FROM seasons)
    GROUP BY ALL
)
SELECT member_id, season_id,
       if(forms IS NULL, 'coach_without_form', 'form_without_coach') AS finding,
       coalesce(roles, 0) AS role_count,
       coalesce(forms, 0) AS form_count
FROM coaches
FULL JOIN applicants USING (member_id, season_id)
WHERE member_id IS NOT NULL AND (roles IS NULL OR forms IS NULL)
