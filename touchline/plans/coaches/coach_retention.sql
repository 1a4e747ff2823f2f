WITH staff AS (
    SELECT DISTINCT season_id, member_id FROM ${associations} WHERE member_id IS NOT NULL
), ordered AS (
    SELECT season_id, program_id,
           lead(season_id) OVER (PARTITION BY program_id ORDER BY default_start_date, season_id)
               AS next_season_id
    FROM seasons
    WHERE season_id < 10000 AND program_id IS NOT NULL AND default_start_date IS NOT NULL
)
SELECT s.season_id, s.program_id, s.next_season_id,
       count(*) AS coaches,
       count(again.member_id) AS returning_coaches,
       ((20000 * returning_coaches + coaches) // (2 * coaches) * 0.01)::DECIMAL(10, 2)
           AS percent_returning
FROM ordered s
JOIN staff ON staff.season_id = s.season_id
LEFT JOIN staff again ON again.season_id = s.next_season_id AND again.member_id = staff.member_id
WHERE s.next_season_id IS NOT NULL
GROUP BY s.season_id, s.program_id, s.next_season_id
