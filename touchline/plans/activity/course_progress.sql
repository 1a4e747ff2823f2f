WITH classes AS (
    SELECT season_assign_id, course_id,
           bool_or(lower(rtrim(overall_status_id, ' ')) = 'c'
                   AND overall_date_completed <= '2026-01-11 05:00:00') AS passed
    FROM coach_classes
    WHERE course_id BETWEEN 52 AND 55
    GROUP BY ALL
)
SELECT season_id, course_id,
       count(*) AS assigned,
       count(*) FILTER (passed) AS completed,
       assigned - completed AS outstanding,
       ((20000 * completed + assigned) // (2 * assigned) * 0.01)::DECIMAL(10, 2)
           AS percent_completed,
       ((20000 * outstanding + assigned) // (2 * assigned) * 0.01)::DECIMAL(10, 2)
           AS percent_outstanding
FROM classes
JOIN season_assignments USING (season_assign_id)
GROUP BY season_id, course_id
