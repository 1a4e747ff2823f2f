-- Completed core classes with the season of their assignment.
SELECT a.season_id, c.overall_date_completed
FROM coach_classes c
JOIN season_assignments a USING (season_assign_id)
WHERE c.course_id BETWEEN 52 AND 55
  AND lower(rtrim(c.overall_status_id, ' ')) = 'c'
  AND c.overall_date_completed IS NOT NULL
