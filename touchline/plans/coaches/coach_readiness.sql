WITH coaches AS (
    SELECT DISTINCT member_id, season_id, program_id
    FROM ${associations}
    WHERE member_id IS NOT NULL
), forms AS (
    SELECT member_id, season_id,
           bool_or(form_kind = 'reg') AS reg_done, bool_or(form_kind = 'bgc') AS bgc_done
    FROM ${active_forms}
    WHERE done AND registration_id IN (SELECT latest_id FROM ${numbered_versions})
    GROUP BY ALL
), training AS (
    SELECT member_id, season_id,
           count(DISTINCT course_id) FILTER (lower(rtrim(overall_status_id, ' ')) = 'c')
               = count(DISTINCT course_id) AS training_done
    FROM coach_classes
    JOIN season_assignments USING (season_assign_id)
    WHERE course_id BETWEEN 52 AND 55
    GROUP BY ALL
)
SELECT member_id, season_id,
       include_registration_module IS DISTINCT FROM 1 OR reg_done IS TRUE AS reg_ok,
       include_bgc_module IS DISTINCT FROM 1 OR bgc_done IS TRUE AS bgc_ok,
       include_training_module IS DISTINCT FROM 1 OR training_done IS TRUE AS training_ok,
       reg_ok AND bgc_ok AND training_ok AS ready
FROM coaches
JOIN programs USING (program_id)
LEFT JOIN forms USING (member_id, season_id)
LEFT JOIN training USING (member_id, season_id)
