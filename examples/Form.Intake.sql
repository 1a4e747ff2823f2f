-- A report in Spark SQL: each program's forms so far, their coaches, and the week's new ones.
-- It also shows the bound parameters, and that text which only looks like one is left alone.
SELECT :report_date AS report_date, :window_start AS window_start, :window_end AS window_end,
       program_id, program_name, forms, new_forms, persons, ':report_date; --' AS note
FROM (
    SELECT program_id, sum(forms) AS forms, sum(new_forms) AS new_forms,
           count(DISTINCT person_id) AS persons
    FROM (
        SELECT program_id, member_id, count(*) AS forms,
               count_if(created_date >= :window_start) AS new_forms
        FROM registrations
        WHERE created_date <= :window_end
        GROUP BY program_id, member_id
    )
    LEFT JOIN org_members USING (member_id)
    GROUP BY program_id
)
JOIN programs USING (program_id)
ORDER BY forms DESC, program_id
