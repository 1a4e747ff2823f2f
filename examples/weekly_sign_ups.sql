-- A report in Spark SQL: the forms that each program opened in the report week.
-- Run it with: python -m touchline report examples/weekly_sign_ups.sql --data ... --output ...
SELECT org_name AS Organization, program_name AS Program, opened AS Opened, submitted AS Submitted
FROM (
    SELECT program_id, count(*) AS opened, count_if(submitted_date <= :window_end) AS submitted
    FROM registrations
    WHERE active = 1 AND created_date BETWEEN :window_start AND :window_end
    GROUP BY program_id
)
JOIN programs USING (program_id)
ORDER BY opened DESC, program_id
