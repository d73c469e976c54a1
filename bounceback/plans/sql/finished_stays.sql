-- uses: dated_admissions
SELECT * FROM dated_admissions WHERE admit_date IS NOT NULL AND discharge_date IS NOT NULL
