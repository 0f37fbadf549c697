-- Conforming loan count per (year, purpose); rows with a null state still count.
SELECT as_of_year, loan_purpose_description, count(*) AS total_loan_volume
FROM loan_records
WHERE conventional_conforming_flag = 'Y' AND loan_purpose_description IS NOT NULL AND as_of_year IS NOT NULL
GROUP BY as_of_year, loan_purpose_description
