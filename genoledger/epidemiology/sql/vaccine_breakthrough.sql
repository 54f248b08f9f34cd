WITH infections AS (
    SELECT *, @date(first_vaccination_date) AS first_dose, @date(second_vaccination_date) AS second_dose,
        CASE WHEN second_dose + 14 <= collected THEN 'full'
            WHEN first_dose <= collected OR second_dose <= collected THEN 'partial'
            WHEN first_dose > collected OR vaccine_type = 'None' THEN 'unvaccinated' ELSE 'unknown' END AS status
    FROM current_metadata JOIN current_clade_calls USING (sample_id)
    WHERE clade IS NOT NULL AND collected IS NOT NULL
)
SELECT clade, vaccine_type, status, count(*) AS samples, count(*) FILTER (symptom_status = 'Yes') AS symptomatic,
    count(*) / sum(count(*)) OVER (PARTITION BY clade) AS share
FROM infections GROUP BY clade, vaccine_type, status
