SELECT
    age_years::INT AS age_years,
    people.sex,
    count(nct_id) AS studies,
    count(*) FILTER (overall_status = 'RECRUITING') AS recruiting,
    count(*) FILTER (eligibility.healthy_volunteers) AS for_healthy
FROM (SELECT *, unnest(['FEMALE', 'MALE']) AS sex FROM range(101) AS ages(age_years)) AS people
LEFT JOIN studies
    ON eligibility IS NOT NULL
    AND coalesce(eligibility.sex, 'ALL') IN ('ALL', people.sex)
    AND coalesce(eligibility.min_age_years <= age_years, true)
    AND coalesce(eligibility.max_age_years >= age_years, true)
GROUP BY ALL
