-- uses: blanks
SELECT facility, count(*) AS approx_sites, (sum(count(*)) OVER ())::BIGINT AS total_sites
FROM (SELECT lower(trim(facility, (FROM blanks))) AS facility FROM study_locations)
WHERE facility <> ''
GROUP BY facility
QUALIFY approx_sites * 500 >= total_sites
