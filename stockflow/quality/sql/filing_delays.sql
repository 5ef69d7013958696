-- uses: signed_movements
WITH delays AS (
    SELECT feed, sigla_uf, release_month // 100 AS release_year,
           (release_year - ano_mes // 100) * 12 + release_month % 100 - ano_mes % 100 AS delay
    FROM signed_movements
    WHERE feed IN ('fora', 'exc') AND has_valid_month AND ano_mes <= release_month
)
SELECT feed, sigla_uf, release_year, count(*) AS records, avg(delay) AS mean_delay,
       list(delay ORDER BY delay)[(count(*) + 1) // 2] AS median_delay,
       list(delay ORDER BY delay)[(count(*) * 9 + 9) // 10] AS p90_delay,
       max(delay) AS max_delay, count(*) FILTER (delay > 12) AS over_12
FROM delays
GROUP BY feed, sigla_uf, release_year
