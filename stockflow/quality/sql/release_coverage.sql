-- uses: calendar
WITH seen AS (
    SELECT sigla_uf, release_month, count(*) AS filings
    FROM movements
    WHERE feed = 'mov' AND sigla_uf IS NOT NULL AND release_month BETWEEN 202201 AND 202410
    GROUP BY ALL
),
expected AS (
    SELECT DISTINCT sigla_uf, ano_mes AS release_month
    FROM seen, calendar WHERE ano_mes BETWEEN 202201 AND 202410
)
SELECT sigla_uf, release_month, coalesce(filings, 0) AS records,
       median(records) OVER (PARTITION BY sigla_uf) AS typical,
       CASE WHEN records = 0 THEN 'missing' WHEN records < typical / 2 THEN 'thin'
            ELSE 'ok' END AS status
FROM expected LEFT JOIN seen USING (sigla_uf, release_month)
