WITH contents AS (
    SELECT * EXCLUDE (feed, release_month),
           count(*) FILTER (feed <> 'exc') AS filed, count(*) FILTER (feed = 'exc') AS cancelled
    FROM movements
    GROUP BY ALL
)
SELECT sigla_uf, ano_mes, sum(cancelled)::BIGINT AS cancellations,
       sum(least(filed, cancelled))::BIGINT AS matched, cancellations - matched AS unmatched
FROM contents WHERE cancelled > 0
GROUP BY sigla_uf, ano_mes
