-- uses: calendar
WITH counts AS (
    SELECT release_month AS released, field, code, count(*) AS filings
    FROM (
        SELECT release_month, unnest(['grau_instrucao', 'raca', 'sexo', 'secao']) AS field,
               unnest([grau_instrucao::VARCHAR, raca::VARCHAR, sexo::VARCHAR, secao]) AS code
        FROM movements WHERE feed = 'mov'
    )
    GROUP BY ALL
),
compared AS (
    SELECT ano_mes AS release_month, field, code, sum(if(released = ano_mes, filings, 0)) AS own,
           sum(if(released >= ano_mes - 100 AND released < ano_mes, filings, 0)) AS earlier
    FROM counts, calendar WHERE ano_mes BETWEEN 202201 AND 202410
    GROUP BY ALL
),
shifts AS (
    SELECT *, own / nullif(sum(own) OVER mix, 0) - earlier / nullif(sum(earlier) OVER mix, 0)
                  AS shift
    FROM compared
    WINDOW mix AS (PARTITION BY release_month, field)
)
SELECT release_month, field, sum(own)::BIGINT AS records, sum(abs(shift)) / 2 AS distance,
       first(code ORDER BY round(abs(shift), 12) DESC, code NULLS FIRST) AS code,
       first(shift ORDER BY round(abs(shift), 12) DESC, code NULLS FIRST) AS share_change
FROM shifts WHERE shift IS NOT NULL
GROUP BY ALL
