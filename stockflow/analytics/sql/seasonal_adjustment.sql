-- uses: municipal_panel
WITH trends AS (
    SELECT id_municipio, ano, mes, admitido AS hires,
           sum(admitido) OVER (series ROWS BETWEEN 5 PRECEDING AND 5 FOLLOWING) / 12
               + (lag(admitido, 6) OVER series + lead(admitido, 6) OVER series) / 24 AS trend
    FROM municipal_panel WHERE ano >= 2022
    WINDOW series AS (PARTITION BY id_municipio ORDER BY ano, mes)
),
seasons AS (
    SELECT id_municipio, mes,
           avg(hires - trend) - avg(avg(hires - trend)) OVER (PARTITION BY id_municipio) AS seasonal
    FROM trends
    GROUP BY id_municipio, mes
)
SELECT t.*, seasonal, hires - seasonal AS adjusted
FROM trends t JOIN seasons s ON t.id_municipio IS NOT DISTINCT FROM s.id_municipio AND t.mes = s.mes
