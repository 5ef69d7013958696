-- uses: counted_movements, recoded_links, calendar
WITH sparse AS (
    SELECT id_municipio, ano_mes,
           if(saldo_movimentacao = 1, weight * wage, 0) AS hired,
           if(saldo_movimentacao <> 1, weight * wage, 0) AS separated
    FROM counted_movements
    UNION ALL BY NAME
    SELECT id_municipio, 202112 AS ano_mes,
           if(isfinite(valor_remuneracao_media), greatest(valor_remuneracao_media, 0), 0) AS pay
    FROM recoded_links WHERE ano = 2021 AND vinculo_ativo_3112 = '1'
),
blanks AS (
    SELECT id_municipio, ano_mes
    FROM (SELECT DISTINCT id_municipio FROM sparse), calendar WHERE ano_mes <= 202410
),
dense AS (
    SELECT ano_mes // 100 AS ano, ano_mes % 100 AS mes, id_municipio,
           coalesce(sum(hired), 0)::DECIMAL(28, 2) AS hired_wages,
           coalesce(sum(separated), 0)::DECIMAL(28, 2) AS separated_wages,
           coalesce(sum(pay), 0) AS pay
    FROM (FROM sparse UNION ALL BY NAME FROM blanks)
    GROUP BY ALL
)
SELECT * EXCLUDE (pay),
       sum(pay) OVER series + sum(hired_wages - separated_wages) OVER series AS wage_bill
FROM dense
WINDOW series AS (PARTITION BY id_municipio ORDER BY ano, mes)
