-- uses: counted_movements, recoded_links, subclass_sections, calendar
WITH sparse AS (
    SELECT ano_mes // 100 AS ano, ano_mes % 100 AS mes, id_municipio, secao,
           admitido, demitido, admitido + demitido AS saldo
    FROM counted_movements
    UNION ALL BY NAME
    SELECT ano, 12 AS mes, id_municipio, secao, 1 AS saldo
    FROM recoded_links LEFT JOIN subclass_sections USING (cnae_2_subclasse)
    WHERE ano = 2021 AND vinculo_ativo_3112 = '1'
),
blanks AS (
    SELECT * EXCLUDE (ano_mes)
    FROM (SELECT DISTINCT id_municipio, secao FROM sparse), calendar
    WHERE ano_mes BETWEEN 202112 AND 202410
),
dense AS (
    SELECT ano, mes, id_municipio, secao,
           coalesce(sum(admitido), 0)::BIGINT AS admitido,
           coalesce(sum(demitido), 0)::BIGINT AS demitido,
           coalesce(sum(saldo), 0)::BIGINT AS saldo
    FROM (FROM sparse UNION ALL BY NAME FROM blanks)
    GROUP BY ALL
),
stocks AS (
    SELECT *, (sum(saldo) OVER (PARTITION BY id_municipio, secao
                                ORDER BY ano, mes))::BIGINT AS estoque
    FROM dense
)
SELECT *, lag(estoque, 12) OVER (PARTITION BY id_municipio, secao
                                 ORDER BY ano, mes) AS estoque_lag_12
FROM stocks
