-- uses: signed_movements, recoded_links, calendar
WITH sparse AS (
    SELECT ano_mes // 100 AS ano, ano_mes % 100 AS mes, id_municipio, grau_instrucao, raca, sexo,
           admitido, demitido, admitido + demitido AS saldo
    FROM signed_movements
    WHERE sigla_uf = 33 AND release_month BETWEEN 202301 AND 202411 AND grau_instrucao <> 80
      AND has_valid_month AND ano_mes BETWEEN 202301 AND 202411
    UNION ALL BY NAME
    SELECT ano, 12 AS mes, id_municipio, grau_instrucao, raca, sexo, 1 AS saldo
    FROM recoded_links WHERE ano = 2022 AND sigla_uf = 'RJ' AND vinculo_ativo_3112 = '1'
),
blanks AS (
    SELECT * EXCLUDE (ano_mes)
    FROM (SELECT DISTINCT id_municipio, grau_instrucao, raca, sexo FROM sparse), calendar
    WHERE ano_mes BETWEEN 202212 AND 202411
),
dense AS (
    SELECT ano, mes, id_municipio, grau_instrucao, raca, sexo,
           coalesce(sum(admitido), 0)::BIGINT AS admitido,
           coalesce(sum(demitido), 0)::BIGINT AS demitido,
           coalesce(sum(saldo), 0)::BIGINT AS saldo
    FROM (FROM sparse UNION ALL BY NAME FROM blanks)
    GROUP BY ALL
),
stocks AS (
    SELECT *, (sum(saldo) OVER (PARTITION BY id_municipio, grau_instrucao, raca, sexo
                                ORDER BY ano, mes))::BIGINT AS estoque
    FROM dense
)
SELECT *, lag(estoque, 12) OVER (PARTITION BY id_municipio, grau_instrucao, raca, sexo
                                 ORDER BY ano, mes) AS estoque_lag_12
FROM stocks
