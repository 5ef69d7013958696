-- uses: monthly_flows, census_baseline, calendar
WITH sparse AS (
    SELECT * FROM monthly_flows
    UNION ALL BY NAME
    SELECT * RENAME (estoque AS saldo), 12 AS mes FROM census_baseline
),
blanks AS (
    SELECT * EXCLUDE (ano_mes)
    FROM (SELECT DISTINCT id_municipio, grau_instrucao, raca, sexo FROM sparse), calendar
    WHERE ano_mes BETWEEN 202112 AND 202410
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
