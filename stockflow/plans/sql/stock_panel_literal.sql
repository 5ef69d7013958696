-- uses: monthly_flows_literal, census_baseline
WITH entries AS (
    SELECT *, false AS is_opening FROM monthly_flows_literal
    UNION ALL BY NAME
    SELECT * RENAME (estoque AS saldo), 12 AS mes, 0 AS admitido, 0 AS demitido, true AS is_opening
    FROM census_baseline
),
stocks AS (
    SELECT *, (sum(saldo) OVER series)::BIGINT AS estoque, row_number() OVER series AS place
    FROM entries
    WINDOW series AS (PARTITION BY id_municipio, grau_instrucao, raca, sexo
                      ORDER BY ano NULLS LAST, mes NULLS LAST, is_opening)
)
SELECT * EXCLUDE (is_opening, place),
       lag(estoque, 12) OVER (PARTITION BY id_municipio, grau_instrucao, raca, sexo
                              ORDER BY place) AS estoque_lag_12
FROM stocks
