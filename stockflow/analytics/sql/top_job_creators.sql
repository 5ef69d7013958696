-- uses: counted_movements
WITH balances AS (
    SELECT id_municipio // 10000 - (id_municipio % 10000 < 0)::INT AS state, ano_mes // 100 AS ano,
           id_municipio, sum(admitido + demitido)::BIGINT AS saldo
    FROM counted_movements WHERE id_municipio IS NOT NULL
    GROUP BY ALL
),
ranked AS (
    SELECT *, 'top' AS side,
           row_number() OVER (PARTITION BY state, ano ORDER BY saldo DESC, id_municipio) AS place
    FROM balances
    UNION ALL
    SELECT *, 'bottom', row_number() OVER (PARTITION BY state, ano ORDER BY saldo, id_municipio)
    FROM balances
)
SELECT state, ano, side, place::INT AS position, id_municipio, saldo FROM ranked WHERE place <= 5
