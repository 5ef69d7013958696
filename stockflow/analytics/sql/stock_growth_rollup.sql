-- uses: municipal_panel
WITH municipalities AS (
    SELECT 'municipality' AS level,
           id_municipio // 10000 - (id_municipio % 10000 < 0)::INT AS state, *
    FROM municipal_panel
),
totals AS (
    SELECT level, state, id_municipio, ano, mes,
           sum(admitido)::BIGINT AS admitido, sum(demitido)::BIGINT AS demitido,
           sum(estoque)::BIGINT AS estoque, sum(estoque_lag_12)::BIGINT AS estoque_lag_12
    FROM (
        SELECT * FROM municipalities
        UNION ALL SELECT * REPLACE ('state' AS level, NULL AS id_municipio) FROM municipalities
        UNION ALL
        SELECT * REPLACE ('country' AS level, NULL AS state, NULL AS id_municipio)
        FROM municipalities
    )
    GROUP BY ALL
)
SELECT *, if(estoque_lag_12 > 0, (estoque - estoque_lag_12) / estoque_lag_12, NULL) AS growth
FROM totals
