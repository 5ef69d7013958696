-- Every movement with its label and its contribution to hires and separations.
SELECT *,
       ano_mes BETWEEN 100001 AND 999912 AND ano_mes % 100 BETWEEN 1 AND 12 AS has_valid_month,
       CASE WHEN saldo_movimentacao = 1 THEN 'Admitido'
            WHEN saldo_movimentacao <> 1 THEN 'Demitido' END AS movimentacao,
       if(feed = 'exc', -1, 1)::BIGINT AS weight,
       if(saldo_movimentacao = 1, weight, 0) AS admitido,
       if(saldo_movimentacao <> 1, weight * saldo_movimentacao, 0) AS demitido
FROM movements
