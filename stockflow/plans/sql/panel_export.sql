-- uses: stock_panel_national
SELECT ano, 'Estoque_2021_a_2024_acesso_15-12-2024' AS dataset, count(*) AS row_count,
       count(*) - count(estoque_lag_12) AS null_lags,
       sum(admitido)::BIGINT AS admitido, sum(demitido)::BIGINT AS demitido,
       sum(if(mes = last_mes, estoque, 0))::BIGINT AS closing_stock
FROM (SELECT *, max(mes) OVER (PARTITION BY ano) AS last_mes FROM stock_panel_national)
GROUP BY ano
