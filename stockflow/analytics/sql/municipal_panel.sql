-- The national panel added up per municipality.
-- uses: stock_panel_national
SELECT id_municipio, ano, mes, sum(admitido)::BIGINT AS admitido, sum(demitido)::BIGINT AS demitido,
       sum(estoque)::BIGINT AS estoque, sum(estoque_lag_12)::BIGINT AS estoque_lag_12
FROM stock_panel_national
GROUP BY ALL
