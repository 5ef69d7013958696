-- The observed series that are seasonally adjusted.
-- uses: industry_stock_panel
SELECT id_municipio, secao, unnest(['hires', 'separations']) AS series, ano, mes,
       unnest([admitido, -demitido]) AS observed
FROM industry_stock_panel WHERE ano > 2021
