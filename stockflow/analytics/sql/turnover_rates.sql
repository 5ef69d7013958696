-- uses: municipal_panel
SELECT id_municipio, ano, count(*)::INT AS months, sum(admitido)::BIGINT AS hires,
       -sum(demitido)::BIGINT AS separations, avg(estoque) AS mean_stock,
       if(mean_stock > 0, hires / mean_stock, NULL) AS hire_rate,
       if(mean_stock > 0, separations / mean_stock, NULL) AS separation_rate,
       least(hire_rate, separation_rate) AS turnover_rate
FROM municipal_panel WHERE ano >= 2022
GROUP BY id_municipio, ano
