-- uses: stock_panel_national, census_benchmark_gap, calendar
SELECT g.ano, g.mes, g.id_municipio, g.grau_instrucao, g.raca, g.sexo,
       coalesce(p.estoque, 0) AS estoque,
       coalesce(p.estoque, 0) - gap * CASE g.ano WHEN 2021 THEN 0 WHEN 2022 THEN g.mes ELSE 12 END
           / 12 AS benchmarked_stock
FROM (SELECT * FROM census_benchmark_gap, calendar WHERE ano_mes <= 202410) g
LEFT JOIN stock_panel_national p
       ON g.ano IS NOT DISTINCT FROM p.ano
      AND g.mes IS NOT DISTINCT FROM p.mes
      AND g.id_municipio IS NOT DISTINCT FROM p.id_municipio
      AND g.grau_instrucao IS NOT DISTINCT FROM p.grau_instrucao
      AND g.raca IS NOT DISTINCT FROM p.raca
      AND g.sexo IS NOT DISTINCT FROM p.sexo
