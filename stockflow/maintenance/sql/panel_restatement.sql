-- uses: stock_panel_national, previous_panel
SELECT n.ano, n.mes, n.id_municipio, n.grau_instrucao, n.raca, n.sexo,
       n.admitido - coalesce(o.admitido, 0) AS admitido_change,
       n.demitido - coalesce(o.demitido, 0) AS demitido_change,
       coalesce(o.estoque, 0) AS old_estoque, n.estoque AS new_estoque, o.ano IS NULL AS new_cell
FROM stock_panel_national n
LEFT JOIN previous_panel o
       ON n.ano IS NOT DISTINCT FROM o.ano
      AND n.mes IS NOT DISTINCT FROM o.mes
      AND n.id_municipio IS NOT DISTINCT FROM o.id_municipio
      AND n.grau_instrucao IS NOT DISTINCT FROM o.grau_instrucao
      AND n.raca IS NOT DISTINCT FROM o.raca
      AND n.sexo IS NOT DISTINCT FROM o.sexo
WHERE n.ano * 100 + n.mes < 202410
  AND (admitido_change <> 0 OR demitido_change <> 0 OR old_estoque <> new_estoque)
