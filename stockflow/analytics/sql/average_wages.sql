-- uses: waged_movements
SELECT id_municipio, ano_mes, sum(admitido)::BIGINT AS hires, -sum(demitido)::BIGINT AS separations,
       if(hires > 0, sum(admitido * wage)::DOUBLE / hires, NULL) AS hire_wage,
       if(separations > 0, sum(-demitido * wage)::DOUBLE / separations, NULL) AS separation_wage,
       if(hire_wage > 0 AND separation_wage > 0, hire_wage / separation_wage, NULL) AS wage_ratio
FROM waged_movements
WHERE has_valid_month AND saldo_movimentacao IN (1, -1) AND wage > 0
GROUP BY id_municipio, ano_mes
