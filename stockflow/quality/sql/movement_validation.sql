-- uses: waged_movements
WITH judged AS (
    SELECT feed, release_month,
           (has_valid_month AND ano_mes <= release_month) IS NOT TRUE AS bad_month,
           (saldo_movimentacao IN (1, -1)) IS NOT TRUE AS bad_sign,
           (id_municipio BETWEEN 100000 AND 999999 AND id_municipio // 10000 = sigla_uf)
               IS NOT TRUE AS bad_place,
           (grau_instrucao BETWEEN 1 AND 11 OR grau_instrucao IN (80, 99))
               IS NOT TRUE AS bad_education,
           (raca BETWEEN 1 AND 6 OR raca = 9) IS NOT TRUE AS bad_race,
           (sexo IN (1, 3, 9)) IS NOT TRUE AS bad_sex,
           (wage > 0) IS NOT TRUE AS bad_wage,
           bad_month OR bad_sign OR bad_place OR bad_education OR bad_race OR bad_sex OR bad_wage
               AS bad_any
    FROM waged_movements
)
SELECT feed, release_month, substr(flag, 5) AS rule, count(*) AS records,
       count(*) FILTER (is_broken) AS violations
FROM (UNPIVOT judged ON COLUMNS('^bad_') INTO NAME flag VALUE is_broken)
GROUP BY ALL
