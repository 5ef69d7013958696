-- uses: signed_movements
SELECT ano_mes, id_municipio, sum(admitido)::BIGINT AS admitido, sum(demitido)::BIGINT AS demitido,
       sum(admitido + demitido)::BIGINT AS saldo, max(release_month) AS last_release
FROM signed_movements WHERE has_valid_month AND grau_instrucao <> 80
GROUP BY ALL
