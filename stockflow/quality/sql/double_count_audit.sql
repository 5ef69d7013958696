-- uses: monthly_flows, monthly_flows_literal
SELECT ano, mes, id_municipio,
       sum(if(is_literal, 0, admitido))::BIGINT AS admitido,
       sum(if(is_literal, 0, demitido))::BIGINT AS demitido,
       sum(if(is_literal, admitido, 0))::BIGINT AS admitido_literal,
       sum(if(is_literal, demitido, 0))::BIGINT AS demitido_literal,
       sum(if(is_literal, saldo, -saldo))::BIGINT AS saldo_error
FROM (
    SELECT *, false AS is_literal FROM monthly_flows
    UNION ALL
    SELECT *, true FROM monthly_flows_literal
)
GROUP BY ALL
