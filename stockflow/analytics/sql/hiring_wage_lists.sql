-- All wages, in cents, of each group whose quantiles are estimated.
-- uses: paid_hires
SELECT if(grouping(secao), 'all', 'section') AS level, ano, secao,
       list((wage * 100)::BIGINT) AS cents
FROM paid_hires
GROUP BY ano, ROLLUP (secao)
