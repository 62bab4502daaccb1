SELECT count(*)::BIGINT AS n,
       CASE WHEN var_pop(quantity) > 0 AND var_pop(net_value_dkk) > 0
            THEN regr_sxy(net_value_dkk, quantity) / sqrt(regr_sxx(net_value_dkk, quantity) * regr_syy(net_value_dkk, quantity)) END AS pearson
FROM order_lines WHERE quantity IS NOT NULL AND net_value_dkk IS NOT NULL
