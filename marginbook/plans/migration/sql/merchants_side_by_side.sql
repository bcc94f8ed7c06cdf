SELECT * EXCLUDE (paired, status) FROM merchant_pairs WHERE period = 202608 AND (left_value <> 0 OR right_value <> 0)
