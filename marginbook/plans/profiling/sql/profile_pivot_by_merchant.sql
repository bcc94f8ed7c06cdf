SELECT measure,
    sum(CASE WHEN merchant = 700000001 THEN amount ELSE 0 END) AS m_700000001,
    sum(CASE WHEN merchant = 700001001 THEN amount ELSE 0 END) AS m_700001001,
    sum(CASE WHEN merchant = 700001002 THEN amount ELSE 0 END) AS m_700001002,
    sum(CASE WHEN merchant = 700001003 THEN amount ELSE 0 END) AS m_700001003
FROM detail_profile WHERE period = 202608 AND merchant IN (700000001, 700001001, 700001002, 700001003)
GROUP BY measure
