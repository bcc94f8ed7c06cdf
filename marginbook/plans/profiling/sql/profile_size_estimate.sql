SELECT merchants, measures, merchants * measures AS max_rows
FROM (SELECT count(DISTINCT merchant) AS merchants FROM detail WHERE period = 202608 AND source IS DISTINCT FROM 'SUB'),
    (SELECT count(*) AS measures FROM detail_columns)
