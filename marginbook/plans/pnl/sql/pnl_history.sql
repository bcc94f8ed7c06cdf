SELECT * FROM statement WHERE period BETWEEN 202309 AND 202608 AND amount <> 0
