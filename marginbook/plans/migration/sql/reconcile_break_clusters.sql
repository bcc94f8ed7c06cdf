WITH RECURSIVE owners AS (
    SELECT DISTINCT side, terminal, merchant FROM terminal_rows WHERE period = 202608
),
links AS (
    SELECT DISTINCT a.merchant AS a, b.merchant AS b FROM owners AS a JOIN owners AS b USING (terminal)
    WHERE a.side <> b.side AND a.merchant <> b.merchant
),
reached(merchant, origin) AS (
    SELECT a, a FROM links
    UNION
    SELECT b, origin FROM reached JOIN links ON a = merchant WHERE origin < b
),
volumes AS (
    SELECT merchant, sum(difference) AS gap FROM merchant_pairs WHERE period = 202608 AND measure = 'volume'
    GROUP BY merchant
)
SELECT merchant, cluster_id, count(*) OVER cluster AS cluster_merchants, gap AS difference,
    sum(gap) OVER cluster AS cluster_difference, abs(sum(gap) OVER cluster) <= 0.01 AS explained
FROM (SELECT merchant, min(origin) AS cluster_id FROM reached GROUP BY merchant) JOIN volumes USING (merchant)
WINDOW cluster AS (PARTITION BY cluster_id)
