SELECT period, source, line_code,
    sum(CASE WHEN list_has_any(tags, skip_if) THEN 0 ELSE coefficient * value END) AS let_in,
    sum(CASE WHEN list_has_any(tags, skip_if) THEN coefficient * value ELSE 0 END) AS kept_out
FROM (FROM entries UNION ALL SELECT *, '*', 1 FROM detail) JOIN account_terms USING (measure)
WHERE period BETWEEN greatest(202309, first_period) AND least(202608, last_period)
    AND len(skip_if) > 0 AND NOT starts_with(measure, 'rev_basket_')
    AND (len(only_if) = 0 OR list_has_any(tags, only_if))
GROUP BY ALL HAVING kept_out <> 0
