SELECT period, source, line_code, sum(amount * (coefficient > 0)::INT) AS gross,
    -sum(amount * (coefficient < 0)::INT) AS deductions, gross - deductions AS net
FROM postings JOIN (SELECT term_id, coefficient FROM account_terms) USING (term_id)
WHERE period BETWEEN 202309 AND 202608 AND line_code IN (SELECT line_code FROM account_terms WHERE coefficient < 0)
GROUP BY 1, 2, 3
