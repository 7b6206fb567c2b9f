-- uses: daily_returns, index_members
SELECT index_source, full_date, count(*) AS members, avg(daily_return) AS equal_return,
       coalesce(sum(weight) FILTER (weight > 0), 0) AS covered_weight,
       sum(weight * daily_return) FILTER (weight > 0) / nullif(covered_weight, 0) AS weighted_return
FROM daily_returns JOIN index_members USING (ticker)
WHERE daily_return IS NOT NULL
GROUP BY index_source, full_date
