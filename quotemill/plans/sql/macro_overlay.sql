-- uses: daily_returns, indicator_forward_fill
SELECT ticker, full_date, price, daily_return, rate.value AS policy_rate, basket.value AS price_level
FROM daily_returns
LEFT JOIN (FROM indicator_forward_fill WHERE indicator_code = 'POLRATE') AS rate USING (full_date)
LEFT JOIN (FROM indicator_forward_fill WHERE indicator_code = 'CONSPRICE') AS basket USING (full_date)
WHERE isodow(full_date) <= 5
