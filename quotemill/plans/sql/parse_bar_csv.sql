-- uses: parsed_bars
SELECT * EXCLUDE (source, collected_at) FROM parsed_bars WHERE source = 'bar_csv'
