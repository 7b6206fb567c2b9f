-- uses: daily_returns
SELECT ticker, full_date, volume,
       avg(volume) OVER (PARTITION BY ticker ORDER BY full_date ROWS BETWEEN 21 PRECEDING AND 1 PRECEDING)
           AS avg_volume_21,
       volume / nullif(avg_volume_21, 0) AS relative_volume,
       volume / nullif(sum(volume) OVER (PARTITION BY sector, full_date), 0) AS sector_share
FROM daily_returns
