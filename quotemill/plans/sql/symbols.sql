-- uses: roster_listings
-- The symbol dimension without its hashed key.
SELECT ticker, min(company_name) AS company_name, min(sector) AS sector, min(coalesce(market, 'US')) AS market
FROM roster_listings
GROUP BY ticker
