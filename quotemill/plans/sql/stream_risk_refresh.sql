-- uses: mart_risk
SELECT * EXCLUDE (company_name, sector) FROM mart_risk
