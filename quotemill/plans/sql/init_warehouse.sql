SELECT *
FROM (VALUES
    ('raw_universe', 'ticker,company_name,sector,market,index_source,weight,source,collected_at',
     (SELECT count(*) FROM raw_universe)),
    ('raw_daily_price', 'symbol,date,open,high,low,close,adj_close,volume,source,collected_at',
     (SELECT count(*) FROM raw_daily_price)),
    ('raw_economic_indicator', 'indicator_code,date,value,source,collected_at',
     (SELECT count(*) FROM raw_economic_indicator)),
    ('execution_log', 'log_id,execution_id,stage,status,record_count,error_message,started_at,ended_at',
     (SELECT count(*) FROM execution_log)),
    ('data_quality_log', 'check_id,execution_id,check_type,target_table,target_field,result,detail,checked_at',
     (SELECT count(*) FROM data_quality_log)),
    ('dim_date', 'date_key,full_date,year,quarter,month,day_of_week,is_trading_day', 0),
    ('dim_symbol', 'symbol_key,ticker,company_name,sector,market', 0),
    ('dim_indicator', 'indicator_key,indicator_code,indicator_name,source,unit', 0),
    ('fact_daily_price',
     'date_key,symbol_key,open_price,high_price,low_price,close_price,adj_close,volume,loaded_at', 0),
    ('fact_economic_indicator', 'date_key,indicator_key,value,loaded_at', 0)
) AS stored (table_name, column_names, row_count)
