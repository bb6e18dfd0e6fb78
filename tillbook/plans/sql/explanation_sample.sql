SELECT store_id, date,
       row_number() OVER (
           ORDER BY md5(store_id || ':' || strftime(date, '%Y-%m-%d') || ':42'), store_id, date
       )::INT AS draw,
       revenue::DOUBLE AS revenue, cogs::DOUBLE AS cogs
FROM daily_sales
QUALIFY draw <= 1000
