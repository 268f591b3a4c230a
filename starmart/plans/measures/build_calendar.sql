WITH dates AS (SELECT unnest([order_date, required_date, shipped_date]) AS day FROM shop_orders),
days AS (
    SELECT unnest(generate_series(make_date(year(min(day)), 1, 1),
                                  make_date(year(max(day)), 12, 31),
                                  INTERVAL 1 DAY))::DATE AS day
    FROM dates
)
SELECT strftime(day, '%Y%m%d')::INT AS date_key, day AS calendar_date,
       year(day)::INT AS calendar_year, quarter(day)::INT AS quarter_no,
       month(day)::INT AS month_no, monthname(day) AS month_name, dayofmonth(day)::INT AS day_no,
       isoyear(day)::INT AS iso_year, week(day)::INT AS iso_week, isodow(day)::INT AS iso_weekday,
       isodow(day) >= 6 AS is_weekend
FROM days
