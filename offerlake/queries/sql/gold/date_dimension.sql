-- Every day of the offers' years and the year after.
SELECT strftime(d, '%Y%m%d')::INT AS d_date_id, d::DATE AS date_actual, day(d)::INT AS day, month(d)::INT AS month,
       ['Styczeń', 'Luty', 'Marzec', 'Kwiecień', 'Maj', 'Czerwiec', 'Lipiec', 'Sierpień', 'Wrzesień',
        'Październik', 'Listopad', 'Grudzień'][month(d)] AS month_name,
       quarter(d)::INT AS quarter, year(d)::INT AS year, week(d)::INT AS week,
       isodow(d)::INT AS day_of_week, isodow(d) > 5 AS is_weekend
FROM (SELECT unnest(range(make_date(min(year), 1, 1), make_date(max(year) + 2, 1, 1), INTERVAL 1 DAY)) AS d
      FROM {{dated_offers}})
