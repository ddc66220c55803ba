-- Each dated offer under the names of its month, its year and all time.
SELECT *, unnest([strftime(offer_date, '%Y-%m'), year::TEXT, 'ALL']) AS period_name FROM {{dated_offers}}
