-- Each date's offers, verdict and fact totals.
WITH built AS {{refreshed_backlog}}
FROM {{date_totals}}
