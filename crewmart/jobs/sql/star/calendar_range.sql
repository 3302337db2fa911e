SELECT * FROM {{dim_date}} WHERE date_key BETWEEN 20250101 AND 20250107
