SELECT * EXCLUDE (year) FROM ${stream_client_category_sales} WHERE year = 2019
