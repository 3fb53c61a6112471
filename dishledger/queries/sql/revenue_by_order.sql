SELECT order_key, sum(total_sum)::DECIMAL(24, 2) AS revenue
FROM fct_product_sales GROUP BY order_key
