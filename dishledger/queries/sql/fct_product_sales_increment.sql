SELECT * FROM load_fct_product_sales__run2
