SELECT seller, sales, rank() OVER (ORDER BY sales DESC NULLS FIRST) AS rank
FROM seller_sales
