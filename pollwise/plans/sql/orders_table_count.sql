SELECT count(*) AS c FROM orders
