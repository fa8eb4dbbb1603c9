SELECT * FROM orders_analytics
