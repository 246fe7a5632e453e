"""Business reports on sales, shipping, returns, customers and products."""
