"""Business reports on the stored products, orders and order lines."""
