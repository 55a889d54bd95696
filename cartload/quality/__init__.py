"""Data quality audits for incoming deliveries and stored tables."""
