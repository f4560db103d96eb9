"""Statistical and predictive models trained on sales data."""
