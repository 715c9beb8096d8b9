"""Models trained on abandoned carts. Predictive models train only on data before a cutoff."""
