"""Predictive models. Each is trained only on data before a cutoff date, so it can be backtested."""
