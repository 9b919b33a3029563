"""Forecasting, ranking and clustering models trained on invoices to support the rules."""
