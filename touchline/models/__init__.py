"""Outcome models: fitting, posterior sampling and forecasting."""
