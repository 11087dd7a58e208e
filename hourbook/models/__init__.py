"""Forecasting, recommendation and planning models built with MLlib or plain aggregations."""
