"""Fitted models: scaling, clustering, purchase prediction, forecasts and recommendations."""
