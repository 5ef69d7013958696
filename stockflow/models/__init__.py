"""Statistical models for unobserved quantities: fitted effects, imputations and forecasts."""
