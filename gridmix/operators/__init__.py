"""DataFrame operators: intensity, profiles, documents, supply history and forecasts."""
