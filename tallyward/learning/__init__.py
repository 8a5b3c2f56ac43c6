"""Models trained on claim and payment history: risk scores, expected payments, forecasts and peer groups."""
