"""The governance model composed from the operators: histories, silver, gold, forecast,
measures, reports, diagnostics and checks."""
