"""Small statistical models, fitted by distributed aggregation."""
