"""Web traffic: visits, latency, log delivery and load tests."""
