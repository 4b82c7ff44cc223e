"""Statistical and ML models of contacts, applications, candidates and queries."""
