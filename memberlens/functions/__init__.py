"""Column helpers: local dates, week keys and the business vocabulary."""
