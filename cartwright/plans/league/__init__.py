"""League standings, records and ratings. Redelivered matches keep their first result."""
