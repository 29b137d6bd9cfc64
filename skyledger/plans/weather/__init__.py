"""Weather: the hourly archive, its star schema, audits, reports and models."""
