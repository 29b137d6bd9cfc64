"""Air quality: polled readings, their star schema, audits, reports and models."""
