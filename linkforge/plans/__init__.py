"""End-to-end plans: shorten and resolve compositions and the table jobs."""
