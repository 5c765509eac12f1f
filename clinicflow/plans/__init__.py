"""Hospital plans: reports, views, summaries, analytics, changes and models."""
