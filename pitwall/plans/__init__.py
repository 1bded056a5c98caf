"""Race-entry plans, features, models and scoring jobs."""
