"""Default-risk models: fitting, tuning, feature elimination and persistence."""
