"""Teacher and student models: distributed fitting, scoring, saving and loading."""
