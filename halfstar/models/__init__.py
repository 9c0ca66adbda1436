"""Rating models, including tuning, evaluation and recommendation generation."""
