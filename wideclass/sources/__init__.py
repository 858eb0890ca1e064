"""Reading, validating and cleaning the raw exports."""
