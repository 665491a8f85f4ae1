"""Reading the raw extracts and writing model and indicator tables."""
