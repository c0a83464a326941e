"""Reading the raw extracts and writing the job targets."""
