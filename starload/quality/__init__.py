"""Data quality jobs that audit dropped rows, detect errors in earlier loads and propose repairs."""
