"""Jobs that turn raw rows into a star schema: cleaning, modelling, merging and loading."""
