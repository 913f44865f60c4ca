"""Credit feature engineering: one row per application, built from the application table and six history tables."""
