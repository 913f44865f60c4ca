"""Text corpus preparation for language-model training: extraction, filtering, deduplication, redaction and mixing.

The operators share these conventions:

- They take a DataFrame and the names of their input columns. Those that score or flag documents return every
  input row, including duplicates, with result columns added.
- Other columns pass through unchanged, unless a result column of the same name (case-insensitive) overwrites them.
- Null text is treated as an empty string. IDs may be duplicated or null.
- Intermediate tables are written to ``spark.checkpoint.dir``, so results survive executor loss.
"""
