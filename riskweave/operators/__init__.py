"""Table operators: joins, aggregations, cleaning, sampling, evaluation and drift statistics."""
