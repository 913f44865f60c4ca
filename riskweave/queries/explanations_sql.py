"""DuckDB SQL for the feature importance queries."""

SPLIT_IMPORTANCE = """
    SELECT model_name,
        row_number() OVER (PARTITION BY model_name ORDER BY count(*) DESC, feature)::INT AS importance_rank,
        feature, count(*) AS importance
    FROM model_nodes WHERE NOT is_leaf GROUP BY model_name, feature QUALIFY importance_rank <= 10"""

GAIN_IMPORTANCE = """
    SELECT model_name,
        row_number() OVER (PARTITION BY model_name ORDER BY sum(gain) DESC, feature)::INT AS importance_rank,
        feature, sum(gain) AS importance,
        sum(gain) / nullif(sum(sum(gain)) OVER (PARTITION BY model_name), 0) AS gain_share
    FROM model_nodes WHERE NOT is_leaf GROUP BY model_name, feature QUALIFY importance_rank <= 10"""
