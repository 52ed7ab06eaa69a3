"""DuckDB SQL for the exactly reproducible job in ``modelling``, run against views named after the input tables."""

CLASS_WEIGHTS = """
SELECT sentiment, count(*) AS review_count,
       (SELECT count(*) / count(DISTINCT sentiment) FROM review_predictions) / count(*) AS class_weight
FROM review_predictions GROUP BY sentiment
"""
