"""DuckDB SQL equivalents of the jobs that apply stored linear models."""

from reelwood.plans.inputs_sql import LIBSVM_EXAMPLES

_EXAMPLES = f"SELECT * FROM ({LIBSVM_EXAMPLES}) WHERE dataset = 'regress'"

LINEAR_PREDICTIONS = f"""
    SELECT line_id, model_id, label,
           intercept + coalesce(list_sum(list_transform(ids, lambda id, place: vals[place] * coefficients[id])), 0)
           AS prediction
    FROM ({_EXAMPLES}) AS examples JOIN model_catalog ON examples.width <= model_catalog.width WHERE kind = 'linear'
"""

LINEAR_MODEL_ERROR = f"""
    SELECT model_id, count(line_id) AS examples, (SELECT count(*) FROM ({_EXAMPLES})) - count(line_id) AS too_wide,
           sqrt(avg((prediction - label) ** 2)) AS rmse, avg(abs(prediction - label)) AS mae
    FROM model_catalog LEFT JOIN ({LINEAR_PREDICTIONS}) USING (model_id) WHERE kind = 'linear' GROUP BY model_id
"""
