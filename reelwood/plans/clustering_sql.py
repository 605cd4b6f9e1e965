"""Reference SQL (DuckDB) for the jobs that apply stored k-means models."""

from reelwood.plans.inputs_sql import POINTS, nearest, squared_distances

_ASSIGNED_POINTS = f"""
    SELECT *, {nearest("distances")} AS center_no FROM (
        SELECT line_id, model_id, point, {squared_distances("point", "centers")} AS distances
        FROM ({POINTS}) JOIN model_catalog ON len(point) = width WHERE kind = 'kmeans'
    )
"""

KMEANS_ASSIGNMENTS = f"""
    SELECT line_id, model_id, center_no, distances[center_no + 1] AS squared_distance FROM ({_ASSIGNED_POINTS})
"""

KMEANS_CLUSTER_REPORT = f"""
    SELECT model_id, center_no, count(line_id) AS points, coalesce(sum(distances[center_no + 1]), 0) AS cost,
           coalesce(avg(point[1]), center[1]) AS x,
           coalesce(avg(point[2]), center[2]) AS y,
           coalesce(avg(point[3]), center[3]) AS z
    FROM (
        SELECT model_id, unnest(range(len(centers)))::INTEGER AS center_no, unnest(centers) AS center
        FROM model_catalog WHERE kind = 'kmeans' AND width = 3
    ) LEFT JOIN ({_ASSIGNED_POINTS}) USING (model_id, center_no)
    GROUP BY model_id, center_no, center
"""
