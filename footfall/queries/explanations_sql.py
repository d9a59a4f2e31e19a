"""Scoring and component importance queries for the stored tree models, in DuckDB SQL."""

# CTEs ending in `tree_scores`, for use in a `WITH RECURSIVE` clause.
TREE_SCORES = """
nodes AS (
    SELECT *, threshold + component + left_id + right_id IS NOT NULL AS is_split,
        coalesce(leaf_value, sum(leaf_value * cover) OVER tree / sum(cover + 0 * leaf_value) OVER tree, 0) AS output
    FROM tree_nodes WINDOW tree AS (PARTITION BY tree_id)),
roots AS (
    SELECT node_id FROM tree_nodes
    ANTI JOIN (SELECT unnest([left_id, right_id]) AS node_id FROM tree_nodes) USING (node_id)
    QUALIFY row_number() OVER (PARTITION BY tree_id ORDER BY cover DESC, node_id) = 1),
walk AS (
    SELECT visitorid, components, node_id FROM visitor_vectors, roots
    UNION ALL
    SELECT visitorid, components, if(components[component] <= threshold, left_id, right_id)
    FROM walk JOIN nodes USING (node_id) WHERE is_split),
tree_scores AS (
    SELECT model, visitorid, if(model = 'forest', avg(output), 1 / (1 + exp(-sum(output)))) AS prob
    FROM walk JOIN nodes USING (node_id) WHERE NOT is_split GROUP BY model, visitorid)"""

SCORE_USERS = f"""
WITH RECURSIVE {TREE_SCORES}
SELECT model, visitorid, purchased AS label, prob, (prob > 0.5)::INT AS pred
FROM tree_scores JOIN visitor_vectors USING (visitorid)"""

COMPONENT_IMPORTANCE = """
WITH gains AS (
    SELECT s.tree_id, s.component, s.cover * s.impurity - l.cover * l.impurity - r.cover * r.impurity AS gain
    FROM tree_nodes s JOIN tree_nodes l ON l.node_id = s.left_id JOIN tree_nodes r ON r.node_id = s.right_id
    WHERE s.model = 'forest' AND s.component IS NOT NULL),
trees AS (SELECT tree_id, sum(gain) AS total FROM gains GROUP BY tree_id HAVING total > 0),
shares AS (
    SELECT component, sum(gain / total) / (SELECT count(*) FROM trees) AS share
    FROM gains JOIN trees USING (tree_id) GROUP BY component)
SELECT component::INT AS component, coalesce(share, 0) AS importance,
    row_number() OVER (ORDER BY coalesce(share, 0) DESC, component)::INT AS position
FROM range(1, 9) numbers (component) LEFT JOIN shares USING (component)"""
