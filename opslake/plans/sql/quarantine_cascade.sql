WITH RECURSIVE links AS MATERIALIZED (SELECT * FROM all_links SEMI JOIN all_clean USING (entity, id, batch_id)),
rejections (entity, record_id, depth, cause, via_column, place) AS (
    (SELECT entity, id, 0, 'invalid', NULL, 0 FROM all_rows ANTI JOIN all_clean USING (entity, id)
    UNION
    SELECT entity, id, 0, 'orphan', column_name, place
    FROM dangling_links SEMI JOIN all_clean USING (entity, id, batch_id))
    UNION
    SELECT l.entity, l.id, r.depth + 1, 'parent', l.column_name, l.place
    FROM links l JOIN rejections r ON r.entity = l.parent AND r.record_id = l.parent_id
)
SELECT DISTINCT ON (entity, record_id) * EXCLUDE (place) FROM rejections ORDER BY depth, place
