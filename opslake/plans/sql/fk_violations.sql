SELECT entity, column_name, parent_id AS missing_id, parent AS parent_entity, count(*) AS child_rows,
    min(id) AS first_child_id
FROM dangling_links SEMI JOIN all_current USING (entity, id, batch_id)
GROUP BY ALL
