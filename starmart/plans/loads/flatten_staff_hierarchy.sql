WITH RECURSIVE chains AS (
    SELECT staff_id, if(manager_id IS NULL, 'ok', 'orphan') AS chain_status, staff_id AS top_id,
           0 AS depth, staff_id::TEXT AS staff_path
    FROM staff
    WHERE manager_id IS NULL OR manager_id NOT IN (SELECT staff_id FROM staff)
    UNION ALL
    SELECT s.staff_id, chain_status, top_id, depth + 1, staff_path || '|' || s.staff_id
    FROM staff s JOIN chains c ON s.manager_id = c.staff_id
)
SELECT staff_id, coalesce(chain_status, 'cycle') AS chain_status, top_id, depth, staff_path,
       (SELECT count(*) FROM staff r WHERE r.manager_id = s.staff_id AND r.staff_id <> s.staff_id)
           AS direct_reports
FROM staff s LEFT JOIN chains USING (staff_id)
