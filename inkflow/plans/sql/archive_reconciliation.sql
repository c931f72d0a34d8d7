-- Documents without a usable object, and objects without a document.
SELECT CASE WHEN o.s3_id IS NULL THEN 'missing' ELSE 'empty' END AS kind, d.id, d.s3_id, o.size
FROM document_dim d LEFT JOIN archive_objects o ON d.s3_id = o.s3_id
WHERE o.s3_id IS NULL OR o.size = 0
UNION ALL
SELECT 'unreferenced', NULL, o.s3_id, o.size FROM archive_objects o
WHERE NOT EXISTS (SELECT 1 FROM document_dim d WHERE d.s3_id = o.s3_id)
  AND o.stored_at <= (SELECT max(added) FROM document_dim)
