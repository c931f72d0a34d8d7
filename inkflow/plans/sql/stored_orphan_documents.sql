-- Stored documents whose non-null owner is in no user row.
SELECT id, owner_id, updated FROM document_dim
WHERE owner_id IS NOT NULL AND owner_id NOT IN (SELECT id FROM user_dim)
