-- Stored documents whose owner is banned or inactive.
SELECT d.id, d.owner_id, u.status, u.banned, d.updated
FROM document_dim d JOIN user_dim u ON d.owner_id = u.id
WHERE u.banned = 'True' OR u.status = 'inactive'
