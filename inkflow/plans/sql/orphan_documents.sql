-- Manifest rows whose non-null owner is not a known user.
SELECT DISTINCT dataloader, id, owner_id FROM manifests
WHERE owner_id IS NOT NULL AND owner_id NOT IN (SELECT id FROM user_dim)
