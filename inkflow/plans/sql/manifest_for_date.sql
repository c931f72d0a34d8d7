-- The latest manifest date's rows, repeats kept.
SELECT id, owner_id, document_name, created, updated, original_filename, s3_id
FROM manifests WHERE dataloader = (SELECT max(dataloader) FROM manifests)
