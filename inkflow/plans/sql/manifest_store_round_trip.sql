-- Every manifest row, read back from the date-partitioned store.
SELECT id, owner_id, document_name, created, updated, original_filename, s3_id, dataloader FROM manifests
