-- Ids of the latest manifest date that the document table lacks.
SELECT DISTINCT id FROM manifests
WHERE dataloader = (SELECT max(dataloader) FROM manifests)
  AND id NOT IN (SELECT id FROM document_dim)
