-- Manifest dates present, with their row counts.
SELECT dataloader, count(*) AS rows FROM manifests GROUP BY 1
