-- Stored documents per signing month and owner subscription type.
SELECT strftime(d.updated, '%Y-%m') AS month, u.subscription_type,
       count(*) AS documents, count(DISTINCT d.owner_id) AS owners
FROM document_dim d LEFT JOIN user_dim u ON d.owner_id = u.id
WHERE d.updated IS NOT NULL
GROUP BY 1, 2
