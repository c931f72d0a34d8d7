-- Per user: documents owned and first/last signing time.
SELECT u.id, u.status, u.subscription_type, count(d.id) AS documents,
       min(d.updated) AS first_updated, max(d.updated) AS last_updated
FROM user_dim u LEFT JOIN document_dim d ON d.owner_id = u.id
GROUP BY u.id, u.status, u.subscription_type
