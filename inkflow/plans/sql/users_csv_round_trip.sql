-- The latest CSV snapshot read back as text, empty text as null.
SELECT nullif(id, '') AS id, nullif(full_name, '') AS full_name, nullif(email, '') AS email,
  nullif(status, '') AS status, nullif(last_login, '') AS last_login,
  nullif(access_rights, '') AS access_rights, nullif(banned, '') AS banned, nullif(ip, '') AS ip,
  nullif(application, '') AS application, nullif(created_at, '') AS created_at,
  nullif(subscription_status, '') AS subscription_status, nullif(subscription_type, '') AS subscription_type,
  nullif(last_login_datetime, '') AS last_login_datetime, nullif(created_at_datetime, '') AS created_at_datetime,
  nullif(toExport, '') AS toExport, nullif(locale, '') AS locale, nullif(dataloader, '') AS dataloader
FROM user_csv WHERE dataloader = (SELECT max(dataloader) FROM user_csv)
