-- DuckDB maps case one character to one, so it differs on the few letters that expand, such as ß.
SELECT id, upper(name) AS upper_name, lower(email) AS lower_email,
       coalesce(name, '') || ' ' || coalesce(last_name, '') AS full_name
FROM app_users
