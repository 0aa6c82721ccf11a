"""SQL (DuckDB dialect) stating what the contact-list jobs return."""

CONTACT_DIRECTORY_SQL = """
WITH names AS (SELECT name FROM contact_emails UNION SELECT name FROM contact_phones)
SELECT n.name,
    coalesce((SELECT list(email ORDER BY email) FROM contact_emails e
              WHERE e.name IS NOT DISTINCT FROM n.name AND email IS NOT NULL), []) AS emails,
    coalesce((SELECT list(phone ORDER BY phone) FROM contact_phones p
              WHERE p.name IS NOT DISTINCT FROM n.name AND phone IS NOT NULL), []) AS phones
FROM names n
"""

CONTACT_DIRECTORY_WITH_STAFF_SQL = """
WITH staff AS (
    SELECT first_name || ' ' || last_name AS name, email FROM staff_file_a WHERE first_name IS NOT NULL AND last_name IS NOT NULL
    UNION ALL
    SELECT first_name || ' ' || last_name AS name, email FROM staff_file_b WHERE first_name IS NOT NULL AND last_name IS NOT NULL
), names AS (
    SELECT name FROM contact_emails UNION SELECT name FROM contact_phones UNION SELECT name FROM staff
)
SELECT n.name,
    coalesce((SELECT list(email ORDER BY email) FROM contact_emails e
              WHERE e.name IS NOT DISTINCT FROM n.name AND email IS NOT NULL), []) AS emails,
    coalesce((SELECT list(phone ORDER BY phone) FROM contact_phones p
              WHERE p.name IS NOT DISTINCT FROM n.name AND phone IS NOT NULL), []) AS phones,
    coalesce((SELECT list(email ORDER BY email) FROM staff s
              WHERE s.name IS NOT DISTINCT FROM n.name AND email IS NOT NULL), []) AS staff_emails
FROM names n
"""

CONTACTS_MISSING_PHONE_SQL = """
SELECT name, count(email) AS emails FROM contact_emails e
WHERE name IS NOT NULL AND NOT EXISTS (SELECT 1 FROM contact_phones p WHERE p.name = e.name)
GROUP BY name
"""
