"""Reference SQL (DuckDB dialect) for listing and routing drop-folder files held in ``xml_files``."""

XML_FILE_MANIFEST_SQL = """
SELECT path, regexp_extract(path, '^(inbox/[^/]+)/([^/]+)$', 1) AS folder,
       regexp_extract(path, '^(inbox/[^/]+)/([^/]+)$', 2) AS name, size, modified_at
FROM xml_files
WHERE regexp_full_match(path, 'inbox/[^/]+/[^/]+') AND ends_with(regexp_extract(path, '[^/]+$', 0), '.xml')
"""

ROUTE_FILES_SQL = f"""
SELECT path, CASE WHEN contains(name, 'Reps') THEN 'reps' WHEN contains(name, 'SalesTxn') THEN 'txns' ELSE 'skip' END AS kind
FROM ({XML_FILE_MANIFEST_SQL})
"""
