SELECT DISTINCT doc_id, content_type
FROM uploads
WHERE content_type IN ('application/pdf', 'image/png', 'image/jpeg', 'image/jpg')
