SELECT DISTINCT doc_id, path, 'missing_path' AS reason FROM uploads WHERE coalesce(path, '') = ''
