WITH named AS (
    SELECT doc_id, path, content_type, count(*) AS deliveries,
           CASE WHEN regexp_matches(path, '\.[^./]*$') THEN lower(regexp_extract(path, '[^./]*$')) END AS extension
    FROM uploads
    GROUP BY doc_id, path, content_type
), judged AS (
    SELECT *, CASE
        WHEN coalesce(path, '') = '' THEN 'missing_path'
        WHEN coalesce(content_type, '') NOT IN ('application/pdf', 'image/png', 'image/jpeg', 'image/jpg')
            THEN 'bad_content_type'
        WHEN coalesce(extension, '') NOT IN ('pdf', 'png', 'jpg', 'jpeg') THEN 'unknown_type'
    END AS reason
    FROM named
)
SELECT doc_id, deliveries, extension,
       CASE WHEN reason IS NULL THEN if(extension = 'pdf', 'pdf', 'img') END AS mode, reason
FROM judged
