SELECT doc_id, page_no, text_pos,
       regexp_replace(fragment[:strpos(fragment, ':') - 1], '^[{space}]+|[{space}]+$', '', 'g') AS field,
       regexp_replace(fragment[strpos(fragment, ':') + 1:], '^[{space}]+|[{space}]+$', '', 'g') AS field_value
FROM non_table_text
WHERE contains(fragment, ':')
