-- Groups of documents whose texts are equal without white space; the longest original stays.
with texts as (
    select doc_id,
           length(coalesce(text, '')) as size,
           regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', '', 'g') as body
    from documents
)
select doc_id,
       first_value(doc_id) over best as keep_id,
       count(*) over (partition by body) as group_size,
       doc_id = first_value(doc_id) over best as kept,
       sha256(body) as text_sha256
from texts
window best as (partition by body order by size desc, doc_id)
