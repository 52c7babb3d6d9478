-- Distinct members listed on the reporting day and not being deactivated.
with p as (select max("date") as as_of from member_snapshot)
select 'B0_Active members (current)' as "Metrics", cast(count(distinct customer_id) as double) as num
from member_snapshot, p
where "date" = p.as_of and type is not null and type <> 'deactive'
