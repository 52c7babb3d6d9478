-- Continuous membership spells per customer, merging overlapping or adjacent periods.
with r as (
  select customer_id, id,
         cast(timezone('UTC', start_date) + interval 7 hour as date) as s,
         cast(timezone('UTC', end_date) + interval 7 hour as date) as e
  from member_subscription
  where status = 1 and start_date is not null and end_date is not null
),
v as (select * from r where e >= s),
m as (
  select *, max(e) over (partition by customer_id order by s, e, id
                         rows between unbounded preceding and 1 preceding) as prev_end
  from v
),
g as (
  select *, sum(case when prev_end is null or s > prev_end + 1 then 1 else 0 end)
              over (partition by customer_id order by s, e, id rows between unbounded preceding and current row) as spell
  from m
)
select customer_id, min(s) as spell_start, max(e) as spell_end, count(*) as subscriptions,
       cast(max(e) - min(s) + 1 as integer) as days
from g group by customer_id, spell
