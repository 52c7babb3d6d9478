-- Members reminded per local day, and members reminded on or before that day.
with r as (
  select customer_id, cast(timezone('UTC', popup_last_reminded_at) + interval 7 hour as date) as d
  from renewal_reminder where popup_last_reminded_at is not null
),
days as (select distinct d from r)
select days.d as local_date,
       (select count(distinct customer_id) from r where r.d = days.d) as reminded,
       (select count(distinct customer_id) from r where r.d <= days.d) as cumulative
from days
