-- One row per customer with a trial or subscription, as of the newest snapshot day.
with p as (select max("date") as as_of from member_snapshot),
subs as (
  select s.*, cast(timezone('UTC', start_date) + interval 7 hour as date) as s, cast(timezone('UTC', end_date) + interval 7 hour as date) as e
  from member_subscription s, p where cast(timezone('UTC', created_at) + interval 7 hour as date) <= as_of
),
regs as (
  select r.*, cast(timezone('UTC', created_at) + interval 7 hour as date) as d
  from trial_registration r, p where cast(timezone('UTC', created_at) + interval 7 hour as date) <= as_of
),
typed as (select *, id in (select trial_sub_id from regs where trial_sub_id is not null) as trial from subs),
people as (select customer_id from subs union select customer_id from regs),
buys as (
  select customer_id, count(distinct coalesce(original_increment_id, increment_id)) as orders,
         max(cast(timezone('UTC', created_at) + interval 7 hour as date)) as last_order_date
  from shop_order, p
  where status in ('complete', 'giao_hang_thanh_cong') and cast(timezone('UTC', created_at) + interval 7 hour as date) <= as_of
  group by customer_id
),
spans as (
  select customer_id, count(*) filter (where not trial and status = 1) as paid_periods,
         max(case when status = 1 and as_of between s and e then case when trial then 1 else 2 end end) as state,
         max(e) filter (where status = 1) as member_until
  from typed, p group by customer_id
)
select c.customer_id, (select min(d) from regs r where r.customer_id = c.customer_id) as trial_date,
       coalesce(paid_periods, 0) as paid_periods,
       case state when 2 then 'paid' when 1 then 'trial' else 'none' end as state, member_until,
       coalesce(orders, 0) as orders, last_order_date,
       case when cast(timezone('UTC', popup_last_reminded_at) + interval 7 hour as date) <= as_of
            then cast(timezone('UTC', popup_last_reminded_at) + interval 7 hour as date) end as last_reminded
from people c cross join p left join spans using (customer_id) left join buys using (customer_id)
left join renewal_reminder using (customer_id)
