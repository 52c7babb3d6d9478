-- Per member and ISO week of the slice: completed express orders placed in the 30 days
-- before the week on days the member was listed.
with p as (select date_trunc('week', max("date"))::date as m from member_snapshot),
s as (select s.* from member_snapshot s, p where s."date" between p.m - 49 and p.m - 1),
o as (
  select distinct coalesce(original_increment_id, increment_id) as order_no, customer_id,
         cast(timezone('UTC', created_at) + interval 7 hour as date) as d
  from shop_order
  where shipping_plan_id = 3 and status in ('complete', 'giao_hang_thanh_cong')
),
matched as (
  select o.* from o where exists (select 1 from s where s.customer_id = o.customer_id and s."date" = o.d)
),
mw as (
  select distinct customer_id, cus_backend_id,
         cast(isoyear("date") as varchar) || '-' || cast(week("date") as varchar) as iosyearweek,
         date_trunc('week', "date")::date as monday
  from s where cus_backend_id is not null
)
select mw.cus_backend_id as customer_id, mw.iosyearweek, count(distinct m.order_no) as orders
from mw left join matched m
  on m.customer_id = mw.customer_id and m.d between mw.monday - 30 and mw.monday - 1
group by 1, 2
