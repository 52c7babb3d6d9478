-- The 20 customers with the most completed orders per local ISO week.
with o as (
  select cast(timezone('UTC', created_at) + interval 7 hour as date) as d, customer_id,
         coalesce(original_increment_id, increment_id) as order_no
  from shop_order
  where status in ('complete', 'giao_hang_thanh_cong') and customer_id is not null
),
c as (
  select cast(isoyear(d) as varchar) || '-' || cast(week(d) as varchar) as iosyearweek,
         customer_id, count(distinct order_no) as orders
  from o group by 1, 2
),
r as (
  select *, row_number() over (partition by iosyearweek order by orders desc, customer_id) as "rank"
  from c
)
select iosyearweek, "rank", customer_id, orders from r where "rank" <= 20
