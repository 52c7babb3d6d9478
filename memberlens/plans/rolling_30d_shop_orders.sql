-- Shop-wide completed orders and buyers in the 30 days before each of the last seven
-- complete ISO weeks.
with p as (select date_trunc('week', max("date"))::date as m from member_snapshot),
weeks as (select p.m - 49 + cast(7 * i as integer) as w from p, range(0, 7) t(i)),
o as (
  select coalesce(original_increment_id, increment_id) as order_no, customer_id,
         cast(timezone('UTC', created_at) + interval 7 hour as date) as d
  from shop_order, p
  where status in ('complete', 'giao_hang_thanh_cong') and shard >= strftime(p.m - 98, '%y%m%d')
)
select cast(isoyear(w) as varchar) || '-' || cast(week(w) as varchar) as iosyearweek,
       count(distinct order_no) as total_order_shop, count(distinct customer_id) as total_customer_shop
from weeks join o on o.d between w - 30 and w - 1
group by 1
