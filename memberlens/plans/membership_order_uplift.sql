-- Completed orders in the 30 days before and after customers join, per week of joining.
with placed as (
  select customer_id, coalesce(original_increment_id, increment_id) as order_no, status,
         cast(timezone('UTC', created_at) + interval 7 hour as date) as d
  from shop_order
),
span as (select min(d) as lo, max(d) as hi from placed),
firsts as (
  select customer_id, cast(timezone('UTC', start_date) + interval 7 hour as date) as joined,
         case when id in (select trial_sub_id from trial_registration where trial_sub_id is not null) then 'trial' else 'paid' end as entry
  from (select *, row_number() over (partition by customer_id order by start_date, id) as place
        from member_subscription where status = 1)
  where place = 1
),
members as (select f.* from firsts f, span where joined - 30 >= lo and joined + 29 <= hi),
per_member as (
  select m.*,
         (select count(distinct order_no) from placed o where o.customer_id = m.customer_id
            and status in ('complete', 'giao_hang_thanh_cong') and d between joined - 30 and joined - 1) as before,
         (select count(distinct order_no) from placed o where o.customer_id = m.customer_id
            and status in ('complete', 'giao_hang_thanh_cong') and d between joined and joined + 29) as after
  from members m
)
select isoyear(joined) || '-' || week(joined) as iosyearweek, entry, count(*) as members,
       cast(sum(before) as bigint) as orders_before, cast(sum(after) as bigint) as orders_after,
       sum(after) / nullif(sum(before), 0) as uplift
from per_member group by 1, 2
