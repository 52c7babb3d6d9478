-- Express orders delivered yesterday, over warehouse codes having an on-time delivery.
with p as (select max("date") - 1 as y from member_snapshot),
d as (
  select o.increment_id, w.code,
         case when timezone('UTC', x.actual_delivery) <= timezone('UTC', o.delivery_commitment_time)
              then 1 else 0 end as ontime
  from shop_order o
  join delivery_order x on x.order_id = o.entity_id
  left join warehouse_dim w on w.id = o.processing_warehouse_id,
  p
  where o.shipping_plan_id = 3 and (o.is_virtual is null or o.is_virtual = 0)
    and o.processing_warehouse_id is not null and o.processing_warehouse_id <> 0
    and o.delivery_commitment_time is not null
    and cast(timezone('UTC', x.actual_delivery) + interval 7 hour as date) = p.y
),
c as (select code, ontime, count(distinct increment_id) as n from d group by code, ontime),
codes as (
  select * from (
    select code, sum(case when ontime = 1 then n end) as on_time, sum(n) as total from c group by code
  ) where on_time is not null
)
select 'E0.1_ordered (daily)' as "Metrics", cast(sum(total) as double) as num from codes
