-- Yesterday's on-time share of in-stock express orders delivered within their region,
-- with delivered-order totals over warehouse codes having an on-time order.
with p as (select max("date") - 1 as y from member_snapshot),
d as (
  select o.increment_id, w.code,
         case when timezone('UTC', x.actual_delivery) <= timezone('UTC', o.delivery_commitment_time)
              then 1 else 0 end as ontime
  from shop_order o
  join delivery_order x on x.order_id = o.entity_id
  join warehouse_dim w on w.id = o.processing_warehouse_id and w.region_id = o.shipping_region_id,
  p
  where o.shipping_plan_id = 3 and (o.is_virtual is null or o.is_virtual = 0)
    and o.processing_warehouse_id is not null and o.processing_warehouse_id <> 0
    and o.order_type = 'instock' and o.delivery_commitment_time is not null
    and cast(timezone('UTC', x.actual_delivery) + interval 7 hour as date) = p.y
),
c as (select code, ontime, count(distinct increment_id) as n from d group by code, ontime),
codes as (
  select * from (
    select code, sum(case when ontime = 1 then n end) as on_time, sum(n) as total from c group by code
  ) where on_time is not null
),
regions("Metrics", code) as (values
  ('E1_SGN', 'SGN'), ('E1_SGN', 'VLN'), ('E2_HN', 'HN'), ('E2_HN', 'BFHN'),
  ('E3_DN', 'DN'), ('E4_CT', 'CT'), ('E5_HP', 'HP'), ('E6_NT', 'NT'))
select * from (
  select 'D_Percentage on-time (daily)' as "Metrics",
         round(100.0 * sum(on_time) / sum(total), 2) as num from codes
) where num is not null
union all
select 'E0_deliveries (daily)', cast(sum(total) as double) from codes
union all
select r."Metrics", cast(sum(c.total) as double) from codes c join regions r on c.code = r.code
group by r."Metrics"
