-- On-time and late express deliveries per local day (the streamed count must equal it).
with d as (
  select distinct o.increment_id, w.code,
         cast(timezone('UTC', x.actual_delivery) + interval 7 hour as date) as data_date,
         case when x.actual_delivery <= o.delivery_commitment_time then 1 else 0 end as ontime
  from shop_order o
  join delivery_order x on x.order_id = o.entity_id
  left join warehouse_dim w on w.id = o.processing_warehouse_id
  where o.shipping_plan_id = 3 and (o.is_virtual is null or o.is_virtual = 0)
    and o.processing_warehouse_id is not null and o.processing_warehouse_id <> 0
    and o.delivery_commitment_time is not null and x.actual_delivery is not null
)
select data_date, ontime, count(*) as orders from d group by 1, 2
