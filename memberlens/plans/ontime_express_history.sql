-- On-time and late express deliveries per local day and warehouse code, all history.
with d as (
  select o.increment_id, w.code,
         timezone('UTC', x.actual_delivery) + interval 7 hour as delivered,
         timezone('UTC', o.delivery_commitment_time) + interval 7 hour as deadline
  from shop_order o
  join delivery_order x on x.order_id = o.entity_id
  left join warehouse_dim w on w.id = o.processing_warehouse_id
  where o.shipping_plan_id = 3 and (o.is_virtual is null or o.is_virtual = 0)
    and o.processing_warehouse_id is not null and o.processing_warehouse_id <> 0
    and o.delivery_commitment_time is not null and x.actual_delivery is not null
)
select cast(delivered as date) as data_date, code,
       case when delivered <= deadline then 1 else 0 end as ontime,
       count(distinct increment_id) as orders
from d group by 1, 2, 3
