-- Delivery minutes of express versus standard orders per warehouse code and ISO week of
-- the local delivery day: distinct orders, mean and exact quantiles in hours.
with d as (
  select distinct o.increment_id, w.code,
         case when o.shipping_plan_id = 3 then 'express' else 'standard' end as service,
         o.created_at, x.actual_delivery,
         cast(timezone('UTC', x.actual_delivery) + interval 7 hour as date) as day,
         floor((epoch_us(x.actual_delivery) - epoch_us(o.created_at)) / 60000000.0) as minutes
  from shop_order o
  join delivery_order x on x.order_id = o.entity_id
  left join warehouse_dim w on w.id = o.processing_warehouse_id
  where x.actual_delivery is not null
)
select code,
       cast(isoyear(day) as varchar) || '-' || cast(week(day) as varchar) as iosyearweek,
       service,
       count(distinct increment_id) as deliveries,
       avg(minutes) / 60.0 as mean_hours,
       quantile_cont(minutes, 0.5) / 60.0 as p50_hours,
       quantile_cont(minutes, 0.9) / 60.0 as p90_hours
from d group by 1, 2, 3
