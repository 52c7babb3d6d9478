-- Promised delivery deadline (local, zone-less) and service class of every order.
with o as (select * from shop_order),
d as (
  select o.increment_id,
         case when o.shipping_plan_id = 3 then 'express' else 'standard' end as metric,
         case
           when o.shipping_plan_id = 3 then timezone('UTC', o.delivery_commitment_time) + interval 7 hour
           when o.original_increment_id is null then
             cast(try_strptime(nullif(regexp_extract(o.shipping_description, '(\d{2}/\d{2}/\d{4})', 1), ''), '%d/%m/%Y') as date) + interval 1 day
           else
             cast(try_strptime(nullif(regexp_extract(oo.shipping_description, '(\d{2}/\d{2}/\d{4})', 1), ''), '%d/%m/%Y') as date) + interval 1 day
         end as delivery_deadline
  from o
  left join shop_order oo
    on oo.increment_id = o.original_increment_id and oo.status = 'canceled'
   and coalesce(o.shipping_plan_id, 0) <> 3
)
select distinct increment_id, metric, cast(delivery_deadline as timestamp) as delivery_deadline from d
