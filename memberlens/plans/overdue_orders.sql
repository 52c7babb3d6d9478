-- Orders still open after their promised delivery at the end of the newest snapshot day.
with moment as (
  select max("date") + interval 1 day - interval 1 second as now, strftime(max("date"), '%y%m%d') as last_shard
  from member_snapshot
),
used as (
  select distinct s.*, cast(try_strptime(nullif(regexp_extract(shipping_description, '(\d{2}/\d{2}/\d{4})', 1), ''), '%d/%m/%Y') as date)
                       + interval 1 day as written
  from shop_order s, moment where shard <= last_shard
),
latest as (
  select * from (select *, row_number() over (partition by entity_id order by shard desc) as place from used) where place = 1
),
dated as (
  select o.*, case when shipping_plan_id = 3 then 'express' else 'standard' end as metric,
         case when shipping_plan_id = 3 then timezone('UTC', delivery_commitment_time) + interval 7 hour
              when original_increment_id is null then written
              else (select max(r.written) from used r where r.increment_id = o.original_increment_id and r.status = 'canceled')
         end as delivery_deadline
  from latest o
  where status = 'processing' and coalesce(is_virtual, 0) = 0 and processing_warehouse_id <> 0
)
select entity_id, increment_id, w.code, metric, cast(delivery_deadline as timestamp) as delivery_deadline,
       epoch(now - delivery_deadline) / 3600 as hours_overdue
from dated d cross join moment left join warehouse_dim w on w.id = d.processing_warehouse_id
where delivery_deadline < now
  and not exists (select 1 from delivery_order v where v.order_id = d.entity_id
                  and timezone('UTC', v.actual_delivery) + interval 7 hour <= now)
