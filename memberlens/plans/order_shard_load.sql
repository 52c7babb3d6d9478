-- Order rows of the seven shards ending on the reporting day, unchanged.
with p as (
  select strftime(max("date") - 6, '%y%m%d') as lo, strftime(max("date"), '%y%m%d') as hi
  from member_snapshot
)
select entity_id, increment_id, original_increment_id, customer_id, created_at, status,
       shipping_plan_id, is_virtual, processing_warehouse_id, shipping_region_id, order_type,
       shipping_description, delivery_commitment_time, shard
from shop_order, p where shard between p.lo and p.hi
