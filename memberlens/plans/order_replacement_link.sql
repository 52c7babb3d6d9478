-- Each replacement order with the canceled order it replaces and both local dates.
select distinct o.increment_id, o.original_increment_id,
       cast(timezone('UTC', o.created_at) + interval 7 hour as date) as order_date,
       cast(timezone('UTC', oo.created_at) + interval 7 hour as date) as original_order_date
from shop_order o
join shop_order oo on oo.increment_id = o.original_increment_id and oo.status = 'canceled'
where o.original_increment_id is not null
