-- Orders, buyers, express and canceled orders per local day and processing warehouse.
with o as (
  select cast(timezone('UTC', created_at) + interval 7 hour as date) as local_date,
         processing_warehouse_id, customer_id, shipping_plan_id, status,
         coalesce(original_increment_id, increment_id) as order_no
  from shop_order
),
g as (
  select local_date, processing_warehouse_id,
         count(distinct order_no) as orders, count(distinct customer_id) as buyers,
         count(distinct case when shipping_plan_id = 3 then order_no end) as express_orders,
         count(distinct case when status = 'canceled' then order_no end) as canceled_orders
  from o group by 1, 2
)
select g.local_date, g.processing_warehouse_id, w.code, g.orders, g.buyers, g.express_orders, g.canceled_orders
from g left join warehouse_dim w on w.id = g.processing_warehouse_id
