-- On-time share of express deliveries per local day and warehouse code over the 50 days
-- up to the end of the reporting day: counts first, then totals joined back to them.
with reporting as (select max("date") + interval 1 day - interval 1 second as until from member_snapshot),
delivery as (
  select timezone('UTC', actual_delivery) + interval 7 hour as arrived, order_id from delivery_order
),
counted as (
  select cast(arrived as date) as data_date, code as attribute,
         cast(arrived <= timezone('UTC', delivery_commitment_time) + interval 7 hour as integer) as ontime,
         strftime(arrived, '%Y-') || lpad(week(arrived)::varchar, 2, '0') as yearweek,
         count(distinct increment_id) as no_orders
  from reporting, delivery join shop_order on entity_id = order_id
  left join warehouse_dim on id = processing_warehouse_id
  where arrived between until - interval 50 day and until and delivery_commitment_time is not null
    and shipping_plan_id = 3 and coalesce(is_virtual, 0) = 0 and processing_warehouse_id <> 0
  group by all
),
of_day as (select data_date, attribute, sum(no_orders)::bigint as n from counted group by all),
of_week as (select yearweek, attribute, sum(no_orders)::bigint as n,
                   sum(no_orders) filter (ontime = 1)::bigint as good from counted group by all),
everywhere as (select yearweek, sum(no_orders)::bigint as n,
                      sum(no_orders) filter (ontime = 1)::bigint as good from counted group by all),
joined as (
  select c.*, d.n as totalbyday, w.n as totalbyweek, e.n as all_totalbyweek,
         case ontime when 1 then w.good else w.n - coalesce(w.good, 0) end as no_ordersbyweek,
         case ontime when 1 then e.good else e.n - coalesce(e.good, 0) end as all_no_ordersbyweek
  from counted c
  join of_day d on d.data_date = c.data_date and d.attribute is not distinct from c.attribute
  join of_week w on w.yearweek = c.yearweek and w.attribute is not distinct from c.attribute
  join everywhere e on e.yearweek = c.yearweek
)
select data_date, attribute, no_orders, ontime, yearweek, totalbyday, no_ordersbyweek, totalbyweek,
       all_no_ordersbyweek, all_totalbyweek, no_orders / totalbyday as pctbyday,
       no_ordersbyweek / totalbyweek as pctbyweek, all_no_ordersbyweek / all_totalbyweek as all_pctbyweek
from joined
