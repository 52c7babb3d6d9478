-- Per order shard: rows, distinct rows, late rows, missing keys and unreadable texts.
select shard,
  count(*) as "rows",
  (select count(*) from (select distinct * from shop_order x where x.shard is not distinct from o.shard)) as distinct_rows,
  count(*) filter (where created_at is null
                      or shard is distinct from strftime(cast(timezone('UTC', created_at) as date), '%y%m%d')) as late_rows,
  count(*) filter (where customer_id is null) as null_customer,
  count(*) filter (where processing_warehouse_id is null) as null_warehouse,
  count(*) filter (where coalesce(shipping_plan_id <> 3, true)
                     and coalesce(len(list_filter(regexp_extract_all(shipping_description, '\d{2}/\d{2}/\d{4}'),
                                                    lambda x: try_strptime(x, '%d/%m/%Y') is not null)), 0) = 0) as bad_deadline_text
from shop_order o
group by shard
