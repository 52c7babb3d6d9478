-- Week keys, week starts and shard text of every local order date.
with d as (
  select distinct cast(timezone('UTC', created_at) + interval 7 hour as date) as local_date
  from shop_order where created_at is not null
)
select local_date,
       cast(isoyear(local_date) as varchar) || '-' || cast(week(local_date) as varchar) as iso_key,
       cast(isoyear(local_date) as varchar) || '-' || lpad(cast(week(local_date) as varchar), 2, '0') as iso_key_padded,
       cast(year(local_date) as varchar) || '-' || lpad(cast(week(local_date) as varchar), 2, '0') as calendar_key,
       local_date - cast(dayofweek(local_date) as integer) as sunday_start,
       date_trunc('week', local_date)::date as monday_start,
       strftime(local_date, '%y%m%d') as shard_text
from d
