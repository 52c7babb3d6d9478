-- Runs of consecutive dates on which the membership list holds the same values.
with listed as (select distinct * exclude (iosyearweek) from member_snapshot),
numbered as (
  select *, "date" - cast(row_number() over (partition by type, customer_id, cus_backend_id, product_id, product_name, order_code,
                                             platform, order_id, created_date order by "date") as integer) as run
  from listed
)
select type, customer_id, cus_backend_id, product_id, product_name, order_code, platform, order_id, created_date,
       min("date") as valid_from, max("date") as valid_to
from numbered
group by type, customer_id, cus_backend_id, product_id, product_name, order_code, platform, order_id, created_date, run
