-- Active members per ISO week and package label, with the label's plan code.
with p as (
  select max("date") as as_of,
         max("date") - 49 - cast(dayofweek(max("date") - 49) as integer) as lo
  from member_snapshot
),
rows as (
  select iosyearweek, customer_id,
         case when product_name is null then '5.Free trial'
              when contains(product_name, '1 Năm') then '1.Gói 1 Năm'
              when contains(product_name, '1 Tháng') then '3.Gói 1 Tháng'
              when contains(product_name, '3 Tháng') then '2.Gói 3 Tháng'
              when contains(product_name, '6 Tháng') then '4.Gói 6 Tháng' end as product_name
  from member_snapshot, p
  where "date" between p.lo and p.as_of
    and (type is null or type not in ('new_subscription', 'deactive'))
)
select iosyearweek, product_name,
       case product_name when '2.Gói 3 Tháng' then '3' when '3.Gói 1 Tháng' then '1'
            when '4.Gói 6 Tháng' then '6' when '1.Gói 1 Năm' then '12'
            when '5.Free trial' then 'FT' end as product_type,
       count(distinct customer_id) as total_active
from rows where product_name is not null
group by all
