-- New-subscription snapshot rows per package label, stored week key and platform.
with p as (
  select max("date") as as_of,
         max("date") - 49 - cast(dayofweek(max("date") - 49) as integer) as lo
  from member_snapshot
)
select case when product_name is null then '5.Free trial'
            when contains(product_name, '1 Năm') then '1.Gói 1 Năm'
            when contains(product_name, '1 Tháng') then '3.Gói 1 Tháng'
            when contains(product_name, '3 Tháng') then '2.Gói 3 Tháng'
            when contains(product_name, '6 Tháng') then '4.Gói 6 Tháng' end as product_name,
       iosyearweek, platform, count(*) as "count"
from member_snapshot, p
where type = 'new_subscription' and "date" between p.lo and p.as_of
group by all
