-- Per week and package: active, expired (negated) and joining members, plus totals.
with p as (
  select max("date") as as_of,
         max("date") - 49 - cast(dayofweek(max("date") - 49) as integer) as lo
  from member_snapshot
),
rows as (
  select iosyearweek, customer_id,
         case when type = 'new_subscription' then 'C.Joins'
              when type = 'deactive' then 'B.Expired' else 'A.Active' end as type_transformation,
         case when product_name is null then '5.Free trial'
              when contains(product_name, '1 Năm') then '1.Gói 1 Năm'
              when contains(product_name, '1 Tháng') then '3.Gói 1 Tháng'
              when contains(product_name, '3 Tháng') then '2.Gói 3 Tháng'
              when contains(product_name, '6 Tháng') then '4.Gói 6 Tháng' end as product_name
  from member_snapshot, p where "date" between p.lo and p.as_of
),
pk as (
  select iosyearweek, type_transformation, product_name,
         case when type_transformation = 'B.Expired' then -count(distinct customer_id)
              else count(distinct customer_id) end as qty
  from rows group by iosyearweek, type_transformation, product_name
)
select * from pk
union all
select iosyearweek, type_transformation, '6.Total(1st day of week)', cast(sum(qty) as bigint)
from pk group by iosyearweek, type_transformation
