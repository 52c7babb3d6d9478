-- Weekly new subscriptions per package: new vs returning customer, auto-renewed or not.
with p as (
  select max("date") as as_of,
         max("date") - 49 - cast(dayofweek(max("date") - 49) as integer) as lo
  from member_snapshot
),
s as (
  select distinct iosyearweek, product_id, order_id, order_code,
         case when product_name is null then '5.Free trial'
              when contains(product_name, '1 Năm') then '1.Gói 1 Năm'
              when contains(product_name, '1 Tháng') then '3.Gói 1 Tháng'
              when contains(product_name, '3 Tháng') then '2.Gói 3 Tháng'
              when contains(product_name, '6 Tháng') then '4.Gói 6 Tháng' end as label,
         "date", customer_id
  from member_snapshot where type = 'new_subscription'
),
r as (
  select *, rank() over (partition by customer_id order by iosyearweek collate "C") as rnk,
         order_code in (select order_code from sub_purchase where status = 1) as auto
  from s
)
select iosyearweek, label as product_name,
       case when rnk = 1 and auto then 'New subscriber - CC'
            when rnk = 1 then 'New subscriber - NCC'
            when auto then 'Return Customer - CC'
            else 'Return Customer - Other' end as "Customer_type",
       count(*) as "New_subscription"
from r, p
where "date" between p.lo and p.as_of
group by all
