-- Distinct active members per snapshot day, per package label and overall.
with rows as (
  select "date", customer_id,
         case when product_name is null then '5.Free trial'
              when contains(product_name, '1 Năm') then '1.Gói 1 Năm'
              when contains(product_name, '1 Tháng') then '3.Gói 1 Tháng'
              when contains(product_name, '3 Tháng') then '2.Gói 3 Tháng'
              when contains(product_name, '6 Tháng') then '4.Gói 6 Tháng'
              else 'unknown' end as label
  from member_snapshot where type is not null and type <> 'deactive'
)
select "date", label, count(distinct customer_id) as members from rows group by all
union all
select "date", 'all', count(distinct customer_id) from rows group by all
