-- Every distinct stored package name with its label, plan code and row count.
select product_name,
       case when product_name is null then '5.Free trial'
            when contains(product_name, '1 Năm') then '1.Gói 1 Năm'
            when contains(product_name, '1 Tháng') then '3.Gói 1 Tháng'
            when contains(product_name, '3 Tháng') then '2.Gói 3 Tháng'
            when contains(product_name, '6 Tháng') then '4.Gói 6 Tháng' end as label,
       case when contains(product_name, '1 Năm') then '12'
            when contains(product_name, '1 Tháng') then '1'
            when contains(product_name, '3 Tháng') then '3'
            when contains(product_name, '6 Tháng') then '6' else 'FT' end as plan_code,
       count(*) as "rows"
from member_snapshot group by all
