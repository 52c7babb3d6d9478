-- Per member and day of the last seven complete ISO weeks: plan code, first-month flag
-- and the 30-day window before the week.
with p as (select date_trunc('week', max("date"))::date as m from member_snapshot),
s as (
  select s.* from member_snapshot s, p where s."date" between p.m - 49 and p.m - 1
),
f as (
  select *,
    case when created_date = min(case when type = 'new_subscription' then created_date end)
                              over (partition by customer_id)
          and "date" = created_date + 30 then 1 else 0 end as first_month,
    case when contains(product_name, '1 Năm') then '12'
         when contains(product_name, '1 Tháng') then '1'
         when contains(product_name, '3 Tháng') then '3'
         when contains(product_name, '6 Tháng') then '6' else 'FT' end as plan
  from s
)
select cus_backend_id as customer_id,
       cast(isoyear("date") as varchar) || '-' || cast(week("date") as varchar) as "Y_W",
       date_trunc('week', "date")::date - 30 as window_start,
       date_trunc('week', "date")::date - 1 as window_end,
       "date", first_month, max(plan collate "C") as product_type
from f group by all
