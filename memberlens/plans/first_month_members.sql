-- Members on the 30th day of their first paid period within the seven-week slice.
with p as (select date_trunc('week', max("date"))::date as m from member_snapshot),
s as (
  select s.* from member_snapshot s, p where s."date" between p.m - 49 and p.m - 1
),
f as (
  select *, min(case when type = 'new_subscription' then created_date end)
              over (partition by customer_id) as first_created
  from s
)
select distinct cus_backend_id as customer_id, "date",
       cast(isoyear("date") as varchar) || '-' || cast(week("date") as varchar) as iosyearweek
from f
where created_date = first_created and "date" = created_date + 30 and cus_backend_id is not null
