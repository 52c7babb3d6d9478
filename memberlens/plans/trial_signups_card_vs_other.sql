-- Distinct trial customers per local ISO week (padded): card versus other payment.
with p as (
  select max("date") as as_of,
         max("date") - 49 - cast(dayofweek(max("date") - 49) as integer) as lo
  from member_snapshot
),
t as (
  select customer_id, payment_method,
         cast(timezone('UTC', created_at) + interval 7 hour as date) as local_day
  from trial_registration
),
m as (
  select cast(isoyear(local_day) as varchar) || '-' || lpad(cast(week(local_day) as varchar), 2, '0') as iosyearweek,
         case when payment_method = 'cybersource' then 'FT_CC'
              when payment_method <> 'cybersource' then 'FT_NCC' end as "Metrics",
         customer_id
  from t, p
  where local_day between p.lo and p.as_of
)
select iosyearweek, "Metrics", count(distinct customer_id) as num
from m where "Metrics" is not null
group by all
