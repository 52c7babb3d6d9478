-- Distinct trial customers per UTC ISO week (padded) and platform, rows chosen by local
-- date from the Sunday on or before as_of - 49 days through as_of.
with p as (
  select max("date") as as_of,
         max("date") - 49 - cast(dayofweek(max("date") - 49) as integer) as lo
  from member_snapshot
),
t as (
  select customer_id, platform, timezone('UTC', created_at) as utc_ts,
         cast(timezone('UTC', created_at) + interval 7 hour as date) as local_day
  from trial_registration
)
select cast(isoyear(utc_ts) as varchar) || '-' || lpad(cast(week(utc_ts) as varchar), 2, '0') as iosyearweek,
       platform, count(distinct customer_id) as num
from t, p
where local_day between p.lo and p.as_of and platform is not null
group by all
