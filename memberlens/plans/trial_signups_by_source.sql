-- Registrations per local ISO week (unpadded) and stored sign-up source, all history.
with t as (
  select sign_up_source, cast(timezone('UTC', created_at) + interval 7 hour as date) as local_day
  from trial_registration
)
select cast(isoyear(local_day) as varchar) || '-' || cast(week(local_day) as varchar) as iosyearweek,
       sign_up_source, count(*) as num
from t group by all
