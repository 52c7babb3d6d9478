-- Members shown the renewal reminder, and those taking a paid renewal within 7 and 30
-- local days of their last reminder, per padded ISO week of that reminder.
with r as (
  select customer_id,
         max(cast(timezone('UTC', popup_last_reminded_at) + interval 7 hour as date)) as rd
  from renewal_reminder
  where customer_id is not null and popup_last_reminded_at is not null
  group by customer_id
),
s as (
  select distinct s.id, s.customer_id,
         cast(timezone('UTC', s.created_at) + interval 7 hour as date) as d
  from member_subscription s
  join trial_registration t on t.customer_id = s.customer_id and t.trial_sub_id <= s.id
  where s.id not in (select trial_sub_id from trial_registration)
    and s.status = 1 and s.created_at is not null
),
g as (
  select r.customer_id, r.rd, min(case when s.d >= r.rd then s.d - r.rd end) as gap
  from r left join s on s.customer_id = r.customer_id
  group by r.customer_id, r.rd
)
select cast(isoyear(rd) as varchar) || '-' || lpad(cast(week(rd) as varchar), 2, '0') as iosyearweek,
       count(*) as reminded,
       count(case when gap <= 7 then 1 end) as renewed_7d,
       count(case when gap <= 30 then 1 end) as renewed_30d,
       count(case when gap <= 7 then 1 end) / count(*) as share_7d,
       count(case when gap <= 30 then 1 end) / count(*) as share_30d
from g group by 1
