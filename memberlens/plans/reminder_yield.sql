-- Share of first, second and further renewal reminders that bring a paid subscription.
with purchase as (
  select customer_id, created_at as moment from member_subscription
  where status = 1 and id not in (select trial_sub_id from trial_registration where trial_sub_id is not null)
),
reminder as (select distinct id, customer_id, reminded_at as moment from reminder_log where reminded_at is not null),
seen as (
  select r.*, (select max(moment) from purchase p where p.customer_id = r.customer_id and p.moment <= r.moment) as last_purchase,
         (select min(moment) from purchase p where p.customer_id = r.customer_id and p.moment > r.moment) as next_purchase,
         lead(moment) over (partition by customer_id order by moment, id) as next_reminder
  from reminder r
),
numbered as (
  select s.*, (select count(*) from reminder r where r.customer_id = s.customer_id and (r.moment, r.id) <= (s.moment, s.id)
               and (s.last_purchase is null or r.moment >= s.last_purchase)) as reminder_no
  from seen s
),
counted as (
  select reminder_no, next_purchase <= moment + interval 720 hour and (next_reminder is null or next_purchase <= next_reminder) as brings
  from numbered where moment <= (select max(created_at) from member_subscription) - interval 720 hour
)
select reminder_no, count(*) as reminders, count(*) filter (where brings) as purchases,
       count(*) filter (where brings) / count(*) as rate
from counted group by reminder_no
