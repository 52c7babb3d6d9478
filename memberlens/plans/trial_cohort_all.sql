-- Weekly retention cohorts of all trial customers whose first subscription lasted
-- exactly 60 local days; a subscription without an end covers no days.
with reporting as (select max("date") as last_day from member_snapshot),
after_trial as (
  select s.id, s.customer_id, s.status, s.start_date,
         cast(timezone('UTC', s.start_date) + interval 7 hour as date) as begins,
         cast(timezone('UTC', s.end_date) + interval 7 hour as date) as ends
  from member_subscription s
  where exists (select 1 from trial_registration t
                where t.customer_id = s.customer_id and t.trial_sub_id <= s.id and true)
),
sixty_days as (
  select customer_id from after_trial group by customer_id
  having first(ends - begins order by start_date nulls last, id) = 60
),
attendance as (
  select distinct customer_id, date_trunc('week', day)::date as monday
  from (select customer_id, unnest(generate_series(begins, least(ends, last_day), interval 1 day)) as day
        from after_trial semi join sixty_days using (customer_id), reporting
        where status = 1 and ends is not null)
),
cohort as (select customer_id, min(monday) as first_week from attendance group by customer_id),
cohort_size as (select first_week, count(*) as members from cohort group by first_week),
week_size as (select monday, count(*) as members from attendance group by monday)
select first_week, monday as in_week, w.members as customer_in_week, (monday - first_week) // 7 as week_number,
       count(*) as retention, count(*) / w.members * 100 as grow_up_percent,
       c.members as customer_in_first_week, count(*) / c.members * 100 as retention_percent
from attendance join cohort using (customer_id) join cohort_size c using (first_week) join week_size w using (monday)
group by first_week, monday, w.members, c.members
