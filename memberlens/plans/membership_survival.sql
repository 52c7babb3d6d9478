-- Kaplan-Meier estimate of the share of members still there after each length of membership.
with p as (select max("date") as as_of from member_snapshot),
r as (
  select customer_id, id, cast(timezone('UTC', start_date) + interval 7 hour as date) as s,
         cast(timezone('UTC', end_date) + interval 7 hour as date) as e
  from member_subscription where status = 1
),
v as (select * from r where e >= s),
m as (
  select *, max(e) over (partition by customer_id order by s, e, id rows between unbounded preceding and 1 preceding) as before from v
),
g as (
  select *, sum(case when before is null or s > before + 1 then 1 else 0 end) over (partition by customer_id order by s, e, id) as spell from m
),
spells as (
  select min(s) as s, max(e) as e,
         bool_or(s = first_day and id in (select trial_sub_id from trial_registration where trial_sub_id is not null)) as by_trial
  from (select *, min(s) over (partition by customer_id, spell) as first_day from g)
  group by customer_id, spell
),
lengths as (
  select case when by_trial then 'trial' else 'paid' end as entry, e < as_of as over,
         cast(case when e < as_of then e - s + 1 else as_of - s + 1 end as integer) as day
  from spells, p where s <= as_of
),
steps as (
  select entry, day, (select count(*) from lengths l where l.entry = d.entry and l.day >= d.day) as at_risk, count(*) as ended
  from lengths d where over group by entry, day
)
select *, product(1 - ended / at_risk) over (partition by entry order by day) as staying from steps
